"""Change-history jobs: the three snapshots after a replay of every run, and views over them.

The snapshots are those the daily refresh advances, run by run; a replay is the backfill of
:mod:`gridcast.plans.refresh` (shared within one Spark application, and resumable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import RUN_CLOCK
from gridcast.functions.values import run_time
from gridcast.operators import revisions, snapshot, tables
from gridcast.operators.quality import duplicate_keys
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.plans.refresh import replayed_warehouse
from gridcast.session import new_workspace
from gridcast.sources import landed
from gridcast.sources.storage import MergedTable, TableStore

AS_OF_DEFAULT = "2024-11-23 12:00:00"
SNAPSHOT_OUTPUT = snapshot.VERSION_COLUMNS


def _versions(snap: snapshot.Snapshot, spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The stored versions; no rows if no run could be applied, as each failed a check."""
    versions = snap.versions()
    return snap.no_versions(getattr(RunInputs(spark, tables_dir), table)) if versions is None else versions


def history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the history table after replaying every run (versioned on day and GWh)."""
    wh = replayed_warehouse(spark, tables_dir)
    return _versions(wh.history_snapshot, spark, tables_dir, "history").select(*tables.HISTORY_COLUMNS, *SNAPSHOT_OUTPUT)


def future_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the future grid after replaying every run (versioned on the day only)."""
    wh = replayed_warehouse(spark, tables_dir)
    return _versions(wh.future_snapshot, spark, tables_dir, "future").select(*tables.FUTURE_COLUMNS, *SNAPSHOT_OUTPUT)


def final_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the published final table after replaying every run."""
    wh = replayed_warehouse(spark, tables_dir)
    return _versions(wh.final_snapshot, spark, tables_dir, "final").select(*tables.FINAL_COLUMNS, *SNAPSHOT_OUTPUT)


def snapshot_hard_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History versions closed because their key left the source, and whether the key came back."""
    return snapshot.hard_deletes(history_snapshot(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str, instant: str = AS_OF_DEFAULT) -> DataFrame:
    """The history snapshot as it stood at ``instant`` (no time zone)."""
    versions = history_snapshot(spark, tables_dir)
    return snapshot.as_of(versions, instant).select(*tables.HISTORY_COLUMNS, "valid_from")


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the history snapshot at each run: inserts, updates and deletions."""
    log = snapshot.change_log(history_snapshot(spark, tables_dir))
    return log.select(
        "unique_id",
        "changed_at",
        "change",
        F.col("old_value").alias("old_gwh"),
        F.col("new_value").alias("new_gwh"),
    )


def applied_runs(spark: SparkSession, tables_dir: str, run_clock: str = RUN_CLOCK) -> DataFrame:
    """Per run (all runs in one job): which change logs it applies to, and its run time.

    ``history_ok``: no raw key check fails, and the history has no NULL period and no NULL or
    repeated key (the rules of the daily refresh). ``future_ok``: history_ok and the future grid's
    keys are neither NULL nor repeated. ``final_ok``: history_ok and the timeline has no NULL
    period. One row per run date.
    """
    inputs = RunInputs(spark, tables_dir)
    runs = inputs.demand_pages.select("run_date").distinct()

    def failing(df: DataFrame) -> DataFrame:
        return df.select("run_date").distinct().withColumn("_bad", F.lit(True))

    raw = (
        duplicate_keys(inputs.raw_demand, ["period", "subba"], ["run_date"]).select("run_date")
        .unionByName(duplicate_keys(inputs.weather_history, ["period"], ["run_date"]).select("run_date"))
        .unionByName(duplicate_keys(inputs.weather_forecast, ["period"], ["run_date"]).select("run_date"))
    )
    hist_keys = inputs.history.groupBy("run_date", "unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("period").isNull()).alias("np")
    )
    hist_bad = hist_keys.where(F.col("unique_id").isNull() | (F.col("n") > 1) | (F.col("np") > 0))
    fut_keys = inputs.future.groupBy("run_date", "unique_id").agg(F.count(F.lit(1)).alias("n"))
    fut_bad = fut_keys.where(F.col("unique_id").isNull() | (F.col("n") > 1))
    timeline_bad = inputs.timeline.where(F.col("period").isNull())
    flags = (
        runs.join(failing(raw.unionByName(hist_bad.select("run_date"))).withColumnRenamed("_bad", "_h"), "run_date", "left")
        .join(failing(fut_bad).withColumnRenamed("_bad", "_f"), "run_date", "left")
        .join(failing(timeline_bad).withColumnRenamed("_bad", "_t"), "run_date", "left")
    )
    history_ok = F.col("_h").isNull()
    return flags.select(
        "run_date",
        run_time(F.col("run_date"), run_clock).alias("run_ts"),
        history_ok.alias("history_ok"),
        (history_ok & F.col("_f").isNull()).alias("future_ok"),
        (history_ok & F.col("_t").isNull()).alias("final_ok"),
    )


def _replayed(runs: DataFrame, flag: str, source: DataFrame, check_cols: list[str], columns: list[str]) -> DataFrame:
    applied = runs.where(F.col(flag)).select("run_date", "run_ts")
    sources = source.join(applied.select("run_date"), "run_date", "left_semi")
    versions = snapshot.replay(sources, applied, "unique_id", check_cols, columns)
    return versions.select(*columns, *SNAPSHOT_OUTPUT)


def history_snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history change log computed in one pass over all runs, without stored state.

    Same rows as the run-by-run snapshot; used to check it and to rebuild it in one job.
    """
    runs = applied_runs(spark, tables_dir)
    source = RunInputs(spark, tables_dir).history
    return _replayed(runs, "history_ok", source, ["period", "electricity_value_gwh"], tables.HISTORY_COLUMNS)


def future_snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The future-grid change log (versioned on the day only) in one pass over all runs."""
    runs = applied_runs(spark, tables_dir)
    source = RunInputs(spark, tables_dir).future
    return _replayed(runs, "future_ok", source, ["period"], tables.FUTURE_COLUMNS)


def final_snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final-table change log in one pass over all runs, from each run's key-resolved rows."""
    runs = applied_runs(spark, tables_dir)
    source = tables.resolve_keys(RunInputs(spark, tables_dir).final)
    return _replayed(runs, "final_ok", source, ["period", "electricity_value_gwh"], tables.FINAL_COLUMNS)


def upsert_runs(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Merge each run's decoded demand into the stored current table, run by run, ascending.

    A run is merged once for each state of its landed pages (their number and newest id), so a call
    takes up new runs and late pages, and leaves all others alone. The pages of these runs are decoded
    once, into a table partitioned by run date; each merge reads one run's partition and appends that
    run's per-key winners as a delta of the current table, so a run costs in proportion to its own records.
    """
    store = TableStore(spark, root)
    current = MergedTable(spark, f"{root}/current_demand", revisions.DEMAND_KEY)
    landed_runs = landed.demand_pages(spark, tables_dir).groupBy("run_date").agg(F.count("*").alias("n"), F.max("page_id").alias("newest"))
    merged = current.batches()
    batches = {r["run_date"]: f"{r['run_date']:%Y%m%d}x{r['n']}x{r['newest']}" for r in landed_runs.orderBy("run_date").collect() if r["run_date"]}
    pending = {run: batch for run, batch in batches.items() if batch not in merged}
    if pending:
        records = RunInputs(spark, tables_dir).demand_records.where(F.col("run_date").isin(*pending))
        decoded = spark.read.schema(records.schema).parquet(store.write("decoded_demand", records, "pending", partition_by=["run_date"]))
        for run, batch in pending.items():
            current.append(revisions.current_rank(decoded.where(F.col("run_date") == F.lit(run))), batch)
    return current.read()


def demand_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current demand row per sub-region, time zone and day, the newest run winning."""
    merged = upsert_runs(spark, tables_dir, new_workspace(spark, "current-demand"))
    return revisions.current_view(merged).select(*revisions.CURRENT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views). The run-by-run type-2 history equals a
# declarative one over the runs that apply: a version starts where the key was absent from the
# previous applied run or a checked column changed, and ends at the next applied run without it.

_WITH = "WITH " + ALL_FRAMES_SQL + ",\n"

RUN_STATUS_SQL = f"""
runs AS (SELECT DISTINCT run_date FROM demand_pages),
dup_demand AS (SELECT run_date, count(*) AS n FROM (
  SELECT run_date FROM raw_demand GROUP BY run_date, period, subba HAVING count(*) > 1) GROUP BY run_date),
dup_history_weather AS (SELECT run_date, count(*) AS n FROM (
  SELECT run_date FROM weather_history GROUP BY run_date, period HAVING count(*) > 1) GROUP BY run_date),
dup_forecast_weather AS (SELECT run_date, count(*) AS n FROM (
  SELECT run_date FROM weather_forecast GROUP BY run_date, period HAVING count(*) > 1) GROUP BY run_date),
history_keys AS (SELECT run_date, sum(c) AS rows, sum(np) AS null_period,
    sum(CASE WHEN unique_id IS NULL OR c > 1 THEN c ELSE 0 END) AS bad
  FROM (SELECT run_date, unique_id, count(*) AS c, count(*) FILTER (WHERE period IS NULL) AS np
        FROM history GROUP BY run_date, unique_id) GROUP BY run_date),
future_keys AS (SELECT run_date, sum(c) AS rows, sum(CASE WHEN unique_id IS NULL OR c > 1 THEN c ELSE 0 END) AS bad
  FROM (SELECT run_date, unique_id, count(*) AS c FROM future GROUP BY run_date, unique_id) GROUP BY run_date),
final_rows AS (SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE period IS NULL) AS null_period
  FROM final GROUP BY run_date),
run_status AS (
  SELECT r.run_date,
    CASE WHEN coalesce(a.n, 0) > 0 THEN 'raw demand key'
         WHEN coalesce(b.n, 0) > 0 THEN 'weather history key'
         WHEN coalesce(c.n, 0) > 0 THEN 'weather forecast key'
         WHEN coalesce(h.null_period, 0) > 0 THEN 'history not null'
         WHEN coalesce(f2.null_period, 0) > 0 THEN 'timeline not null' END AS failed_check,
    coalesce(h.rows, 0) AS history_rows, coalesce(f.rows, 0) AS future_rows, coalesce(f2.rows, 0) AS final_rows,
    coalesce(h.bad, 0) AS history_bad, coalesce(f.bad, 0) AS future_bad
  FROM runs r LEFT JOIN dup_demand a USING (run_date) LEFT JOIN dup_history_weather b USING (run_date)
    LEFT JOIN dup_forecast_weather c USING (run_date) LEFT JOIN history_keys h USING (run_date)
    LEFT JOIN future_keys f USING (run_date) LEFT JOIN final_rows f2 USING (run_date)
),
history_runs AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx FROM run_status
  WHERE (failed_check IS NULL OR failed_check = 'timeline not null') AND history_bad = 0
),
future_runs AS (
  SELECT s.run_date, row_number() OVER (ORDER BY s.run_date) AS idx FROM run_status s JOIN history_runs USING (run_date)
  WHERE s.future_bad = 0
),
final_runs AS (
  SELECT s.run_date, row_number() OVER (ORDER BY s.run_date) AS idx FROM run_status s JOIN history_runs USING (run_date)
  WHERE s.failed_check IS NULL
),
resolved AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, unique_id ORDER BY
        CASE WHEN upper_bound IS NULL AND electricity_value_gwh IS NOT NULL THEN 0
             WHEN upper_bound IS NOT NULL THEN 1 ELSE 2 END,
        electricity_value_gwh DESC NULLS LAST, lower_bound DESC NULLS LAST,
        min_temperature ASC NULLS FIRST, max_temperature ASC NULLS FIRST, avg_temperature ASC NULLS FIRST,
        precipitation_sum ASC NULLS FIRST, snowfall_sum ASC NULLS FIRST, windspeed_10m_max ASC NULLS FIRST,
        upper_bound ASC NULLS FIRST) AS rn
    FROM final WHERE unique_id IS NOT NULL)
  WHERE rn = 1
)"""


def _versions_sql(source: str, runs: str, columns: list[str], checked: list[str]) -> str:
    same = " AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in checked)
    cols = ", ".join(f"g.{c}" for c in columns)
    return f"""
{runs}_src AS (SELECT s.*, r.idx FROM {source} s JOIN {runs} r USING (run_date)),
{runs}_marks AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND {same} THEN 0 ELSE 1 END AS starts
  FROM {runs}_src WINDOW w AS (PARTITION BY unique_id ORDER BY idx)
),
{runs}_groups AS (
  SELECT *, sum(starts) OVER (PARTITION BY unique_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS grp
  FROM {runs}_marks
),
{runs}_spans AS (SELECT unique_id, grp, min(idx) AS first_idx, max(idx) AS last_idx FROM {runs}_groups GROUP BY unique_id, grp),
{runs}_versions AS (
  SELECT {cols},
    CAST(a.run_date AS TIMESTAMP) + INTERVAL '{RUN_CLOCK}' AS valid_from,
    CAST(b.run_date AS TIMESTAMP) + INTERVAL '{RUN_CLOCK}' AS valid_to
  FROM {runs}_spans v
    JOIN {runs}_groups g ON g.unique_id = v.unique_id AND g.grp = v.grp AND g.idx = v.first_idx
    JOIN {runs} a ON a.idx = v.first_idx
    LEFT JOIN {runs} b ON b.idx = v.last_idx + 1
)"""


def _with_id(versions: str, columns: list[str]) -> str:
    return f"""
SELECT {", ".join(columns)}, valid_from, valid_to,
  sha256(unique_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS version_id
FROM {versions}"""


_HISTORY_VERSIONS = _versions_sql("history", "history_runs", tables.HISTORY_COLUMNS, ["period", "electricity_value_gwh"])

HISTORY_SNAPSHOT_SQL = _WITH + RUN_STATUS_SQL + "," + _HISTORY_VERSIONS + _with_id(
    "history_runs_versions", tables.HISTORY_COLUMNS
)

FUTURE_SNAPSHOT_SQL = (
    _WITH
    + RUN_STATUS_SQL
    + ","
    + _versions_sql("future", "future_runs", tables.FUTURE_COLUMNS, ["period"])
    + _with_id("future_runs_versions", tables.FUTURE_COLUMNS)
)

FINAL_SNAPSHOT_SQL = (
    _WITH
    + RUN_STATUS_SQL
    + ","
    + _versions_sql("resolved", "final_runs", tables.FINAL_COLUMNS, ["period", "electricity_value_gwh"])
    + _with_id("final_runs_versions", tables.FINAL_COLUMNS)
)

SNAPSHOT_HARD_DELETE_SQL = _WITH + RUN_STATUS_SQL + "," + _HISTORY_VERSIONS + """
SELECT c.unique_id, c.valid_from, c.valid_to AS closed_at,
  EXISTS (SELECT 1 FROM history_runs_versions l WHERE l.unique_id = c.unique_id AND l.valid_from > c.valid_from)
    AS returned
FROM history_runs_versions c
WHERE c.valid_to IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM history_runs_versions o WHERE o.unique_id = c.unique_id AND o.valid_from = c.valid_to)"""

SNAPSHOT_AS_OF_SQL = _WITH + RUN_STATUS_SQL + "," + _HISTORY_VERSIONS + f"""
SELECT {", ".join(tables.HISTORY_COLUMNS)}, valid_from FROM history_runs_versions
WHERE valid_from <= TIMESTAMP '{AS_OF_DEFAULT}' AND (valid_to IS NULL OR valid_to > TIMESTAMP '{AS_OF_DEFAULT}')"""

SNAPSHOT_CHANGES_SQL = _WITH + RUN_STATUS_SQL + "," + _HISTORY_VERSIONS + """,
opened AS (SELECT unique_id, valid_from AS t, electricity_value_gwh AS new_gwh FROM history_runs_versions),
closed AS (SELECT unique_id, valid_to AS t, electricity_value_gwh AS old_gwh FROM history_runs_versions
           WHERE valid_to IS NOT NULL)
SELECT coalesce(o.unique_id, c.unique_id) AS unique_id, coalesce(o.t, c.t) AS changed_at,
  CASE WHEN o.unique_id IS NOT NULL AND c.unique_id IS NOT NULL THEN 'updated'
       WHEN o.unique_id IS NOT NULL THEN 'inserted' ELSE 'deleted' END AS change,
  c.old_gwh, o.new_gwh
FROM opened o FULL OUTER JOIN closed c ON o.unique_id = c.unique_id AND o.t = c.t"""

RUN_BACKFILL_SQL = _WITH + RUN_STATUS_SQL + """
SELECT run_date, CASE WHEN failed_check IS NULL THEN 'ok' ELSE 'failed' END AS status, failed_check,
  CASE WHEN failed_check IN ('raw demand key', 'weather history key', 'weather forecast key') THEN 0
       ELSE history_rows END AS history_rows,
  CASE WHEN failed_check IN ('raw demand key', 'weather history key', 'weather forecast key') THEN 0
       ELSE future_rows END AS future_rows,
  CASE WHEN failed_check IN ('raw demand key', 'weather history key', 'weather forecast key', 'history not null')
       THEN 0 ELSE final_rows END AS final_rows
FROM run_status"""
