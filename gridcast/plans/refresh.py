"""The daily refresh of one run, and the backfill that replays every landed run through it.

One run, in order, each step reading what the previous one stored:

1. decode the run's demand and weather pages once, keeping rejected pages and unreadable records
   aside (stored per run);
2. build the raw demand, weather history and weather forecast tables and check their keys; only if
   all three pass are they stored as the new raw tables (the previous ones stay otherwise);
3. build history and future from the stored raw tables; history must have no NULL period; both are
   stored and their change histories advanced;
4. take the forecasting service's predictions of the run, attach the future weather, union with
   the history into the timeline, label it into the final table; both are stored *before* the
   timeline's NULL-period test, as published reports are; a failed test skips the final snapshot.

Every step's output goes to a new folder and counts only once committed, so a failed step leaves
the previous outputs readable, and a restarted run resumes at the first step without output. The
run's outcome is stored last; a run that already has one is not run again, unless it failed and the
caller asks for it. Nothing reads the clock: the run date and run time are arguments.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.config import DEMAND_COLUMNS, RUN_CLOCK, WEATHER_COLUMNS
from gridcast.functions.values import period_to_timestamp
from gridcast.operators import forecast, ingest, tables
from gridcast.operators.quality import CheckResult, duplicate_keys
from gridcast.operators.snapshot import Snapshot
from gridcast.plans.inputs import RunInputs
from gridcast.session import checkpointed, new_workspace, shared_root
from gridcast.sources import feeds, landed
from gridcast.sources.storage import TableStore, path_exists

CHECK_ORDER = [
    "raw demand key",
    "weather history key",
    "weather forecast key",
    "history not null",
    "timeline not null",
]

#: Why a failed run can't be repeated.
LATER_RUN = "later run applied"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_check", T.StringType()),
        T.StructField("history_rows", T.LongType()),
        T.StructField("future_rows", T.LongType()),
        T.StructField("final_rows", T.LongType()),
    ]
)


@dataclass
class RunOutcome:
    run_date: str
    status: str = "ok"
    failed_check: str | None = None
    history_rows: int = 0
    future_rows: int = 0
    final_rows: int = 0


class Warehouse:
    """Stored tables, per-run step outputs and the three change histories, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = TableStore(spark, f"{self.root}/tables")
        self.history_snapshot = Snapshot(
            spark,
            f"{self.root}/snapshots/history",
            "unique_id",
            ["period", "electricity_value_gwh"],
            tables.HISTORY_COLUMNS,
        )
        self.future_snapshot = Snapshot(
            spark, f"{self.root}/snapshots/future", "unique_id", ["period"], tables.FUTURE_COLUMNS
        )
        self.final_snapshot = Snapshot(
            spark,
            f"{self.root}/snapshots/final",
            "unique_id",
            ["period", "electricity_value_gwh"],
            tables.FINAL_COLUMNS,
        )

    def landing(self, feed: str, run_date: str) -> DataFrame | None:
        """The decoded pages of one run from the shared landing table, if a backfill decoded that
        run; None otherwise (a run landed after the backfill decodes its own pages)."""
        store = TableStore(self.spark, f"{self.root}/landing")
        folder = store.latest_version(feed)
        if folder is None or not path_exists(self.spark, f"{store.table_path(feed)}/{folder}/run_date={run_date}"):
            return None
        return store.read_version(feed, folder).where(F.col("run_date") == F.to_date(F.lit(run_date)))

    def prepare_landing(self, tables_dir: str) -> None:
        """Decode every run's pages in one job per feed, stored partitioned by run date."""
        store = TableStore(self.spark, f"{self.root}/landing")
        if not store.has("demand"):
            pages = landed.demand_pages(self.spark, tables_dir)
            store.write("demand", feeds.demand_landing(pages), "all", partition_by=["run_date"])
        if not store.has("weather"):
            pages = landed.weather_pages(self.spark, tables_dir).where(F.col("endpoint").isin("archive", "forecast"))
            store.write("weather", feeds.weather_landing(pages), "all", partition_by=["run_date"])

    def latest_run_ts(self) -> str | None:
        """Run time of the newest run in any of the change histories."""
        times = [s.latest_run_ts() for s in (self.history_snapshot, self.future_snapshot, self.final_snapshot)]
        return max((t for t in times if t), default=None)

    def attempts(self, run_date: str) -> int:
        """How often the run was brought to an end."""
        return len(TableStore(self.spark, f"{self.root}/outcomes").versions(run_date.replace("-", "")))

    def version(self, run_date: str) -> str:
        """What the tables of the run's present attempt are called; those of a later one sort after it."""
        return f"{run_date.replace('-', '')}x{self.attempts(run_date):03d}"

    def run_table(self, run_date: str, name: str) -> DataFrame:
        """The table that the run's last attempt stored."""
        version = f"{run_date.replace('-', '')}x{self.attempts(run_date) - 1:03d}-"
        return self.tables.read_version(name, [v for v in self.tables.versions(name) if v.startswith(version)][-1])

    def steps(self, version: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/runs/{version}")

    def outcome(self, run_date: str) -> RunOutcome | None:
        """How the run's last attempt ended, if any did."""
        stored = TableStore(self.spark, f"{self.root}/outcomes").read(run_date.replace("-", ""), OUTCOME_SCHEMA)
        if stored is None:
            return None
        row = stored.first()
        return RunOutcome(
            str(row["run_date"]),
            row["status"],
            row["failed_check"],
            int(row["history_rows"]),
            int(row["future_rows"]),
            int(row["final_rows"]),
        )


def _stored(store: TableStore, name: str, version: str, build) -> DataFrame:
    """The committed output of a step, computing and storing it first if it is missing."""
    existing = store.read(name)
    if existing is not None:
        return existing
    store.write(name, build(), version)
    return store.read(name)


def _publish(wh: Warehouse, name: str, df: DataFrame, version: str) -> DataFrame:
    """Store ``df`` as this run's version of a published table (unless the run already did) and
    return exactly that version; readers of the table take the newest run's version."""
    mine = [v for v in wh.tables.versions(name) if v.startswith(version + "-")]
    if mine:
        return wh.tables.read_version(name, mine[-1])
    return wh.spark.read.parquet(wh.tables.write(name, df, version))


@dataclass
class _Built:
    """What a run's build phase leaves for its advance phase."""

    outcome: RunOutcome
    failed: CheckResult | None = None
    history: DataFrame | None = None
    future: DataFrame | None = None
    final: DataFrame | None = None
    history_keys_ok: bool = False
    future_keys_ok: bool = False


def refresh_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: str,
    warehouse: Warehouse,
    run_clock: str = RUN_CLOCK,
    forecaster: str | None = None,
    repeat_failed: bool = False,
) -> RunOutcome:
    """Run the daily refresh for ``run_date`` against ``warehouse``; returns the run's outcome.

    A run that has ended is not run again, but with ``repeat_failed`` a failed one is: it decodes its
    pages afresh, as they are now, and its tables take the place of the failed attempt's. Once a later run
    is in the change histories, the repeat is refused: nothing is written, and the outcome says so.

    ``forecaster`` chooses the predictions the timeline publishes: ``None`` takes those the
    forecasting service returned for the run; ``"ridge"`` or ``"baseline"`` trains that model on the
    stored history, stores the model and forecast tables, and publishes its predictions.
    """
    done = warehouse.outcome(run_date)
    if done is not None and not (repeat_failed and done.status == "failed"):
        return done
    if done is not None and (warehouse.latest_run_ts() or "") > f"{run_date} {run_clock}":
        return RunOutcome(run_date, "refused", LATER_RUN)
    built = _build(spark, tables_dir, run_date, warehouse, forecaster)
    return _advance(warehouse, run_date, built, run_clock)


def _own_forecasts(warehouse: Warehouse, history: DataFrame, future: DataFrame, run: Column, version: str, model: str) -> DataFrame:
    """Train ``model`` on the run's stored history, store models and predictions, return the
    predictions shaped as the service returns them."""
    keys = ["run_date", "subba"]
    training = checkpointed(tables.training_input(history.withColumn("run_date", run)))
    grid = future.withColumn("run_date", run).select(*keys, "period", *WEATHER_COLUMNS)
    if model == "baseline":
        models = forecast.baseline_fit(training, keys)
        scored = forecast.baseline_predict(models, grid, keys, day="period")
    else:
        models = _publish(warehouse, "models", forecast.fit(training, keys), version)
        scored = forecast.predict(models, grid, keys, day="period")
    per_day = scored.groupBy(*keys, "period").agg(
        F.avg("forecast").alias("forecast"),
        F.avg("lower_bound").alias("lower_bound"),
        F.avg("upper_bound").alias("upper_bound"),
    )
    predictions = per_day.select(
        "run_date",
        F.lit(f"gridcast_{model}").alias("model_name"),
        F.col("subba").alias("series"),
        period_to_timestamp("period").alias("ts"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )
    return _publish(warehouse, "forecast", predictions, version)


def _build(
    spark: SparkSession, tables_dir: str, run_date: str, warehouse: Warehouse, forecaster: str | None = None
) -> _Built:
    """Decode, check and store the run's tables: everything that does not depend on earlier runs."""
    version = warehouse.version(run_date)
    steps = warehouse.steps(version)
    repeated = warehouse.attempts(run_date) > 0
    inputs = RunInputs(spark, tables_dir, run_date)
    built = _Built(RunOutcome(run_date))
    run = F.to_date(F.lit(run_date))

    # 1. Decode each page once. The landing tables hold every record of the valid pages, every
    #    rejected page with its reason, and (period NULL) the quarantined records.
    demand_landing = None if repeated else warehouse.landing("demand", run_date)
    if demand_landing is None:
        demand_landing = _stored(steps, "demand_landing", version, lambda: feeds.demand_landing(inputs.demand_pages))
    weather_landing = None if repeated else warehouse.landing("weather", run_date)
    if weather_landing is None:
        weather_pages = inputs.weather_pages.where(F.col("endpoint").isin("archive", "forecast"))
        weather_landing = _stored(steps, "weather_landing", version, lambda: feeds.weather_landing(weather_pages))
    records = feeds.landed_records(demand_landing)
    days = feeds.landed_records(weather_landing)

    # 2. Raw tables, replaced only when every key check passes (one job for the three checks).
    raw_demand = ingest.raw_demand(records, inputs.parent, inputs.timezone, inputs.start)
    weather_history = ingest.raw_weather_history(
        days.where(F.col("endpoint") == "archive"), inputs.latitude, inputs.longitude, inputs.start
    )
    weather_forecast = ingest.raw_weather_forecast(
        days.where(F.col("endpoint") == "forecast"), inputs.latitude, inputs.longitude
    )
    counts = _counts(
        [
            (CHECK_ORDER[0], duplicate_keys(raw_demand, ["period", "subba"])),
            (CHECK_ORDER[1], duplicate_keys(weather_history, ["period"])),
            (CHECK_ORDER[2], duplicate_keys(weather_forecast, ["period"])),
        ]
    )
    built.failed = _first_failure([CheckResult(name, counts[name]) for name in CHECK_ORDER[:3]])
    if built.failed:
        return built
    raw_demand, weather_history, weather_forecast = _concurrently(
        lambda: _publish(warehouse, "raw_demand", raw_demand.select(*DEMAND_COLUMNS), version),
        lambda: _publish(warehouse, "weather_history", weather_history.select("period", *WEATHER_COLUMNS), version),
        lambda: _publish(warehouse, "weather_forecast", weather_forecast.select("period", *WEATHER_COLUMNS), version),
    )

    # 3. History and future from the stored raw tables; one job counts rows and checks keys.
    history = tables.history(raw_demand.withColumn("run_date", run), weather_history.withColumn("run_date", run))
    future = tables.future(weather_forecast.withColumn("run_date", run), raw_demand.withColumn("run_date", run))
    history = history.drop("run_date")
    future = future.drop("run_date")
    stats = _profile(history, future)
    built.outcome.history_rows = stats["history_rows"]
    built.outcome.future_rows = stats["future_rows"]
    built.failed = _first_failure([CheckResult(CHECK_ORDER[3], stats["history_null_period"])])
    if built.failed:
        return built
    built.history, built.future = _concurrently(
        lambda: _publish(warehouse, "history", history, version),
        lambda: _publish(warehouse, "future", future, version),
    )
    built.history_keys_ok = stats["history_bad_keys"] == 0
    built.future_keys_ok = stats["future_bad_keys"] == 0

    # 4. Timeline and final, stored before the timeline's test.
    if forecaster is None:
        forecasts = tables.service_forecasts(inputs.model_forecasts, inputs.model_name)
    else:
        forecasts = _own_forecasts(warehouse, built.history, built.future, run, version, forecaster)
    fw = tables.forecast_weather(forecasts, built.future.withColumn("run_date", run))
    timeline = tables.timeline(built.history.withColumn("run_date", run), fw).drop("run_date")
    timeline = _publish(warehouse, "timeline", timeline.select(*tables.TIMELINE_COLUMNS), version)
    built.final = _publish(warehouse, "final", tables.final(timeline).select(*tables.FINAL_COLUMNS), version)
    row = built.final.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("period").isNull()).alias("nulls")
    ).first()
    built.outcome.final_rows = int(row["rows"])
    built.failed = _first_failure([CheckResult(CHECK_ORDER[4], int(row["nulls"]))])
    return built


def _advance(warehouse: Warehouse, run_date: str, built: _Built, run_clock: str = RUN_CLOCK) -> RunOutcome:
    """Advance the change histories with a built run, in run order, and store the run's outcome.

    Snapshots change nothing for a run that failed a key or history check, or whose sources carry
    NULL or repeated keys; the final snapshot also skips a run whose timeline test failed.
    """
    run_ts = f"{run_date} {run_clock}"
    again = {"keys_checked": True, "repeat": warehouse.attempts(run_date) > 0}
    reached_snapshots = built.history is not None and built.history_keys_ok
    if reached_snapshots:
        advances = [lambda: warehouse.history_snapshot.advance(built.history, run_ts, **again)]
        if built.future_keys_ok:
            advances.append(lambda: warehouse.future_snapshot.advance(built.future, run_ts, **again))
        _concurrently(*advances)
        if built.failed is None:
            run = F.to_date(F.lit(run_date))
            resolved = tables.resolve_keys(built.final.withColumn("run_date", run)).drop("run_date")
            warehouse.final_snapshot.advance(resolved, run_ts, **again)
    return _finish(warehouse, built.outcome, built.failed)


def _concurrently(*steps):
    """Run independent steps as concurrent Spark jobs; results in the order given.

    Each step is a small job at the scale of one run, so submitting them together keeps the
    cluster busy instead of waiting on each job's scheduling in turn.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _counts(named: list[tuple[str, DataFrame]]) -> dict[str, int]:
    """Row counts of several frames, computed in one Spark job."""
    parts = [df.select(F.lit(name).alias("name")) for name, df in named]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["name"]: int(r["n"]) for r in union.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: found.get(name, 0) for name, _ in named}


def _profile(history: DataFrame, future: DataFrame) -> dict[str, int]:
    """Row counts, NULL periods and NULL or repeated keys of history and future, in one job."""

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        per_key = df.groupBy("unique_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("period").isNull()).alias("np")
        )
        return per_key.agg(
            F.sum("n").alias("rows"),
            F.sum("np").alias("null_period"),
            F.sum(F.when(F.col("unique_id").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("bad_keys"),
        ).select(F.lit(prefix).alias("t"), "*")

    rows = stats(history, "history").unionByName(stats(future, "future")).collect()
    out = {}
    for r in rows:
        out[f"{r['t']}_rows"] = int(r["rows"] or 0)
        out[f"{r['t']}_null_period"] = int(r["null_period"] or 0)
        out[f"{r['t']}_bad_keys"] = int(r["bad_keys"] or 0)
    return out


def _first_failure(checks: list[CheckResult]) -> CheckResult | None:
    for c in checks:
        if not c.passed:
            return c
    return None


def _finish(warehouse: Warehouse, outcome: RunOutcome, failed: CheckResult | None) -> RunOutcome:
    if failed is not None:
        outcome.status = "failed"
        outcome.failed_check = failed.name
    row = [
        (
            _to_date(outcome.run_date),
            outcome.status,
            outcome.failed_check,
            outcome.history_rows,
            outcome.future_rows,
            outcome.final_rows,
        )
    ]
    store = TableStore(warehouse.spark, f"{warehouse.root}/outcomes")
    store.write(outcome.run_date.replace("-", ""), warehouse.spark.createDataFrame(row, OUTCOME_SCHEMA), "outcome")
    return outcome


def _to_date(text: str):
    import datetime

    return datetime.date.fromisoformat(text)


def run_dates(spark: SparkSession, tables_dir: str) -> list[str]:
    """The run dates present in the landed demand, ascending (one small row per run)."""
    rows = landed.demand_pages(spark, tables_dir).select("run_date").distinct().orderBy("run_date").collect()
    return [str(r["run_date"]) for r in rows]


def backfill(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse, parallel_runs: int = 4
) -> list[RunOutcome]:
    """Replay every landed run in date order; finished runs are skipped, so a restart resumes.

    The pages of all runs are decoded first, in one job per feed. Runs are then built concurrently
    (up to ``parallel_runs`` at a time; a build depends on no other run) and advanced strictly in
    date order, since each snapshot step reads the state the previous run left.
    """
    dates = run_dates(spark, tables_dir)
    pending = [d for d in dates if warehouse.outcome(d) is None]
    if not pending:
        return [warehouse.outcome(d) for d in dates]
    warehouse.prepare_landing(tables_dir)
    outcomes = []
    with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
        builds = {d: pool.submit(_build, spark, tables_dir, d, warehouse) for d in pending}
        for d in dates:
            done = warehouse.outcome(d)
            outcomes.append(done if done is not None else _advance(warehouse, d, builds[d].result()))
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: list[RunOutcome], attempts: list[int] | None = None) -> DataFrame:
    """One row per outcome, with its number if ``attempts`` are given."""
    rows = [
        (_to_date(o.run_date), o.status, o.failed_check, o.history_rows, o.future_rows, o.final_rows)
        for o in outcomes
    ]
    if attempts is None:
        return spark.createDataFrame(rows, OUTCOME_SCHEMA)
    run, *fields = OUTCOME_SCHEMA
    schema = T.StructType([run, T.StructField("attempt", T.IntegerType()), *fields])
    return spark.createDataFrame([(row[0], n, *row[1:]) for n, row in zip(attempts, rows)], schema)


def _landed_state(spark: SparkSession, tables_dir: str) -> str:
    """Sizes and newest rows of the landed tables, read without their bodies; changes when something lands."""
    tables_read = {
        landed.demand_pages: ("page_id", "fetched_at"),
        landed.weather_pages: ("page_id", "fetched_at"),
        landed.model_forecasts: ("scored_at",),
    }
    states = [read(spark, tables_dir).agg(F.count("*"), *[F.max(c) for c in newest]).first() for read, newest in tables_read.items()]
    return "|".join(str(tuple(state)) for state in states)


def session_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse this Spark application keeps for ``tables_dir`` as it is now.

    Replays are shared until more lands; then a fresh replay begins.
    """
    state = f"{spark.sparkContext.applicationId}|{tables_dir}|{_landed_state(spark, tables_dir)}"
    tag = hashlib.sha1(state.encode()).hexdigest()[:16]
    return Warehouse(spark, f"{shared_root(spark)}/gridcast/warehouse-{tag}")


_REPLAY_LOCKS: dict[str, threading.Lock] = {}
_REPLAY_LOCKS_GUARD = threading.Lock()


def replayed_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The application's warehouse for ``tables_dir`` with every landed run replayed.

    Jobs of one application share it; concurrent callers wait for one replay instead of racing.
    """
    wh = session_warehouse(spark, tables_dir)
    with _REPLAY_LOCKS_GUARD:
        lock = _REPLAY_LOCKS.setdefault(wh.root, threading.Lock())
    with lock:
        backfill(spark, tables_dir, wh)
    return wh


# ---------------------------------------------------------------------------------------------
# Jobs


def daily_refresh(spark: SparkSession, tables_dir: str, run_date: str = "2024-11-26") -> DataFrame:
    """Run one whole daily refresh in a fresh warehouse and return the final rows of the run."""
    wh = Warehouse(spark, new_workspace(spark, "refresh"))
    refresh_run(spark, tables_dir, run_date, wh)
    stored = wh.tables.read("final")
    if stored is not None:
        return stored
    return RunInputs(spark, tables_dir, run_date).final.select(*tables.FINAL_COLUMNS)


def daily_refresh_own_forecast(spark: SparkSession, tables_dir: str, run_date: str = "2024-11-26") -> DataFrame:
    """Run one daily refresh that trains the ridge model on the stored history and publishes its
    predictions in the timeline; returns the final rows of the run."""
    wh = Warehouse(spark, new_workspace(spark, "refresh-own-forecast"))
    refresh_run(spark, tables_dir, run_date, wh, forecaster="ridge")
    stored = wh.tables.read("final")
    if stored is None:
        raise RuntimeError(f"the refresh of {run_date} stopped before publishing its final table")
    return stored


def run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all landed runs in date order through the daily refresh; one outcome row per run."""
    wh = replayed_warehouse(spark, tables_dir)
    return outcomes_frame(spark, [wh.outcome(d) for d in run_dates(spark, tables_dir)])
