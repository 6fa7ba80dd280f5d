"""Type-2 change history (slowly changing dimension) of a keyed table, advanced run by run.

A snapshot compares the source of a run with the open versions by key, NULL-safely on the checked
columns only (Kimball and Ross, 2013):

==============  ==============  ================  =========================================
Open version    Row in source   Checked columns   Result
==============  ==============  ================  =========================================
no              yes             --                open a version (also for a returning key)
yes             yes             equal             keep the old version whole
yes             yes             different         close it at the run time, open a new one
yes             no              --                close it at the run time (hard delete)
==============  ==============  ================  =========================================

Closed versions never change. ``valid_to`` is NULL while a version is open and excludes its end.
``version_id`` is a hash of the key and ``valid_from``.

Storage: each run writes one new folder holding the versions it closed and all versions open after
it, in one committed Spark write, partitioned by state. The history is the closed versions of every committed run plus
the open versions of the newest one, so a run rewrites the open set, never the whole history, and an
interrupted run leaves the previous state readable. The merge is a full outer join of open versions
with the source on the key: one shuffle of each side, with no row or group sent to the Spark driver.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.quality import CheckResult, check_key
from gridcast.sources.storage import committed_folders

VERSION_COLUMNS = ["valid_from", "valid_to", "version_id"]


class SnapshotRejected(RuntimeError):
    """A run cannot be applied to a snapshot (bad keys, or an out-of-order run that changes rows)."""


def run_folder_key(run_ts: str) -> str:
    """Sortable folder key of a run time 'YYYY-MM-DD HH:MM:SS'."""
    return run_ts.replace("-", "").replace(":", "").replace(" ", "T")


def _folder_run_ts(folder: str) -> str:
    key = folder.split("=", 1)[-1].split("-")[0]
    d, t = key.split("T")
    return f"{d[0:4]}-{d[4:6]}-{d[6:8]} {t[0:2]}:{t[2:4]}:{t[4:6]}"


def version_id(key: str) -> F.Column:
    return F.sha2(F.concat_ws("|", F.col(key), F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss")), 256)


class Snapshot:
    """The change history of one table, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, check_cols: list[str], columns: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.check_cols = check_cols
        self.columns = columns

    # -- reading -------------------------------------------------------------------------------

    def runs(self) -> list[str]:
        """Committed run folders (``run=<run key>-<attempt>-<nonce>``), oldest first, the last attempt of each run."""
        return list({folder.split("-")[0]: folder for folder in committed_folders(self.spark, self.path)}.values())

    def latest_run_ts(self) -> str | None:
        runs = self.runs()
        return _folder_run_ts(runs[-1]) if runs else None

    def _stored(self, runs: list[str]) -> DataFrame | None:
        """The snapshot as one table partitioned by ``run`` and ``_state``, limited to ``runs``."""
        names = [r.split("=", 1)[1] for r in runs]
        try:
            table = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None  # committed runs that stored no row at all
        return table.where(F.col("run").isin(names))

    def open_versions(self, before: str | None = None) -> DataFrame | None:
        """The versions open after the newest run, or after the newest one earlier than ``before``."""
        runs = [r for r in self.runs() if before is None or _folder_run_ts(r) < before]
        if not runs:
            return None
        table = self._stored(runs[-1:])
        if table is None:
            return None
        return table.where(F.col("_state") == "open").drop("_state", "run", "_fresh")

    def versions(self) -> DataFrame | None:
        """Every version: closed ones of all committed runs, open ones of the newest run.

        Both conditions are on partition columns, so the open versions of older runs are never read.
        """
        runs = self.runs()
        if not runs:
            return None
        table = self._stored(runs)
        if table is None:
            return None
        latest = runs[-1].split("=", 1)[1]
        kept = table.where((F.col("_state") == "closed") | ((F.col("_state") == "open") & (F.col("run") == latest)))
        return kept.select(*self.columns, *VERSION_COLUMNS)

    def no_versions(self, source: DataFrame) -> DataFrame:
        """An empty frame with the columns of :meth:`versions`, for a history of rows like ``source``."""
        never = F.lit(None).cast("timestamp_ntz")
        return source.select(*self.columns, never.alias("valid_from"), never.alias("valid_to"), F.lit(None).cast("string").alias("version_id")).limit(0)

    # -- advancing -----------------------------------------------------------------------------

    def check_source(self, source: DataFrame) -> CheckResult:
        return check_key(source, self.key, "snapshot key")

    def _merge(self, source: DataFrame, run_ts: str, before: str | None = None) -> DataFrame:
        """The open versions against the run's rows, in one full outer join.

        A key whose checked columns changed gives two rows, the closed and the opened version; every
        other key gives one.
        """
        t, never = F.to_timestamp_ntz(F.lit(run_ts)), F.lit(None).cast("timestamp_ntz")
        src = source.select(*self.columns)
        prev = self.open_versions(before)
        if prev is None:
            opened = src.withColumns({"valid_from": t, "valid_to": never})
            return opened.withColumns(
                {"version_id": version_id(self.key), "_state": F.lit("open"), "_fresh": F.lit(True)}
            )
        old = F.struct(*self.columns, "valid_from", "version_id")
        pairs = prev.select(F.col(self.key).alias("_old_key"), old.alias("_old")).join(
            src.select(F.col(self.key).alias("_new_key"), F.struct(*self.columns).alias("_new")),
            F.col("_old_key") == F.col("_new_key"),
            "full_outer",
        )

        def version(side: str, valid_from, valid_to, version_id, state: str, fresh: bool):
            columns = [F.col(f"{side}.{c}").alias(c) for c in self.columns]
            return F.struct(
                *columns,
                valid_from.alias("valid_from"),
                valid_to.alias("valid_to"),
                version_id.alias("version_id"),
                F.lit(state).alias("_state"),
                F.lit(fresh).alias("_fresh"),
            )

        started, known = F.col("_old.valid_from"), F.col("_old.version_id")
        kept = version("_old", started, never, known, "open", False)
        closed = version("_old", started, t, known, "closed", True)
        opened = version("_new", t, never, F.lit(None).cast("string"), "open", True)
        same = F.lit(True)
        for c in self.check_cols:
            same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
        found = (
            F.when(F.col("_old").isNull(), F.array(opened))
            .when(F.col("_new").isNull(), F.array(closed))
            .when(same, F.array(kept))
            .otherwise(F.array(closed, opened))
        )
        rows = pairs.select(F.explode(found).alias("_v")).select("_v.*")
        return rows.withColumn("version_id", F.coalesce("version_id", version_id(self.key)))

    def changes(self, merged: DataFrame) -> int:
        """Versions a merge would close or open."""
        return merged.where(F.col("_fresh")).count()

    def advance(self, source: DataFrame, run_ts: str, keys_checked: bool = False, repeat: bool = False) -> bool:
        """Apply one run's ``source`` at ``run_ts``; returns whether a new state was written.

        Rejects a source with NULL or repeated keys, and a run time not later than the newest stored
        one unless the run changes nothing (so a repeated run is a no-op). With ``repeat``, the newest run
        may be applied anew: its rows replace what its earlier attempt left.
        """
        if not keys_checked:
            check = self.check_source(source)
            if not check.passed:
                raise SnapshotRejected(f"source has {check.failures} NULL or repeated keys")
        latest = self.latest_run_ts()
        again = repeat and latest == run_ts
        merged = self._merge(source, run_ts, before=run_ts if again else None)
        if latest is not None and run_ts <= latest and not again:
            if self.changes(merged) == 0:
                return False
            raise SnapshotRejected(f"run time {run_ts} is not later than stored run {latest}")
        # One partition folder per run and state: readers prune by both.
        attempt = int(self.runs()[-1].split("-")[1]) + 1 if again else 0
        merged.write.mode("errorifexists").partitionBy("_state").parquet(
            f"{self.path}/run={run_folder_key(run_ts)}-{attempt:03d}-{_nonce()}"
        )
        return True


def _nonce() -> str:
    return uuid.uuid4().hex[:8]


def hard_deletes(versions: DataFrame, key: str = "unique_id") -> DataFrame:
    """Versions closed because their key left the source (no version of the key opened then)."""
    closed = versions.where(F.col("valid_to").isNotNull()).select(
        key, "valid_from", F.col("valid_to").alias("closed_at")
    )
    opened = versions.select(F.col(key).alias("_k"), F.col("valid_from").alias("_opened"))
    reopened_same_time = closed.join(
        opened, (closed[key] == opened["_k"]) & (closed["closed_at"] == opened["_opened"]), "left_anti"
    )
    later = versions.groupBy(F.col(key).alias("_k2")).agg(F.max("valid_from").alias("_last_from"))
    out = reopened_same_time.join(later, reopened_same_time[key] == later["_k2"], "left")
    return out.select(
        key,
        "valid_from",
        "closed_at",
        F.coalesce(F.col("_last_from") > F.col("valid_from"), F.lit(False)).alias("returned"),
    )


def as_of(versions: DataFrame, instant: str) -> DataFrame:
    """The versions valid at ``instant`` (no zone): valid_from <= t < valid_to (or open)."""
    t = F.to_timestamp_ntz(F.lit(instant))
    return versions.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    )


def change_log(versions: DataFrame, key: str = "unique_id", value: str = "electricity_value_gwh") -> DataFrame:
    """What happened to each key at each run time: inserted, updated or deleted, with old and new value."""
    opened = versions.select(
        F.col(key).alias("_k"), F.col("valid_from").alias("_t"), F.col(value).alias("new_value")
    ).withColumn("_o", F.lit(True))
    closed = versions.where(F.col("valid_to").isNotNull()).select(
        F.col(key).alias("_k"), F.col("valid_to").alias("_t"), F.col(value).alias("old_value")
    ).withColumn("_c", F.lit(True))
    j = opened.join(closed, ["_k", "_t"], "full_outer")
    change = (
        F.when(F.col("_o").isNotNull() & F.col("_c").isNotNull(), F.lit("updated"))
        .when(F.col("_o").isNotNull(), F.lit("inserted"))
        .otherwise(F.lit("deleted"))
    )
    return j.select(
        F.col("_k").alias(key),
        F.col("_t").alias("changed_at"),
        change.alias("change"),
        "old_value",
        "new_value",
    )


def replay(
    sources: DataFrame,
    runs: DataFrame,
    key: str,
    check_cols: list[str],
    columns: list[str],
) -> DataFrame:
    """All versions after applying every run at once, without stored state.

    ``sources`` holds each applied run's source rows with ``run_date``; ``runs`` lists the applied
    runs with ``run_date`` and ``run_ts`` (one row per run). A version starts where the key was
    absent from the previous applied run or a checked column changed, keeps the columns of its
    first run, and ends at the next applied run that lacks the key or changes it. Windows are
    per key, so a window never holds more rows than there are runs.
    """
    ordered = runs.withColumn("_idx", F.row_number().over(Window.orderBy("run_date")))
    rows = sources.join(F.broadcast(ordered), "run_date", "inner")
    w = Window.partitionBy(key).orderBy("_idx")
    same = F.lag("_idx").over(w) == F.col("_idx") - 1
    for c in check_cols:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    rows = rows.withColumn("_starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    rows = rows.withColumn("_grp", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = rows.groupBy(key, "_grp").agg(
        F.min("_idx").alias("_first"),
        F.max("_idx").alias("_last"),
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("_idx")).alias("_row"),
    )
    starts = ordered.select(F.col("_idx").alias("_first"), F.col("run_ts").alias("valid_from"))
    ends = ordered.select((F.col("_idx") - 1).alias("_last"), F.col("run_ts").alias("valid_to"))
    versions = spans.join(F.broadcast(starts), "_first", "inner").join(F.broadcast(ends), "_last", "left")
    out = versions.select(*[F.col(f"_row.{c}").alias(c) for c in columns], "valid_from", "valid_to")
    return out.withColumn("version_id", version_id(key))
