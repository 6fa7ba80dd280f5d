"""Daily models that are kept current by the days that changed, instead of being fitted again on all history.

A model is a mean for each weekday, plus a line of the remainder on the day's temperature. It follows from
a few sums per weekday. Days that are new, gone or revised are added to these sums or taken back from them.
The sums are decimals, so a day that is taken back leaves no trace, however large its reading was, and a
model is the same whether its days came at once or one by one.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import MIN_TRAINING_ROWS
from gridcast.session import checkpointed
from gridcast.sources.published import PublishedTables

# Executors then need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ["subba", "timezone"]
#: Readings and temperatures count to nine decimals, up to a billion.
EXACT = "decimal(18,9)"
SUMS = {
    "days": "1",
    "y": "gwh",
    "yy": "gwh * gwh",
    "warm_days": "if(t is null, 0, 1)",
    "warm_y": "if(t is null, 0, gwh)",
    "t": "coalesce(t, 0)",
    "tt": "coalesce(t * t, 0)",
    "ty": "coalesce(t * gwh, 0)",
}
SUM_TYPE = "decimal(38,18)"
MODEL = "run_date date, subba string, timezone string, rows long, changed_days long, mean double, weekday_means map<int, double>, slope double, intercept double, sigma double"


def update_models(published: PublishedTables, days: DataFrame, run_dates: list[str], min_rows: int = MIN_TRAINING_ROWS) -> DataFrame | None:
    """Bring the stored models up to date with each of ``run_dates`` and return the models after each run.

    ``days`` holds each run's full history: ``run_date``, the series, ``period``, ``gwh`` and ``t``, one row
    a day, where only ``t`` and ``timezone`` may be null. Runs up to the last one applied are left out, so a
    repeated run changes nothing, and None is returned if no run is left. The models, their sums and the days
    they rest on are replaced together, so a run that breaks off leaves the state before it.

    The models have the columns that ``forecast.baseline_predict`` takes, and ``changed_days``: how many days
    are new, gone or different since the run before. Series with fewer than ``min_rows`` days have no model.
    """
    stored = published.current()
    since = stored.entries["model_days"].run_date if "model_days" in stored.entries else None
    new_runs = sorted(run for run in run_dates if since is None or run > since)
    if not new_runs:
        return None
    usable = F.col("run_date").isin(*map(_day, new_runs)) & F.col("gwh").try_cast(EXACT).isNotNull()
    days = days.where(usable).select("run_date", *SERIES, "period", "gwh", "t")
    runs = F.create_map(*[x for number, run in enumerate(new_runs, 1) for x in (_day(run), F.lit(number))])
    days = checkpointed(days.withColumn("run", runs[F.col("run_date")]).drop("run_date"))
    before = days.limit(0) if since is None else stored.read("model_days").withColumn("run", F.lit(0))
    sums = changed_sums(days.unionByName(before), len(new_runs))
    if since is not None:
        sums = sums.unionByName(stored.read("model_sums").withColumns({"run": F.lit(0), "changed_days": F.lit(0).cast("long")}))
    after_each = checkpointed(running_sums(sums, len(new_runs)))
    run_date = F.element_at(F.array(*map(_day, new_runs)), F.col("run")).alias("run_date")
    weekdays = F.collect_list(F.when(F.col("days") > 0, F.struct("weekday", *SUMS))).alias("weekdays")
    series = after_each.groupBy("run", *SERIES).agg(F.sum("days").cast("long").alias("rows"), F.sum("changed_days").alias("changed_days"), weekdays)
    series = series.where(F.col("rows") >= min_rows).select(run_date, *SERIES, "rows", "changed_days", "weekdays")
    last = F.col("run") == len(new_runs)
    tables = {
        "models": series.mapInArrow(_solved, MODEL),
        "model_sums": after_each.where(last & (F.col("days") > 0)).drop("run", "changed_days"),
        "model_days": days.where(last).drop("run"),
    }
    return published.replace(tables, new_runs[-1]).read("models")


def _day(run: str):
    return F.to_date(F.lit(run))


def changed_sums(days: DataFrame, last_run: int) -> DataFrame:
    """What each run adds to the sums of each series and weekday, from the days that changed since the run before.

    Runs are numbered without gaps. Days of run 0 are known already.
    """
    of_day = Window.partitionBy(*SERIES, "period").orderBy("run")
    row = F.struct("run", "gwh", "t")
    days = days.withColumns({"earlier": F.lag(row).over(of_day), "later": F.lead(row).over(of_day)})
    held = F.coalesce(F.expr("earlier.run = run - 1"), F.lit(False))
    same_before, same_after = (held_then & F.expr(f"{side}.gwh = gwh and {side}.t <=> t") for side, held_then in (("earlier", held), ("later", F.expr("later.run <=> run + 1"))))
    comes = F.when(~same_before, F.struct(F.col("run"), F.lit(1).alias("sign"), F.lit(1).alias("changed")))
    # A revised day is counted once, where its new reading comes.
    goes = F.when(~same_after, F.struct((F.col("run") + 1).alias("run"), F.lit(-1).alias("sign"), F.expr("if(later.run <=> run + 1, 0, 1)").alias("changed")))
    exact = [F.col(c).try_cast(EXACT).alias(c) for c in ("gwh", "t")]
    events = days.select(*SERIES, "period", *exact, F.explode(F.array_compact(F.array(comes, goes))).alias("event"))
    events = events.where(F.col("event.run").between(1, last_run))
    sums = [F.sum(F.col("event.sign") * F.expr(value).cast(SUM_TYPE)).cast(SUM_TYPE).alias(name) for name, value in SUMS.items()]
    weekday = F.dayofweek("period").alias("weekday")
    return events.groupBy(F.col("event.run").alias("run"), *SERIES, weekday).agg(*sums, F.sum("event.changed").alias("changed_days"))


def running_sums(sums: DataFrame, last_run: int) -> DataFrame:
    """The sums of each series and weekday after each run from 1 to ``last_run``."""
    of_weekday = Window.partitionBy(*SERIES, "weekday").orderBy("run")
    until = F.coalesce(F.lead("run").over(of_weekday) - 1, F.lit(last_run))
    total = {name: F.sum(name).over(of_weekday).cast(SUM_TYPE) for name in SUMS}
    held = sums.select("run", *SERIES, "weekday", "changed_days", until.alias("until"), *[value.alias(name) for name, value in total.items()])
    every = held.withColumn("at", F.explode(F.sequence("run", "until"))).where("at > 0")
    changed = F.when(F.col("at") == F.col("run"), F.col("changed_days")).otherwise(0).alias("changed_days")
    return every.select(F.col("at").alias("run"), *SERIES, "weekday", changed, *SUMS)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        models = [_model(weekdays) for weekdays in batch.column("weekdays").to_pylist()]
        columns = [batch.column(name) for name in ("run_date", *SERIES, "rows", "changed_days")]
        means = pa.array([m["weekday_means"] for m in models], pa.map_(pa.int32(), pa.float64()))
        mean, *line = (pa.array([m[name] for m in models], pa.float64()) for name in ("mean", "slope", "intercept", "sigma"))
        names = ["run_date", *SERIES, "rows", "changed_days", "mean", "weekday_means", "slope", "intercept", "sigma"]
        yield pa.RecordBatch.from_arrays([*columns, mean, means, *line], names)


def _model(weekdays: list[dict]) -> dict:
    """The model of a series from its sums, in fractions, so that nothing is lost where large sums cancel."""
    sums = [{name: Fraction(value) for name, value in weekday.items()} for weekday in weekdays]
    total = {name: sum(s[name] for s in sums) for name in SUMS}
    means = [s["y"] / s["days"] for s in sums]
    # Remainders after the weekday's mean: their sum where there is a temperature, and with it.
    rest = sum(s["warm_y"] - s["warm_days"] * mean for s, mean in zip(sums, means))
    rest_t = sum(s["ty"] - s["t"] * mean for s, mean in zip(sums, means))
    n, t, tt = total["warm_days"], total["t"], total["tt"]
    spread = n * tt - t * t
    slope = (n * rest_t - rest * t) / spread if spread else Fraction(0)
    intercept = (rest - slope * t) / n if spread else Fraction(0)
    explained = intercept * n + slope * t
    squares = total["yy"] - sum(s["y"] * mean for s, mean in zip(sums, means))
    squares += intercept * (intercept * n + 2 * slope * t - 2 * rest) + slope * (slope * tt - 2 * rest_t)
    days = total["days"]
    variance = (squares - explained * explained / days) / (days - 1) if days > 1 else Fraction(0)
    return {
        "mean": float(total["y"] / days),
        "weekday_means": [(int(s["weekday"]), float(mean)) for s, mean in zip(sums, means)],
        "slope": float(slope),
        "intercept": float(intercept),
        "sigma": math.sqrt(variance),
    }
