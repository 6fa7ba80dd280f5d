"""Jobs that relate demand to weather: the best location, similar past days, and forecasts gone wrong by the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_RUN_DATE, LATITUDE, LONGITUDE, WEATHER_MEASURES
from gridcast.operators.correlation import best_matches
from gridcast.operators.ingest import location_filter
from gridcast.operators.keys import join_on_keys
from gridcast.plans.inputs import RunInputs
from gridcast.plans.outlook import COMFORT, READINGS_SQL, SERIES, readings, temperatures, weather_slopes
from gridcast.plans.reports import SERVICE_PAIRS_SQL, service_pairs
from gridcast.session import checkpointed

#: Days that a sub-region and a location must share before their correlation counts.
MIN_SHARED_DAYS = 30


def weather_location_match(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """For each sub-region and time zone, the location whose heating and cooling degrees explain its demand best.

    ``r2`` is the squared correlation over the ``days`` that both have, and ``requested_r2`` that of the
    location which the daily run requests.
    """
    inputs = RunInputs(spark, tables_dir, run_date)
    place = ["latitude", "longitude"]
    weather = inputs.weather_history_days.groupBy(*place, "period").agg(F.abs(F.avg("avg_temperature") - COMFORT).alias("x")).where("x is not null")
    demand = checkpointed(readings(inputs).where("gwh is not null").select(*SERIES, "period", "gwh"))
    known = demand.where("period is not null").withColumnRenamed("gwh", "y")
    fits = best_matches(known, SERIES, weather.where("period is not null"), (LATITUDE, LONGITUDE), MIN_SHARED_DAYS)
    # Equally good locations differ in the last digits, by the order in which sums were added.
    order = F.struct(F.round("r2", 12).alias("fit"), (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west"))
    requested = F.max(F.when((F.col("latitude") == LATITUDE) & (F.col("longitude") == LONGITUDE), F.col("r2"))).alias("requested_r2")
    best = fits.groupBy(*SERIES).agg(F.max_by(F.struct(*place, "days", "r2"), order).alias("best"), requested)
    return join_on_keys(demand.select(*SERIES).distinct(), best, SERIES, "left").select(*SERIES, "best.latitude", "best.longitude", "best.days", "best.r2", "requested_r2")


def similar_past_days(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, k: int = 5) -> DataFrame:
    """For each sub-region and coming day, the ``k`` past days of the same weekday with the most similar weather.

    Weather differences count in standard deviations of the past days. Days are compared with each other
    once for all sub-regions; each then takes the nearest on which it has a reading.
    """
    inputs = RunInputs(spark, tables_dir, run_date)
    means = [F.avg(c).alias(c) for c in WEATHER_MEASURES]
    past = inputs.weather_history.where(F.col("period") < F.to_date(F.lit(run_date))).groupBy("period").agg(*means).dropna()
    past = checkpointed(past)
    spread = past.agg(*[F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias(c) for c in WEATHER_MEASURES]).first()
    coming = inputs.weather_forecast.groupBy("period").agg(*means)
    coming = coming.select(F.weekday("period").alias("weekday"), "period", *[F.col(c).alias(f"coming_{c}") for c in WEATHER_MEASURES])
    apart = F.lit(0.0)
    for c in WEATHER_MEASURES:
        if spread[c]:
            apart = apart + F.coalesce(F.pow((F.col(f"coming_{c}") - F.col(c)) / spread[c], F.lit(2.0)), F.lit(0.0))
    days = past.withColumnRenamed("period", "similar_day").withColumn("weekday", F.weekday("similar_day")).join(coming, "weekday")
    days = days.select("period", "similar_day", F.round(F.sqrt(apart), 6).alias("distance"))
    demand = readings(inputs).where("gwh is not null").select(*SERIES, F.col("period").alias("similar_day"), F.col("gwh").alias("demand_gwh"))
    nearest = Window.partitionBy(*SERIES, "period").orderBy("distance", F.desc("similar_day"))
    found = demand.join(days, "similar_day").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return found.select(*SERIES, "period", "rank", "similar_day", "distance", "demand_gwh")


def forecast_error_causes(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """How much of each past forecast's error came from the weather forecast known when it was made.

    The sub-region's response to weather turns the temperature error into demand; the rest is the model's.
    """
    inputs = RunInputs(spark, tables_dir, run_date)
    pairs = service_pairs(spark, tables_dir, run_date).where(F.col("period") < F.to_date(F.lit(run_date)))
    pairs = checkpointed(pairs.select("model_name", "series", "ts", "scored_at", *SERIES, "period", (F.col("forecast") - F.col("actual")).alias("error_gwh")))
    every_run = location_filter(RunInputs(spark, tables_dir).weather_forecast_days)
    known = known_at(every_run, pairs.select("period", "scored_at").distinct())
    observed = temperatures(inputs)
    slopes = weather_slopes(readings(inputs).where("gwh is not null").join(observed, "period"))
    rows = pairs.join(known, ["period", "scored_at"], "left").join(observed.select("period", F.col("t").alias("observed_temperature")), "period", "left")
    rows = join_on_keys(rows, slopes, SERIES, "left")
    degrees = F.abs(F.col("known_temperature") - COMFORT) - F.abs(F.col("observed_temperature") - COMFORT)
    rows = rows.withColumn("weather_gwh", F.col("slope") * degrees)
    columns = ["model_name", "series", "ts", "scored_at", "timezone", "issued_at", "known_temperature", "observed_temperature", "error_gwh", "weather_gwh"]
    return rows.select(*columns, (F.col("error_gwh") - F.col("weather_gwh")).alias("other_gwh"))


def known_at(days: DataFrame, moments: DataFrame) -> DataFrame:
    """The weather forecast of each ``period`` as it was known at ``scored_at``: ``issued_at``, ``known_temperature``.

    Forecasts and moments are put in one order of time, and each moment takes the last forecast before it.
    That is done once for each moment, however many sub-regions were predicted then.
    """
    issued = F.struct(F.col("fetched_at").alias("issued_at"), F.col("avg_temperature").alias("known_temperature"))
    events = days.select("period", F.col("fetched_at").alias("at"), F.lit(0).alias("asks"), "page_id", (-F.col("pos")).alias("place"), issued.alias("issued"))
    nothing = [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ("page_id", "place", "issued")]
    events = events.unionByName(moments.select("period", F.col("scored_at").alias("at"), F.lit(1).alias("asks"), *nothing))
    order = Window.partitionBy("period").orderBy("at", "asks", "page_id", "place")
    last = F.last("issued", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("issued", last).where("asks = 1").select("period", F.col("at").alias("scored_at"), "issued.*")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views).

_D = f"DATE '{DEFAULT_RUN_DATE}'"

WEATHER_LOCATION_MATCH_SQL = READINGS_SQL + f""",
places AS (
  SELECT latitude, longitude, period, abs(avg(avg_temperature) - {COMFORT}) AS x FROM weather_days
  WHERE run_date = {_D} AND endpoint = 'archive' AND period IS NOT NULL
  GROUP BY latitude, longitude, period HAVING avg(avg_temperature) IS NOT NULL
),
fits AS (
  SELECT subba, timezone, latitude, longitude, count(*) AS days, power(corr(gwh, x), 2) AS r2
  FROM readings JOIN places USING (period) WHERE gwh IS NOT NULL GROUP BY ALL
  HAVING count(*) >= {MIN_SHARED_DAYS} AND min(x) < max(x) AND min(gwh) < max(gwh)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subba, timezone ORDER BY round(r2, 12) DESC, latitude, longitude) AS rn,
    max(CASE WHEN latitude = {LATITUDE} AND longitude = {LONGITUDE} THEN r2 END) OVER (PARTITION BY subba, timezone) AS requested_r2
  FROM fits
)
SELECT s.subba, s.timezone, latitude, longitude, days, r2, requested_r2
FROM (SELECT DISTINCT subba, timezone FROM readings WHERE gwh IS NOT NULL) s
  LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.subba = s.subba AND r.timezone IS NOT DISTINCT FROM s.timezone"""

_MEANS = ", ".join(f"avg({c}) AS {c}" for c in WEATHER_MEASURES)
SIMILAR_PAST_DAYS_SQL = READINGS_SQL + f""",
past AS (
  SELECT * FROM (SELECT period, {_MEANS} FROM weather_history WHERE run_date = {_D} AND period < {_D} GROUP BY period)
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in WEATHER_MEASURES)}
),
coming AS (SELECT period, {_MEANS} FROM weather_forecast WHERE run_date = {_D} GROUP BY period),
spread AS (SELECT {", ".join(f"CASE WHEN min({c}) < max({c}) THEN stddev_samp({c}) END AS {c}" for c in WEATHER_MEASURES)} FROM past),
days AS (
  SELECT c.period, p.period AS similar_day,
    round(sqrt({" + ".join(f"coalesce(power((c.{m} - p.{m}) / s.{m}, 2), 0)" for m in WEATHER_MEASURES)}), 6) AS distance
  FROM coming c JOIN past p ON dayofweek(c.period) = dayofweek(p.period) CROSS JOIN spread s
)
SELECT subba, timezone, d.period, CAST(rn AS INTEGER) AS rank, similar_day, distance, gwh AS demand_gwh
FROM (
  SELECT r.subba, r.timezone, d.period, d.similar_day, d.distance, r.gwh,
    row_number() OVER (PARTITION BY r.subba, r.timezone, d.period ORDER BY d.distance, d.similar_day DESC) AS rn
  FROM days d JOIN readings r ON r.period = d.similar_day WHERE r.gwh IS NOT NULL
) d WHERE rn <= 5"""

FORECAST_ERROR_CAUSES_SQL = READINGS_SQL + SERVICE_PAIRS_SQL + f""",
temperatures AS (SELECT period, avg(avg_temperature) AS t FROM weather_history WHERE run_date = {_D} GROUP BY period),
slopes AS (
  SELECT subba, timezone, CASE WHEN min(abs(t - {COMFORT})) < max(abs(t - {COMFORT})) THEN regr_slope(gwh, abs(t - {COMFORT})) ELSE 0 END AS b
  FROM readings JOIN temperatures USING (period) WHERE gwh IS NOT NULL AND t IS NOT NULL GROUP BY subba, timezone
),
issued AS (
  SELECT * FROM weather_days WHERE endpoint = 'forecast' AND latitude = {LATITUDE} AND longitude = {LONGITUDE}
),
past AS (SELECT *, CAST(ts AS DATE) AS day FROM pairs WHERE CAST(ts AS DATE) < {_D}),
known AS (
  SELECT DISTINCT ON (p.day, p.scored_at) p.day, p.scored_at, i.fetched_at AS issued_at, i.avg_temperature AS known_temperature
  FROM (SELECT DISTINCT day, scored_at FROM past) p JOIN issued i ON i.period = p.day AND i.fetched_at <= p.scored_at
  ORDER BY p.day, p.scored_at, i.fetched_at DESC, i.page_id DESC, i.pos
),
rows AS (
  SELECT p.model_name, p.series, p.ts, p.scored_at, p.timezone, k.issued_at, k.known_temperature, t.t AS observed_temperature,
    p.forecast - p.actual AS error_gwh, s.b * (abs(k.known_temperature - {COMFORT}) - abs(t.t - {COMFORT})) AS weather_gwh
  FROM past p LEFT JOIN known k ON k.day = p.day AND k.scored_at = p.scored_at LEFT JOIN temperatures t ON t.period = p.day
    LEFT JOIN slopes s ON s.subba = replace(p.series, '"', '') AND s.timezone IS NOT DISTINCT FROM p.timezone
)
SELECT *, error_gwh - weather_gwh AS other_gwh FROM rows"""
