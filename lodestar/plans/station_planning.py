"""Planning the visits that bring bikes to stations and take them away: forecasts and needed stock."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table

HISTORY_START, VALIDATION_START, FORECAST_START, FORECAST_END = "2023-01-01", "2024-07-01", "2024-10-01", "2025-01-01"
#: Averages of a station's net change, from the finest to the coarsest; the day type tells weekends from working days.
PROFILES = {"by_weekday": ["station_id", "weekday", "hour_of_day"], "by_day_type": ["station_id", "weekend", "hour_of_day"],
            "by_hour": ["station_id", "hour_of_day"]}

# DuckDB: bikes and free docks that a station needs between the visits at 06:00 and 18:00.
STATION_STOCK_SQL = """
WITH moves AS (
  SELECT start_terminal AS station_id, start_date AS t, -1 AS change FROM bike_trips
  UNION ALL
  SELECT end_terminal, end_date, 1 FROM bike_trips),
moments AS (
  SELECT station_id, t, time_bucket(INTERVAL 12 HOUR, t, TIMESTAMP '2000-01-01 06:00:00') AS window_start, sum(change) AS change
  FROM moves WHERE t IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT *, sum(change) OVER (PARTITION BY station_id, window_start ORDER BY t) AS level FROM moments)
SELECT station_id, window_start, CAST(sum(change) AS BIGINT) AS net,
       CAST(greatest(0, -min(level)) AS BIGINT) AS bikes_needed, CAST(greatest(0, max(level)) AS BIGINT) AS docks_needed,
       greatest(0, -min(level)) + greatest(0, max(level)) <= any_value(dock_count) AS enough
FROM levels JOIN stations USING (station_id) GROUP BY station_id, window_start
"""


def bike_moves(trips: DataFrame) -> DataFrame:
    """One row per bike taken (-1) or brought (+1): station_id, t, change.  A missing end brings none."""
    taken = F.struct(F.col("start_terminal").alias("station_id"), F.col("start_date").alias("t"), F.lit(-1).alias("change"))
    brought = F.struct(F.col("end_terminal").alias("station_id"), F.col("end_date").alias("t"), F.lit(1).alias("change"))
    return trips.select(F.inline(F.array(taken, brought))).where("station_id IS NOT NULL AND t IS NOT NULL")


def station_stock(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """What each station needs from one visit (06:00 or 18:00) to the next, where a bike moves at all."""
    moments = (bike_moves(trips).groupBy("station_id", "t").agg(F.sum("change").alias("change"))
               .withColumn("window_start", F.window("t", "12 hours", startTime="6 hours")["start"]))
    levels = moments.selectExpr("*", "sum(change) OVER (PARTITION BY station_id, window_start ORDER BY t) AS level")
    needs = levels.groupBy("station_id", "window_start").agg(
        F.sum("change").alias("net"), F.greatest(F.lit(0), -F.min("level")).alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("level")).alias("docks_needed"))
    return needs.join(stations.select("station_id", "dock_count"), "station_id").select(
        *needs.columns, (F.col("bikes_needed") + F.col("docks_needed") <= F.col("dock_count")).alias("enough"))


def hours_between(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every clock hour from ``start`` to before ``end``, with its place in the week."""
    return spark.sql(f"""
        SELECT hour, weekday(hour) AS weekday, weekday(hour) >= 5 AS weekend, hour(hour) AS hour_of_day
        FROM (SELECT explode(sequence(TIMESTAMP_NTZ '{start}', TIMESTAMP_NTZ '{end}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour)""")


def hourly_net(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Bikes brought minus taken per station and clock hour with moves, from ``start`` to before ``end``."""
    inside = (F.col("t") >= F.lit(start).cast("timestamp_ntz")) & (F.col("t") < F.lit(end).cast("timestamp_ntz"))
    return bike_moves(trips).where(inside).groupBy(
        "station_id", F.date_trunc("hour", "t").cast("timestamp_ntz").alias("hour")).agg(F.sum("change").alias("net"))


def weekly_profile(trips: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """Per station, weekday and hour of day: ``hours`` in the period and their ``mean_net``; quiet hours count as 0."""
    slots = hours_between(trips.sparkSession, start, end).groupBy("weekday", "weekend", "hour_of_day").agg(
        F.count(F.lit(1)).alias("hours"))
    total = hourly_net(trips, start, end).groupBy(
        "station_id", F.weekday("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")).agg(F.sum("net").alias("total"))
    return (stations.select("station_id").distinct().crossJoin(F.broadcast(slots))
            .join(total, ["station_id", "weekday", "hour_of_day"], "left")
            .withColumn("mean_net", F.coalesce("total", F.lit(0)) / F.col("hours")).drop("total"))


def with_profiles(slots: DataFrame, profile: DataFrame) -> DataFrame:
    """Add a station's averages at every level of ``PROFILES`` as ``features``."""
    for name, keys in PROFILES.items():
        level = profile.groupBy(*keys).agg((F.sum(F.col("mean_net") * F.col("hours")) / F.sum("hours")).alias(name))
        slots = slots.join(level, keys)
    return VectorAssembler(inputCols=list(PROFILES), outputCol="features").transform(slots)


def forecast_net(trips: DataFrame, stations: DataFrame, out_dir: str) -> DataFrame:
    """Net change of bikes per station and hour of the forecast period, with its forecast.

    A forecast mixes a station's averages by weekday, by day type and by hour alone.  How much each of them
    counts is learned on the last quarter before the forecast, from averages of the time before that quarter.  Nothing
    after ``FORECAST_START`` enters.  Saves the weights as ``out_dir/model``, the averages as ``out_dir/profile``
    and the root mean squared error as ``out_dir/report``.
    """
    spark = trips.sparkSession
    recent = weekly_profile(trips, stations, VALIDATION_START, FORECAST_START)
    before = weekly_profile(trips, stations, HISTORY_START, VALIDATION_START)
    # All hours of a slot share their features, so its mean, weighted by its hours, gives the same fit as the hours.
    model = LinearRegression(labelCol="mean_net", weightCol="hours", fitIntercept=False, regParam=1e-6,
                             standardization=False).fit(with_profiles(recent, before))
    model.write().save(f"{out_dir}/model")
    weekly_profile(trips, stations, HISTORY_START, FORECAST_START).write.parquet(f"{out_dir}/profile")
    profile = spark.read.parquet(f"{out_dir}/profile")
    slots = model.transform(with_profiles(profile, profile)).select("station_id", "weekday", "hour_of_day", "prediction")
    hours = hours_between(spark, FORECAST_START, FORECAST_END)
    forecast = (slots.join(F.broadcast(hours), ["weekday", "hour_of_day"])
                .join(hourly_net(trips, FORECAST_START, FORECAST_END), ["station_id", "hour"], "left")
                .select("station_id", "hour", F.coalesce("net", F.lit(0)).cast("long").alias("net"),
                        F.col("prediction").alias("predicted")))
    forecast.write.parquet(f"{out_dir}/forecast")
    forecast = spark.read.parquet(f"{out_dir}/forecast")
    error = F.sqrt(F.avg(F.pow(F.col("net") - F.col("predicted"), 2)))
    forecast.agg(error.alias("root_mean_squared_error")).write.json(f"{out_dir}/report")
    return forecast


def plan_station_stock(spark: SparkSession, root: str) -> DataFrame:
    return station_stock(read_table(spark, root, "bike_trips"), read_table(spark, root, "stations"))


def forecast_station_net(spark: SparkSession, root: str) -> DataFrame:
    return forecast_net(read_table(spark, root, "bike_trips"), read_table(spark, root, "stations"),
                        new_output_dir(spark, "station-forecast"))
