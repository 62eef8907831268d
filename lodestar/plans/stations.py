"""Bike-share station usage: flows per hour slot and dispersion of daily starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.profile import missing_profile
from lodestar.sources.tables import SCHEMAS, read_table

# DuckDB: starts, ends and net change per terminal, month, weekday and hour.
STATION_FLOW_SQL = """
WITH legs AS (
  SELECT start_terminal AS terminal, start_date AS t, 1 AS s, 0 AS e FROM bike_trips
  UNION ALL
  SELECT end_terminal, end_date, 0, 1 FROM bike_trips WHERE end_date IS NOT NULL AND end_terminal IS NOT NULL),
g AS (
  SELECT terminal, CAST(date_trunc('month', t) AS DATE) AS month, CAST(isodow(t) - 1 AS INTEGER) AS weekday,
         CAST(hour(t) AS INTEGER) AS hour, sum(s) AS starts, sum(e) AS ends
  FROM legs GROUP BY ALL)
SELECT g.terminal, month, weekday, hour, CAST(starts AS BIGINT) AS starts, CAST(ends AS BIGINT) AS ends,
       CAST(ends - starts AS BIGINT) AS net, st.dock_count
FROM g LEFT JOIN stations st ON st.station_id = g.terminal
"""

# DuckDB: mean and population variance of zero-filled daily starts per terminal.
STATION_DISPERSION_SQL = """
WITH span AS (SELECT min(CAST(start_date AS DATE)) AS d0, max(CAST(start_date AS DATE)) AS d1 FROM bike_trips),
days AS (SELECT CAST(d AS DATE) AS day FROM span, range(d0, d1 + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
terms AS (SELECT DISTINCT start_terminal AS terminal FROM bike_trips),
counts AS (SELECT start_terminal AS terminal, CAST(start_date AS DATE) AS day, count(*) AS c FROM bike_trips GROUP BY 1, 2),
grid AS (SELECT terms.terminal, days.day, coalesce(counts.c, 0) AS c FROM terms CROSS JOIN days
         LEFT JOIN counts ON counts.terminal = terms.terminal AND counts.day = days.day)
SELECT terminal, CAST(count(*) AS INTEGER) AS days, avg(c) AS mean_starts, var_pop(c) AS var_starts,
       var_pop(c) / avg(c) AS ratio
FROM grid GROUP BY terminal
"""


def station_flow(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Starts count at the start terminal and time, ends at the end terminal and time.

    Both legs come from one scan (``inline`` of a two-element array) and one
    aggregation; net is ends minus starts.
    """
    legs = F.array(
        F.struct(F.col("start_terminal").alias("terminal"), F.col("start_date").alias("t"),
                 F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_terminal").alias("terminal"), F.col("end_date").alias("t"),
                 F.lit(0).alias("s"), F.lit(1).alias("e")))
    long = trips.select(F.inline(legs)).where(F.col("terminal").isNotNull() & F.col("t").isNotNull())
    flow = long.groupBy("terminal", F.trunc(F.col("t"), "month").alias("month"),
                        F.weekday("t").alias("weekday"), F.hour("t").alias("hour")).agg(
        F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends"))
    docks = stations.select(F.col("station_id").alias("terminal"), "dock_count")
    return (flow.join(docks, "terminal", "left")
            .select("terminal", "month", "weekday", "hour", "starts", "ends",
                    (F.col("ends") - F.col("starts")).alias("net"), "dock_count"))


def daily_dispersion(trips: DataFrame) -> DataFrame:
    """Mean against population variance of daily starts, days without starts counted as 0.

    Uses sums of counts and squared counts over the days that have starts, so
    the zero-filled station-by-day grid is never built.
    """
    span = trips.agg(
        (F.datediff(F.max(F.to_date("start_date")), F.min(F.to_date("start_date"))) + 1).alias("days"))
    per_day = trips.groupBy(F.col("start_terminal").alias("terminal"),
                            F.to_date("start_date").alias("day")).agg(F.count(F.lit(1)).alias("c"))
    sums = per_day.groupBy("terminal").agg(F.sum("c").alias("s1"), F.sum(F.col("c") * F.col("c")).alias("s2"))
    out = sums.crossJoin(F.broadcast(span))
    mean = F.col("s1") / F.col("days")
    var = F.col("s2") / F.col("days") - mean * mean
    return out.select("terminal", F.col("days").cast("int").alias("days"), mean.alias("mean_starts"),
                      var.alias("var_starts"), (var / mean).alias("ratio"))


def station_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return station_flow(read_table(spark, root, "bike_trips"), read_table(spark, root, "stations"))


def station_daily_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return daily_dispersion(read_table(spark, root, "bike_trips"))


def _missing_sql() -> str:
    parts = []
    for f in SCHEMAS["bike_trips"].fields:
        blank = f"count(*) FILTER (WHERE trim({f.name}) = '')" if f.dataType.simpleString() == "string" else "0"
        parts.append(f"""SELECT '{f.name}' AS "column", count(*) FILTER (WHERE {f.name} IS NULL) AS nulls,
       CAST({blank} AS BIGINT) AS blanks,
       (count(*) FILTER (WHERE {f.name} IS NULL) + {blank}) / count(*) AS share FROM bike_trips""")
    return "\nUNION ALL\n".join(parts)


# DuckDB: nulls and blank strings per column of the bike trips.
MISSING_PROFILE_SQL = _missing_sql()


def missing_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_profile(read_table(spark, root, "bike_trips"))
