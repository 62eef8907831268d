"""Event activity over time: hourly buckets per user with empty hours filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

# DuckDB: events and value sums per user and hour, every hour of the span present.
EVENTS_HOURLY_SQL = """
WITH span AS (SELECT date_trunc('hour', min(ts)) AS t0, date_trunc('hour', max(ts)) AS t1 FROM events),
hours AS (SELECT unnest(range(t0, t1 + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM span),
users AS (SELECT DISTINCT user_id FROM events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, date_trunc('hour', ts) AS hour, count(*) AS events, sum(value) AS value_sum
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT u.user_id, h.hour, coalesce(c.events, 0) AS events, coalesce(c.value_sum, 0.0) AS value_sum
FROM users u CROSS JOIN hours h LEFT JOIN c ON c.user_id = u.user_id AND c.hour = h.hour
"""


def hourly_activity(events: DataFrame, key: str = "user_id", ts: str = "ts", value: str = "value") -> DataFrame:
    """Count and value sum per key and hour, from the first to the last hour of the whole table.

    Each key's hours are generated with ``sequence`` from a one-row span, so
    the filled grid needs no join of its own; observed cells are joined on.
    """
    valid = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    cells = valid.groupBy(key, F.date_trunc("hour", ts).cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(value).alias("value_sum"))
    span = valid.agg(F.date_trunc("hour", F.min(ts)).cast("timestamp_ntz").alias("t0"),
                     F.date_trunc("hour", F.max(ts)).cast("timestamp_ntz").alias("t1"))
    grid = valid.select(key).distinct().crossJoin(F.broadcast(span)).select(
        key, F.explode(F.sequence("t0", "t1", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (grid.join(cells, [key, "hour"], "left")
            .select(key, "hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("value_sum", F.lit(0.0)).alias("value_sum")))


def events_hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly_activity(read_table(spark, root, "events"))
