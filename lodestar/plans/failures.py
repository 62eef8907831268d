"""Equipment failure records: typing with quarantine, gaps between failures, reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import US_OR_ISO_DATE, parse_date_formats
from lodestar.operators.window import bucketed_lag
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table

# DuckDB: the valid, typed failures (repeats kept).
VALID_FAILURES_SQL = """
WITH typed AS (
  SELECT trim(system) AS system, trim(item) AS item,
         CASE WHEN regexp_full_match(failure_observation, '\\d{1,2}/\\d{1,2}/\\d{4}')
                THEN try_strptime(failure_observation, '%m/%d/%Y')
              WHEN regexp_full_match(failure_observation, '\\d{4}-\\d{2}-\\d{2}')
                THEN try_strptime(failure_observation, '%Y-%m-%d') END::DATE AS failed_on,
         repair_time
  FROM failures),
valid AS (SELECT * FROM typed WHERE failed_on IS NOT NULL AND repair_time >= 0 AND NOT isnan(repair_time))
"""

FAILURE_INGEST_SQL = VALID_FAILURES_SQL + "SELECT system, item, failed_on, repair_time FROM valid"

# DuckDB: days since each item's previous failure, with its first and last failure.
FAILURE_GAPS_SQL = VALID_FAILURES_SQL + """
, d AS (SELECT DISTINCT system, item, failed_on, repair_time FROM valid)
SELECT system, item, failed_on, repair_time,
       CAST(failed_on - lag(failed_on) OVER (PARTITION BY item ORDER BY failed_on, repair_time, system) AS INTEGER) AS gap_days,
       min(failed_on) OVER (PARTITION BY item) AS first_failure, max(failed_on) OVER (PARTITION BY item) AS last_failure
FROM d
"""

# DuckDB: repair statistics and failure rates per system over the whole observation span.
RELIABILITY_SQL = VALID_FAILURES_SQL + """
, d AS (SELECT DISTINCT system, item, failed_on, repair_time FROM valid),
span AS (SELECT (max(failed_on) - min(failed_on) + 1) * 24.0 AS hours FROM d)
SELECT system, count(*) AS failures, avg(repair_time) AS mean_repair,
       quantile_cont(repair_time, 0.5) AS median_repair, stddev_samp(repair_time) AS sd_repair,
       count(*) / any_value(hours) AS failures_per_hour, any_value(hours) / count(*) AS mtbf_hours
FROM d, span GROUP BY system
"""

# DuckDB: centred five-failure moving average of repair time per system.
ROLLING_REPAIR_SQL = VALID_FAILURES_SQL + """
, d AS (SELECT DISTINCT system, item, failed_on, repair_time FROM valid)
SELECT system, item, failed_on, repair_time,
       CASE WHEN count(*) OVER w = 5 THEN avg(repair_time) OVER w END AS rolling_repair_time
FROM d WINDOW w AS (PARTITION BY system ORDER BY failed_on, item, repair_time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

TYPED_COLUMNS = ["system", "item", "failed_on", "repair_time"]


def typed_failures(failures: DataFrame) -> DataFrame:
    """Trimmed names, parsed date and a ``reason`` that is null for valid rows."""
    failed_on = parse_date_formats(F.col("failure_observation"), US_OR_ISO_DATE)
    rt = F.col("repair_time")
    reason = (F.when(failed_on.isNull(), F.lit("unusable date"))
              .when(rt.isNull() | F.isnan(rt), F.lit("missing repair time"))
              .when(rt < 0, F.lit("negative repair time")))
    return failures.select(F.trim("system").alias("system"), F.trim("item").alias("item"),
                           failed_on.alias("failed_on"), rt.alias("repair_time"),
                           "failure_observation", reason.alias("reason"))


def valid_failures(failures: DataFrame) -> DataFrame:
    return typed_failures(failures).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def write_failure_ingest(failures: DataFrame, out_dir: str) -> dict[str, str]:
    """Type once and write valid and quarantined rows in one pass."""
    typed = typed_failures(failures).withColumn("quarantined", F.col("reason").isNotNull())
    typed.write.mode("errorifexists").partitionBy("quarantined").parquet(out_dir)
    return {"failures": f"{out_dir}/quarantined=false", "quarantine": f"{out_dir}/quarantined=true"}


def failure_gaps(valid: DataFrame) -> DataFrame:
    """Days since the item's previous failure (null for its first), first and last dates.

    The previous failure comes from a lag within (item, year) buckets with a
    carry-in from earlier years, and the first and last dates from a grouped
    aggregate joined back, so an item with very many failures is not one task.
    """
    d = valid.distinct()
    prev = bucketed_lag(d, ["item"], ["failed_on", "repair_time", "system"], "failed_on", F.year("failed_on"),
                        name="__prev")
    span = d.groupBy("item").agg(F.min("failed_on").alias("first_failure"), F.max("failed_on").alias("last_failure"))
    span = span.select(F.col("item").alias("item"), "first_failure", "last_failure")
    joined = prev.join(span, prev["item"].eqNullSafe(span["item"]), "left")
    return joined.select(*[prev[c] for c in TYPED_COLUMNS],
                         F.datediff(prev["failed_on"], prev["__prev"]).alias("gap_days"),
                         "first_failure", "last_failure")


def reliability(valid: DataFrame) -> DataFrame:
    """Per system: failures, repair mean, median and deviation, failure rate and MTBF."""
    d = valid.distinct()
    span = d.agg(((F.datediff(F.max("failed_on"), F.min("failed_on")) + 1) * 24.0).alias("hours"))
    per = d.groupBy("system").agg(
        F.count(F.lit(1)).alias("failures"), F.avg("repair_time").alias("mean_repair"),
        F.percentile("repair_time", 0.5).alias("median_repair"),
        F.stddev_samp("repair_time").alias("sd_repair"))
    hours: Column = F.col("hours")
    return per.crossJoin(F.broadcast(span)).select(
        "system", "failures", "mean_repair", "median_repair", "sd_repair",
        (F.col("failures") / hours).alias("failures_per_hour"), (hours / F.col("failures")).alias("mtbf_hours"))


def failure_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write typed failures and the quarantine; return the typed table as stored."""
    raw = read_table(spark, root, "failures")
    paths = write_failure_ingest(raw, new_output_dir(spark, "failure-ingest"))
    return spark.read.parquet(paths["failures"]).select(*TYPED_COLUMNS)


def failure_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_gaps(valid_failures(read_table(spark, root, "failures")))


def reliability_summary(spark: SparkSession, root: str) -> DataFrame:
    return reliability(valid_failures(read_table(spark, root, "failures")))


def rolling_repair(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Centred moving average of repair time over k consecutive failures of each system."""
    from lodestar.operators.window import rolling_mean
    valid = valid_failures(read_table(spark, root, "failures")).distinct()
    return rolling_mean(valid, "repair_time", ["system"], ["failed_on", "item", "repair_time"], k)
