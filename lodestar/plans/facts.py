"""Reported financial facts: current values, wide statements, fiscal periods.

A fact is identified by firm, concept, unit and period bounds; it reappears
in later filings as a comparative, sometimes restated.  "Current" is the
value of the latest filing (then the larger accession, then the larger value),
chosen with one ``max`` of a struct per fact: no window, no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

FACT_KEY = ["cik", "tag", "unit", "start_date", "end_date"]
STATEMENT_CONCEPTS = ["Revenues", "NetIncomeLoss", "Assets", "EarningsPerShareBasic"]

# DuckDB: latest value per whole-company fact, with filing count and restatement flag.
CURRENT_FACTS_SQL = """
WITH f AS (SELECT * FROM facts WHERE segment IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cik, tag, unit, start_date, end_date
                               ORDER BY filed DESC, accn DESC, val DESC) AS rn,
         count(DISTINCT accn) OVER (PARTITION BY cik, tag, unit, start_date, end_date) AS filings,
         count(DISTINCT val) OVER (PARTITION BY cik, tag, unit, start_date, end_date) > 1 AS restated
  FROM f)
SELECT cik, tag, unit, start_date, end_date, val, filed, accn, filings, restated FROM ranked WHERE rn = 1
"""

# DuckDB: one row per firm and period end, one column per chosen concept.
FACT_STATEMENT_SQL = """
WITH f AS (
  SELECT * FROM facts
  WHERE form IN ('10-K', '10-Q') AND segment IS NULL AND unit IN ('USD', 'USD/shares')
    AND tag IN ('Revenues', 'NetIncomeLoss', 'Assets', 'EarningsPerShareBasic')),
latest AS (
  SELECT cik, end_date, tag, val FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, end_date, tag ORDER BY filed DESC, accn DESC, val DESC) AS rn
    FROM f) WHERE rn = 1)
SELECT cik, end_date,
       max(val) FILTER (WHERE tag = 'Revenues') AS Revenues,
       max(val) FILTER (WHERE tag = 'NetIncomeLoss') AS NetIncomeLoss,
       max(val) FILTER (WHERE tag = 'Assets') AS Assets,
       max(val) FILTER (WHERE tag = 'EarningsPerShareBasic') AS EarningsPerShareBasic
FROM latest GROUP BY cik, end_date
"""

# DuckDB: calendar-quarter bounds per fact row and checks of fy and fp.
FACT_FISCAL_PERIODS_SQL = """
SELECT cik, accn, tag, end_date,
       CAST(date_trunc('quarter', end_date) AS DATE) AS period_start,
       CAST(date_trunc('quarter', end_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS period_end,
       CAST(quarter(end_date) AS INTEGER) AS fiscal_quarter,
       CASE WHEN fp IS NULL THEN NULL
            ELSE coalesce(CASE fp WHEN 'FY' THEN 4 WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 END
                          = quarter(end_date), false) END AS fp_matches,
       CASE WHEN fy IS NULL THEN NULL ELSE fy = year(end_date) END AS fy_matches
FROM facts
"""


def latest_value(*order: str) -> Column:
    """The struct of ``order`` fields of the greatest row; read ``.val`` etc. from it."""
    return F.max(F.struct(*[F.col(c) for c in order]))


def current_facts(facts: DataFrame) -> DataFrame:
    """Latest value per whole-company fact, the filings reporting it, and restatement."""
    whole = facts.where(F.col("segment").isNull())
    return whole.groupBy(*FACT_KEY).agg(
        latest_value("filed", "accn", "val").alias("__best"),
        F.count_distinct("accn").alias("filings"),
        (F.min("val") != F.max("val")).alias("restated"),
    ).select(*FACT_KEY, F.col("__best.val").alias("val"), F.col("__best.filed").alias("filed"),
             F.col("__best.accn").alias("accn"), "filings", "restated")


def fact_statement(facts: DataFrame, concepts: list[str] | None = None,
                   forms: tuple[str, ...] = ("10-K", "10-Q"),
                   units: tuple[str, ...] = ("USD", "USD/shares")) -> DataFrame:
    """Wide statement: one row per firm and period end, one column per concept."""
    concepts = concepts or STATEMENT_CONCEPTS
    chosen = facts.where(F.col("form").isin(*forms) & F.col("segment").isNull()
                         & F.col("unit").isin(*units) & F.col("tag").isin(*concepts))
    latest = chosen.groupBy("cik", "end_date", "tag").agg(
        latest_value("filed", "accn", "val")["val"].alias("val"))
    return (latest.groupBy("cik", "end_date").pivot("tag", concepts).agg(F.first("val"))
            .select("cik", "end_date", *[F.col(c).cast("double").alias(c) for c in concepts]))


def fiscal_periods(facts: DataFrame) -> DataFrame:
    """Calendar-quarter bounds of each fact's end date, with fy and fp checks.

    The fiscal year is taken to end on 31 December; ``FY`` is quarter 4.
    """
    start = F.trunc("end_date", "quarter")
    fp_q = (F.when(F.col("fp") == "FY", 4).when(F.col("fp") == "Q1", 1)
            .when(F.col("fp") == "Q2", 2).when(F.col("fp") == "Q3", 3))
    quarter = F.quarter("end_date")
    return facts.select(
        "cik", "accn", "tag", "end_date", start.alias("period_start"),
        F.last_day(F.add_months(start, 2)).alias("period_end"),
        quarter.alias("fiscal_quarter"),
        F.when(F.col("fp").isNotNull(), F.coalesce(fp_q == quarter, F.lit(False))).alias("fp_matches"),
        F.when(F.col("fy").isNotNull(), F.col("fy") == F.year("end_date")).alias("fy_matches"),
    )


def current_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return current_facts(read_table(spark, root, "facts"))


def fact_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_statement(read_table(spark, root, "facts"))


def fact_fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_periods(read_table(spark, root, "facts"))


def fact_history(facts: DataFrame) -> DataFrame:
    """Every value a whole-company fact has had, and from when to when it was the known one.

    Studying a past date with the version known then avoids hindsight.  A value that returns after
    another one is a new version.
    """
    fact = ["cik", "tag", "unit", "start_date", "end_date"]
    reported = (facts.where("segment is null").groupBy(*fact, "filed")
                .agg(F.max(F.struct("accn", "val")).alias("row")).select(*fact, "filed", "row.accn", "row.val"))
    # A fact is filed a few times at most, so each window is short.
    order = Window.partitionBy(*fact).orderBy("filed")
    before = reported.withColumn("previous_val", F.lag("val").over(order)).withColumn("place", F.row_number().over(order))
    versions = before.where((F.col("place") == 1) | ~F.col("val").eqNullSafe(F.col("previous_val")))
    return versions.select(*fact, F.col("filed").alias("known_from"), F.lead("filed").over(order).alias("known_to"),
                           "val", "previous_val", "accn")


def fact_history_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_history(read_table(spark, root, "facts"))


# DuckDB: the same versions.
FACT_HISTORY_SQL = """
WITH r AS (
  SELECT cik, tag, unit, start_date, end_date, filed, accn, val FROM facts WHERE segment IS NULL
  QUALIFY row_number() OVER (PARTITION BY cik, tag, unit, start_date, end_date, filed ORDER BY accn DESC, val DESC) = 1),
b AS (SELECT *, lag(val) OVER w AS previous_val, row_number() OVER w AS place FROM r
      WINDOW w AS (PARTITION BY cik, tag, unit, start_date, end_date ORDER BY filed)),
v AS (SELECT * FROM b WHERE place = 1 OR val IS DISTINCT FROM previous_val)
SELECT cik, tag, unit, start_date, end_date, filed AS known_from,
       lead(filed) OVER (PARTITION BY cik, tag, unit, start_date, end_date ORDER BY filed) AS known_to, val, previous_val, accn
FROM v
"""
