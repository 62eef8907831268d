"""Figures in filed documents checked against the table of reported facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.filings import latest_per_key
from lodestar.sources.html import html_tables
from lodestar.sources.tables import read_table
from lodestar.sources.xbrl import extract_facts

RELATIVE_ERROR = 1e-9
ASSETS_LABEL = r"(?i)^total assets\s*(\([^)]*\)\s*)*$"
UNIT_WORDS = {"thousand": 1_000, "million": 1_000_000, "billion": 1_000_000_000}
_FACT_KEY = ["accession_number", "tag", "unit", "end_date"]


def audit_tagged_facts(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the numbers tagged in periodic reports with the facts table, in both directions.

    One row per report, tag, unit and end date that either source knows: ``same`` if a fact has the tagged
    value, ``different`` if facts have other values only, ``absent`` without a fact, and ``untagged`` if
    only facts exist.  Figures of a segment are left out, and of a repeated tag the first one counts.
    """
    reports = docs.where(F.col("doc_type").isin("10-Q", "10-K"))
    tagged = (extract_facts(reports, "accession_number", "html").where("segment is null and value is not null")
              .select(F.col("doc_id").alias("accession_number"), F.col("concept").alias("tag"), "unit",
                      F.col("period_end").try_cast("date").alias("end_date"), "value", "position")
              .groupBy(*_FACT_KEY).agg(F.min_by("value", "position").alias("tagged_value")))
    known = (facts.where("segment is null").withColumnRenamed("accn", "accession_number")
             .join(reports.select("accession_number"), "accession_number", "left_semi")
             .select(*_FACT_KEY, "val").distinct())
    value, found = F.col("tagged_value"), F.col("val")
    close = F.abs(value - found) <= RELATIVE_ERROR * F.greatest(F.abs(value), F.abs(found))
    status = (F.when(value.isNull(), "untagged").when(F.bool_or(close), "same")
              .when(F.count("val") > 0, "different").otherwise("absent"))
    return tagged.join(known, _FACT_KEY, "full").groupBy(*_FACT_KEY, "tagged_value").agg(status.alias("status"))


def announced_assets(releases: DataFrame) -> DataFrame:
    """Total assets in each earnings release (accession_number, html): ``announced`` and its ``scale``.

    The figure comes from the largest table with a row of total assets, in the unit that this table
    names first.  A release without such a row is missing here.
    """
    cells = html_tables(releases, "accession_number").where("text <> ''")
    table, row = ["accession_number", "table"], ["accession_number", "table", "row"]
    word = F.regexp_extract(F.lower("text"), "|".join(UNIT_WORDS), 0)
    place = F.struct("row", "col")
    tables = cells.groupBy(*table).agg(F.count(F.lit(1)).alias("cells"), F.min_by(F.when(word != "", word), F.when(word != "", place)).alias("word"))
    number = F.regexp_extract(F.regexp_replace("text", "[$,]", ""), r"\d+(\.\d+)?", 0)
    rows = cells.groupBy(*row).agg(F.min_by("text", "col").alias("label"), F.min("col").alias("first"),
                                   F.sort_array(F.collect_list(F.struct("col", number.alias("number")))).alias("numbers"))
    later = F.filter("numbers", lambda n: (n["col"] > F.col("first")) & (n["number"] != ""))
    assets = (rows.where(F.col("label").rlike(ASSETS_LABEL)).groupBy(*table)
              .agg(F.min_by(F.get(later, 0)["number"], "row").alias("number")))
    best = (assets.join(tables, table).groupBy("accession_number")
            .agg(F.min_by(F.struct("number", "word"), F.struct(-F.col("cells"), "table")).alias("best")))
    units = F.create_map(*[F.lit(x) for pair in UNIT_WORDS.items() for x in pair])
    scale = F.coalesce(units[F.col("best.word")], F.lit(1))
    # Decimal, so that 2.8 billion is exactly that.
    announced = (F.col("best.number").try_cast("decimal(24,6)") * scale).cast("double")
    return best.select("accession_number", announced.alias("announced"), scale.alias("scale"))


def check_announced_assets(docs: DataFrame, filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Announced total assets beside the figure reported later for the same quarter end.

    They agree if they differ by no more than half the unit the release is written in.
    """
    releases = docs.where("doc_type = 'EX-99.1'").select("accession_number", "html")
    filed = latest_per_key(filings.join(releases, "accession_number", "left_semi"), "accession_number", ["acceptance_ts", "primary_doc"])
    quarter_end = F.date_sub(F.trunc("file_date", "quarter"), 1)
    dated = (releases.select("accession_number").join(filed.select("accession_number", "cik", quarter_end.alias("period_end")),
                                                     "accession_number", "left")
             .join(announced_assets(releases), "accession_number", "left"))
    reported = (facts.where("tag = 'Assets' and unit = 'USD' and segment is null")
                .groupBy("cik", F.col("end_date").alias("period_end"))
                .agg(F.max_by("val", F.struct("filed", "accn", "val")).alias("reported")))
    agrees = F.abs(F.col("announced") - F.col("reported")) <= F.col("scale") / 2
    return dated.join(reported, ["cik", "period_end"], "left").select(
        "accession_number", "cik", "period_end", "announced", "reported", agrees.alias("agrees"))


def extract_xbrl_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every fact tagged in the periodic reports on file, with its context."""
    docs = read_table(spark, root, "filing_docs").where(F.col("doc_type").isin("10-Q", "10-K"))
    return extract_facts(docs, "accession_number", "html").withColumnRenamed("doc_id", "accession_number")


def release_total_assets(spark: SparkSession, root: str) -> DataFrame:
    """Total assets in the largest financial table of each earnings release, with the table's scale."""
    return announced_assets(read_table(spark, root, "filing_docs").where("doc_type = 'EX-99.1'"))


def audit_tagged_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_tagged_facts(read_table(spark, root, "filing_docs"), read_table(spark, root, "facts"))


def check_announced_assets_job(spark: SparkSession, root: str) -> DataFrame:
    return check_announced_assets(*(read_table(spark, root, name) for name in ("filing_docs", "filings", "facts")))


# DuckDB: the same audit with regular expressions over inline XBRL of a regular form.
TAGGED_FACTS_SQL = r"""
WITH d AS (SELECT accession_number, html FROM filing_docs WHERE doc_type IN ('10-Q', '10-K')),
x AS (SELECT accession_number, unnest(regexp_extract_all(html, '(?is)<xbrli:context .*?</xbrli:context>')) AS c FROM d),
ctx AS (
  SELECT accession_number, regexp_extract(c, 'id="([^"]*)"', 1) AS id, c ILIKE '%<xbrli:segment%' AS segment,
         CAST(regexp_extract(c, '(?i)<xbrli:(?:instant|endDate)>([^<]*)<', 1) AS DATE) AS end_date
  FROM x),
n AS (
  SELECT accession_number, unnest(t) AS t, generate_subscripts(t, 1) AS pos
  FROM (SELECT accession_number, regexp_extract_all(html, '(?is)<ix:nonFraction .*?</ix:nonFraction>') AS t FROM d)),
f AS (
  SELECT accession_number, pos, regexp_extract(t, '(?i) name="[^":]*:([^"]*)"', 1) AS tag,
         regexp_extract(t, '(?i) contextRef="([^"]*)"', 1) AS id,
         CASE lower(regexp_extract(t, '(?i) unitRef="([^"]*)"', 1)) WHEN 'usd' THEN 'USD' WHEN 'shares' THEN 'shares' ELSE 'USD/shares' END AS unit,
         CAST(replace(trim(regexp_extract(t, '>([^<]*)<', 1)), ',', '') AS DOUBLE)
         * pow(10, CAST(coalesce(nullif(regexp_extract(t, '(?i) scale="([^"]*)"', 1), ''), '0') AS INTEGER))
         * CASE WHEN regexp_matches(t, '(?i) sign="-"') THEN -1 ELSE 1 END AS v
  FROM n),
tagged AS (
  SELECT accession_number, tag, unit, end_date, arg_min(v, pos) AS tagged_value
  FROM f JOIN ctx USING (accession_number, id) WHERE NOT segment GROUP BY ALL),
known AS (
  SELECT DISTINCT accn AS accession_number, tag, unit, end_date, val FROM facts
  WHERE segment IS NULL AND accn IN (SELECT accession_number FROM d))
SELECT accession_number, tag, unit, end_date, tagged_value,
       CASE WHEN tagged_value IS NULL THEN 'untagged'
            WHEN bool_or(abs(tagged_value - val) <= 1e-9 * greatest(abs(tagged_value), abs(val))) THEN 'same'
            WHEN count(val) > 0 THEN 'different' ELSE 'absent' END AS status
FROM tagged FULL JOIN known USING (accession_number, tag, unit, end_date) GROUP BY 1, 2, 3, 4, 5
"""
