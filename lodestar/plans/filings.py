"""Filing index: load, upsert, announcement-to-report lags and monthly activity.

Rows collapse per accession number by one rule everywhere: the row with the
latest ``acceptance_ts`` wins, ties to the larger ``primary_doc`` (then the
other columns, so the choice is deterministic).  That is a single ``max`` of
a struct per key, with map-side partial aggregation and no sort.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.closest import closest_names
from lodestar.operators.joins import asof_join
from lodestar.session import new_output_dir
from lodestar.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

FILING_COLUMNS = [f.name for f in SCHEMAS["filings"].fields]
_PREFERENCE = ["acceptance_ts", "primary_doc"]

# DuckDB: the collapsed, normalized filing index.
LATEST_FILINGS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn, form_type), upper(trim(form_type)) AS form_type FROM (
    SELECT *, row_number() OVER (PARTITION BY accession_number
        ORDER BY acceptance_ts DESC, primary_doc DESC, cik DESC, company_name DESC, form_type DESC,
                 items DESC, file_date DESC, report_date DESC, size_bytes DESC, doc_count DESC) AS rn
    FROM filings) WHERE rn = 1
)
"""

# DuckDB: one row per accession, partition year added.
FILING_INDEX_SQL = LATEST_FILINGS_SQL + """
SELECT accession_number, cik, company_name, form_type, items, file_date, report_date, acceptance_ts,
       size_bytes, doc_count, primary_doc, CAST(year(file_date) AS INTEGER) AS file_year
FROM latest
"""

# DuckDB: each earnings announcement with the firm's first periodic report on or after it.
FILING_LAG_SQL = LATEST_FILINGS_SQL + """
, ann AS (
  SELECT accession_number, cik, file_date FROM latest
  WHERE form_type = '8-K' AND list_contains(list_transform(string_split(items, ','), lambda x: trim(x)), '2.02')
), rep AS (
  SELECT accession_number, cik, file_date, report_date FROM latest
  WHERE form_type IN ('10-Q', '10-K') AND report_date IS NOT NULL
), pairs AS (
  SELECT a.accession_number, a.cik, a.file_date AS announced, r.accession_number AS report_accession,
         r.report_date AS period, r.file_date AS reported,
         row_number() OVER (PARTITION BY a.accession_number ORDER BY r.file_date, r.accession_number) AS rn
  FROM ann a LEFT JOIN rep r ON r.cik = a.cik AND r.file_date >= a.file_date
)
SELECT accession_number, cik, announced, report_accession, period, reported,
       CAST(datediff('day', announced, reported) AS INTEGER) AS lag_days
FROM pairs WHERE rn = 1
"""

# DuckDB: lag distribution per calendar quarter of the report period.
FILING_LAG_SUMMARY_SQL = "WITH lags AS (" + FILING_LAG_SQL.strip() + """
)
SELECT CAST(date_trunc('quarter', period) AS DATE) AS quarter, count(*) AS pairs,
       avg(lag_days) AS mean_lag, quantile_cont(lag_days, 0.5) AS median_lag,
       min(lag_days) AS min_lag, max(lag_days) AS max_lag
FROM lags WHERE report_accession IS NOT NULL GROUP BY 1
"""

# DuckDB: filings, bytes, 8-Ks and press-release share per firm and month.
FILING_ACTIVITY_SQL = LATEST_FILINGS_SQL + """
SELECT cik, CAST(date_trunc('month', file_date) AS DATE) AS month, count(*) AS filings,
       sum(size_bytes) AS bytes, count(*) FILTER (WHERE form_type = '8-K') AS eight_k,
       count(*) FILTER (WHERE form_type = '8-K' AND (
           list_contains(list_transform(string_split(items, ','), lambda x: trim(x)), '7.01')
        OR list_contains(list_transform(string_split(items, ','), lambda x: trim(x)), '2.02')))
         / count(*) AS release_share
FROM latest GROUP BY 1, 2
"""


# DuckDB: the same closest names from all pairs.
REGISTRY_NAMES_SQL = r"""
WITH named AS (
  SELECT DISTINCT cik, lower(trim(regexp_replace(company_name, '\s+', ' ', 'g'))) AS name FROM filings),
spelled AS (SELECT DISTINCT name, regexp_matches(name, '/\p{L}+/$') AS registry FROM named),
pairs AS (
  SELECT r.name AS registry_name, p.name AS plain_name,
         1 - levenshtein(r.name, p.name) / greatest(length(r.name), length(p.name)) AS score
  FROM (FROM spelled WHERE registry) r LEFT JOIN (FROM spelled WHERE NOT registry) p ON true)
SELECT registry_name, plain_name, score,
       EXISTS (SELECT 1 FROM named a JOIN named b USING (cik) WHERE a.name = registry_name AND b.name = plain_name) AS same_filer
FROM pairs QUALIFY row_number() OVER (PARTITION BY registry_name ORDER BY score DESC, plain_name) = 1
"""


def normalized_form(col: str = "form_type") -> Column:
    """Form type trimmed and upper-cased (``' 8-k '`` is ``8-K``)."""
    return F.upper(F.trim(F.col(col)))


def has_item(item: str, col: str = "items") -> Column:
    """True when the comma-separated item list holds ``item`` (entries trimmed)."""
    return F.coalesce(F.array_contains(F.transform(F.split(F.col(col), ","), lambda x: F.trim(x)), F.lit(item)),
                      F.lit(False))


def latest_per_key(df: DataFrame, key: str, prefer: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``prefer``, then by the remaining columns."""
    others = [c for c in df.columns if c != key and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in prefer + others])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col("__best")[c].alias(c) for c in prefer + others]) \
        .select(*df.columns)


def collapse_filings(filings: DataFrame) -> DataFrame:
    """Normalized form types and one row per accession number."""
    latest = latest_per_key(filings, "accession_number", _PREFERENCE)
    return latest.withColumn("form_type", normalized_form())


def filing_index(filings: DataFrame) -> DataFrame:
    """The collapsed index with its partition year."""
    return collapse_filings(filings).withColumn("file_year", F.year("file_date"))


def write_filing_index(filings: DataFrame, out_dir: str) -> dict:
    """Write the index partitioned by ``file_year``; return the row counts.

    ``dropped`` is the number of input rows that collapsed into another row.
    The counts come from the Parquet footers of the input and the output.
    """
    filing_index(filings).write.mode("errorifexists").partitionBy("file_year").parquet(out_dir)
    spark = filings.sparkSession
    n_in = filings.count()
    n_out = spark.read.parquet(out_dir).count()
    report = {"input_rows": n_in, "index_rows": n_out, "dropped": n_in - n_out}
    spark.createDataFrame([json.dumps(report)], "string").coalesce(1).write.text(f"{out_dir}/_report")
    log.info("filing index written to %s: %s", out_dir, report)
    return report


def announcements(index: DataFrame) -> DataFrame:
    """8-K filings whose items include 2.02 (results of operations)."""
    return index.where((F.col("form_type") == "8-K") & has_item("2.02"))


def periodic_reports(index: DataFrame) -> DataFrame:
    """10-Q and 10-K filings that name their period."""
    return index.where(F.col("form_type").isin("10-Q", "10-K") & F.col("report_date").isNotNull())


def filing_lags(index: DataFrame) -> DataFrame:
    """Each announcement with the firm's earliest report filed on or after it.

    An as-of forward join on ``file_date`` per ``cik``; equal dates go to the
    smaller accession number.
    """
    ann = announcements(index).select("accession_number", "cik", F.col("file_date").alias("announced"))
    rep = periodic_reports(index).select(
        "cik", F.col("accession_number").alias("report_accession"),
        F.col("report_date").alias("period"), F.col("file_date").alias("reported"))
    matched = asof_join(ann, rep, by=["cik"], left_time="announced", right_time="reported",
                        direction="forward", prefer=["report_accession"], prefer_max=False,
                        right_cols=["report_accession", "period", "reported"])
    return matched.select("accession_number", "cik", "announced", "report_accession", "period",
                          "reported", F.datediff("reported", "announced").alias("lag_days"))


def lag_summary(lags: DataFrame) -> DataFrame:
    """Pairs and lag statistics per calendar quarter of the report period."""
    pairs = lags.where(F.col("report_accession").isNotNull())
    return pairs.groupBy(F.trunc("period", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("lag_days").alias("mean_lag"),
        F.percentile("lag_days", 0.5).alias("median_lag"),
        F.min("lag_days").alias("min_lag"), F.max("lag_days").alias("max_lag"))


def monthly_activity(index: DataFrame) -> DataFrame:
    """Per firm and month: filings, bytes, 8-Ks and the share of press releases."""
    eight_k = F.col("form_type") == "8-K"
    release = eight_k & (has_item("7.01") | has_item("2.02"))
    return index.groupBy("cik", F.trunc("file_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("filings"), F.sum("size_bytes").alias("bytes"),
        F.count_if(eight_k).alias("eight_k"),
        (F.count_if(release) / F.count(F.lit(1))).alias("release_share"))


def filing_index_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the partitioned index and return it as read back from storage."""
    out = new_output_dir(spark, "filing-index")
    write_filing_index(read_table(spark, root, "filings"), out)
    back = spark.read.parquet(out)
    return back.select(*FILING_COLUMNS, F.col("file_year").cast("int"))


def filing_lag(spark: SparkSession, root: str) -> DataFrame:
    return filing_lags(collapse_filings(read_table(spark, root, "filings")))


def filing_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    return lag_summary(filing_lag(spark, root))


def filing_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_activity(collapse_filings(read_table(spark, root, "filings")))


UPSERT_COLUMNS = ["accession_number", "cik", "form_type", "file_date", "report_date", "acceptance_ts", "doc_count"]


def _versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """The latest snapshot of a filing index store."""
    versions = _versions(spark, f"{store}/snapshots")
    if not versions:
        raise FileNotFoundError(f"no snapshot under {store}")
    return spark.read.parquet(f"{store}/snapshots/v={versions[-1]:08d}")


def create_index(filings: DataFrame, store: str) -> None:
    """Start a store at ``store`` (a new folder) with the collapsed filings as version 0."""
    collapse_filings(filings).write.mode("errorifexists").parquet(f"{store}/snapshots/v={0:08d}")


def upsert_index(spark: SparkSession, store: str, batch: DataFrame) -> dict:
    """Merge ``batch`` into the latest snapshot and write the next version.

    Per accession number the row with the latest ``acceptance_ts`` wins; ties
    go to the batch.  Current rows that lose to a different batch row are
    appended to ``history`` under the new version.  Merging the same batch
    again yields the same snapshot and an empty history entry.
    """
    versions = _versions(spark, f"{store}/snapshots")
    current = read_index(spark, store).select(*FILING_COLUMNS)
    incoming = collapse_filings(batch).select(*FILING_COLUMNS)
    both = current.withColumn("__src", F.lit(0)).unionByName(incoming.withColumn("__src", F.lit(1)))
    others = [c for c in FILING_COLUMNS if c not in ("accession_number", "acceptance_ts")]
    winner = (both.groupBy("accession_number")
              .agg(F.max(F.struct("acceptance_ts", "__src", *others)).alias("w"))
              .select("accession_number", "w.*"))
    nxt = versions[-1] + 1
    winner.select(*FILING_COLUMNS).write.mode("errorifexists").parquet(f"{store}/snapshots/v={nxt:08d}")
    new = spark.read.parquet(f"{store}/snapshots/v={nxt:08d}")
    replaced = current.exceptAll(new.select(*current.columns))
    replaced.withColumn("replaced_in", F.lit(nxt)).write.mode("errorifexists").parquet(f"{store}/history/v={nxt:08d}")
    return {"version": nxt, "replaced": spark.read.parquet(f"{store}/history/v={nxt:08d}").count()}


def match_registry_names(filings: DataFrame) -> DataFrame:
    """The closest plain spelling of every registry spelling (one that ends in a state mark such as /DE/).

    ``same_filer`` tells whether some filer used both, which confirms the match.
    """
    name = F.lower(F.trim(F.regexp_replace("company_name", r"\s+", " ")))
    named = filings.select("cik", name.alias("name")).where("name is not null").distinct()
    registry = F.col("name").rlike(r"/\p{L}+/$")
    marked, plain = named.where(registry), named.where(~registry)
    best = closest_names(marked.select("name"), plain.select("name")).select(
        F.col("name").alias("registry_name"), F.col("match").alias("plain_name"), "score")
    matched = marked.select(F.col("name").alias("registry_name"), "cik").join(best, "registry_name", "left")
    used = plain.select(F.col("name").alias("plain_name"), "cik", F.lit(True).alias("used"))
    return (matched.join(used, ["plain_name", "cik"], "left").groupBy("registry_name", "plain_name", "score")
            .agg(F.coalesce(F.bool_or("used"), F.lit(False)).alias("same_filer")))


def join_fuzzy_filers(spark: SparkSession, root: str) -> DataFrame:
    return match_registry_names(read_table(spark, root, "filings"))
