"""Web traffic reports over parsed access logs.

Each report is a single aggregation over :func:`lodestar.sources.weblog.parsed_requests`;
map-side partial aggregation keeps a hot host (a crawler) from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import new_output_dir, spread
from lodestar.sources import weblog as wl
from lodestar.sources.tables import read_table

# DuckDB statement that parses the log the same way; the reports below build on it.
PARSED_REQUESTS_SQL = f"""
WITH matched AS (
  SELECT source_file, ingest_ts,
         regexp_extract(line, '{wl.LINE_PATTERN}',
           ['host','ident','usr','wall','off','method','path','protocol','status','size','referrer','agent']) AS f
  FROM weblog
  WHERE regexp_full_match(line, '{wl.LINE_PATTERN}')
), requests AS (
  SELECT f.host AS host, f.ident AS ident, f.usr AS "user",
         try_strptime(f.wall, '%d/%b/%Y:%H:%M:%S')
           - (CASE WHEN substr(f.off, 1, 1) = '-' THEN -1 ELSE 1 END
              * (CAST(substr(f.off, 2, 2) AS INTEGER) * 60 + CAST(substr(f.off, 4, 2) AS INTEGER)))
             * INTERVAL 1 MINUTE AS ts,
         f.method AS method, f.path AS path, f.protocol AS protocol,
         CAST(f.status AS INTEGER) AS status,
         CASE WHEN f.size = '-' THEN NULL ELSE TRY_CAST(f.size AS BIGINT) END AS size,
         f.referrer AS referrer, f.agent AS agent, source_file, ingest_ts
  FROM matched
)
"""

# DuckDB: every parsed request row, repeats kept.
ACCESS_LOG_INGEST_SQL = PARSED_REQUESTS_SQL + """
SELECT host, ident, "user", ts, method, path, protocol, status, size, referrer, agent, source_file, ingest_ts
FROM requests WHERE ts IS NOT NULL
"""

# Requests per status code and their share of all parsed requests.
STATUS_COUNTS_SQL = PARSED_REQUESTS_SQL + """
SELECT status, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM requests WHERE ts IS NOT NULL GROUP BY status
"""

# Requests, not-found responses, bytes and first/last time per client host.
HOST_REPORT_SQL = PARSED_REQUESTS_SQL + """
SELECT host, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS not_found,
       coalesce(sum(size), 0) AS bytes, min(ts) AS first_seen, max(ts) AS last_seen
FROM requests WHERE ts IS NOT NULL GROUP BY host
"""

# Requests, exact distinct hosts, server errors and bytes per UTC day.
DAILY_TRAFFIC_SQL = PARSED_REQUESTS_SQL + """
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       coalesce(sum(size), 0) AS bytes
FROM requests WHERE ts IS NOT NULL GROUP BY 1
"""

# Exact distinct hosts per day, the value the approximate count is judged against.
EXACT_DISTINCT_HOSTS_SQL = PARSED_REQUESTS_SQL + """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT host) AS approx_hosts
FROM requests WHERE ts IS NOT NULL GROUP BY 1
"""


def status_counts(requests: DataFrame) -> DataFrame:
    """Requests per HTTP status and the share of all parsed requests."""
    counts = requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    # The window runs over the handful of aggregated rows only.
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select("status", "requests", (F.col("requests") / total).alias("share"))


def host_report(requests: DataFrame) -> DataFrame:
    """Per host text: requests, 404s, bytes served, first and last request time."""
    return requests.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, exact distinct hosts, 5xx errors and bytes."""
    return requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def approx_distinct_hosts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per UTC day.

    ``rsd=0.01`` keeps a 5% per-day error budget at five standard errors, for
    a fixed 16K registers (about 12 KB) of state per day, independent of the
    traffic volume.
    """
    return requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("host", rsd=rsd).cast("bigint").alias("approx_hosts"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return wl.parsed_requests(spread(read_table(spark, root, "weblog")))


def access_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the raw log, write requests and quarantined lines, check the counts.

    Returns the written request table.  Raises if parsed plus rejected rows do
    not add up to the input rows.
    """
    raw = read_table(spark, root, "weblog")
    paths = wl.write_ingest(spread(raw), new_output_dir(spark, "weblog-ingest"))
    requests = spark.read.parquet(paths["requests"]).select(*wl.REQUEST_COLUMNS)
    rejected = spark.read.parquet(paths["quarantine"]) if _exists(spark, paths["quarantine"]) else None
    n_in, n_ok = raw.count(), requests.count()
    n_bad = rejected.count() if rejected is not None else 0
    if n_in != n_ok + n_bad:
        raise AssertionError(f"ingest lost rows: {n_in} in, {n_ok} parsed, {n_bad} rejected")
    return requests


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def access_log_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return status_counts(_requests(spark, root))


def access_log_host_report(spark: SparkSession, root: str) -> DataFrame:
    return host_report(_requests(spark, root))


def access_log_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_traffic(_requests(spark, root))


def approx_distinct_hosts_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_hosts(_requests(spark, root))
