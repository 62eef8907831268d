import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.plans import web_traffic as wt
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table
from lodestar.streaming import jobs
from tests.oracle import assert_matches_sql, rows_of

HOURLY_SQL = wt.PARSED_REQUESTS_SQL + """
SELECT date_trunc('hour', ts) AS hour, status, count(*) AS requests FROM requests WHERE ts IS NOT NULL GROUP BY ALL
"""


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _file_of(folder: str) -> str:
    return next(f"{folder}/{n}" for n in sorted(os.listdir(folder)) if n.endswith(".parquet"))


def _split_copy(spark, root, name, order_col, parts, dest):
    """Land a table as several files in arrival order, to feed a stream piece by piece."""
    df = read_table(spark, root, name)
    bucket = F.ntile(parts).over(Window.orderBy(order_col))
    staged = df.withColumn("__part", bucket)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(1, parts + 1):
        p = f"{dest}/{name}.parquet/part{i}"
        staged.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_status_stream_equals_batch(spark, sf001):
    assert_matches_sql(jobs.access_log_stream_status(spark, sf001), HOURLY_SQL, sf001)


def test_status_stream_survives_restart(spark, sf001):
    staging = _local(new_output_dir(spark, "staging"))
    _split_copy(spark, sf001, "weblog", "ingest_ts", 4, staging)
    out = new_output_dir(spark, "weblog-restart")
    # First run sees only the first two files, as if the job stopped there.
    first_root = _local(new_output_dir(spark, "first"))
    os.makedirs(f"{first_root}/weblog.parquet")
    for i in (1, 2):
        os.symlink(_file_of(f"{staging}/weblog.parquet/part{i}"), f"{first_root}/weblog.parquet/part{i}.parquet")
    jobs.run_status_counts(spark, first_root, out, max_files_per_trigger=1)
    for i in (3, 4):
        os.symlink(_file_of(f"{staging}/weblog.parquet/part{i}"), f"{first_root}/weblog.parquet/part{i}.parquet")
    jobs.run_status_counts(spark, first_root, out, max_files_per_trigger=1)
    jobs.run_status_counts(spark, first_root, out, max_files_per_trigger=1)
    assert_matches_sql(jobs.status_counts_table(spark, out), HOURLY_SQL, sf001)


def test_watch_emits_each_filing_once(spark, sf001, odd):
    for root in (sf001, odd):
        got = jobs.watch_new_filings(spark, root)
        rows = rows_of(got)
        assert len(rows) == len({r[0] for r in rows})
        raw = read_table(spark, root, "filings").withColumn("f", F.upper(F.trim("form_type")))
        expected = raw.where(F.col("f").isin("8-K", "10-Q", "10-K") & ((F.col("cik") == 999993) | (F.col("cik") < 1000010)))
        assert {r[0] for r in rows} == {r[0] for r in expected.select("accession_number").collect()}


def test_watch_with_bounded_state(spark, sf001):
    out = new_output_dir(spark, "watch-bounded")
    path = jobs.run_watch_filings(spark, sf001, jobs.default_watchlist(spark, sf001), out, dedupe_horizon="3650 days")
    rows = rows_of(spark.read.parquet(path))
    assert rows and len(rows) == len({r[0] for r in rows})


def test_status_stream_with_watermark(spark, sf001):
    out = new_output_dir(spark, "weblog-late")
    jobs.run_status_counts(spark, sf001, out, lateness="12 days")
    assert_matches_sql(jobs.status_counts_table(spark, out), HOURLY_SQL, sf001)
