"""Restartable Structured Streaming jobs.

Each job reads a landed table as a stream with its declared schema, keeps its
progress and state in a checkpoint folder, and runs with an ``availableNow``
trigger: it processes everything present, then stops.  Started again with the
same checkpoint it resumes where it stopped, so each input row counts once.
State lives in RocksDB, so large key sets spill to local disk instead of the
executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import text as tx
from lodestar.functions.dates import instant_of_utc, utc_of_instant
from lodestar.plans.filings import normalized_form
from lodestar.session import new_output_dir
from lodestar.sources import weblog as wl
from lodestar.sources.tables import read_table
from lodestar.streaming.sinks import read_latest, stream_table, update_log

STATUS_SCHEMA = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
                              T.StructField("requests", T.LongType())])
LANG_SCHEMA = T.StructType([T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                            T.StructField("documents", T.LongType()), T.StructField("tokens", T.LongType())])
WATCH_FORMS = ("8-K", "10-Q", "10-K")


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep large stream state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, _ROCKSDB)


def run_status_counts(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int = 64,
                      lateness: str | None = None) -> dict[str, str]:
    """Count parsed requests per UTC hour and status from the weblog stream.

    Results go to an update-mode log under ``out_dir/counts``; unparsed lines
    are appended to ``out_dir/quarantine``.  With ``lateness`` (for example
    ``"12 days"``) hours older than the watermark are finalized and dropped
    from state; without it every row counts, however late, and the state
    holds one entry per hour and status.
    """
    use_rocksdb(spark)
    parsed = wl.parse_lines(stream_table(spark, root, "weblog", max_files_per_trigger))
    # Event time as an instant (watermarks need ``timestamp``); epoch-aligned one-hour
    # windows are UTC hours whatever the session zone.
    good = parsed.where(F.col("reason").isNull()).withColumn("__event", instant_of_utc(F.col("ts")))
    if lateness:
        good = good.withWatermark("__event", lateness)
    counts = (good.groupBy(F.window("__event", "1 hour").alias("__w"), "status")
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(utc_of_instant(F.col("__w.start")).alias("hour"), "status", "requests"))
    q1 = (counts.writeStream.outputMode("update").foreachBatch(update_log(f"{out_dir}/counts"))
          .option("checkpointLocation", f"{out_dir}/_checkpoints/counts").trigger(availableNow=True).start())
    bad = parsed.where(F.col("reason").isNotNull()).select("source_file", "line", "reason", "ingest_ts")
    q2 = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
          .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return {"counts": f"{out_dir}/counts", "quarantine": f"{out_dir}/quarantine"}


def status_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/counts", ["hour", "status"], STATUS_SCHEMA)


def run_annotate_documents(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int = 64) -> dict:
    """Tokenize streamed documents; write per-document token rows and counts per language and source."""
    use_rocksdb(spark)
    docs = stream_table(spark, root, "documents", max_files_per_trigger)
    annotated = docs.select("doc_id", "lang", "source", tx.tokens(F.col("text")).alias("tokens"))
    q1 = (annotated.withColumn("n_tokens", F.size("tokens")).writeStream.format("parquet")
          .option("path", f"{out_dir}/tokens").option("checkpointLocation", f"{out_dir}/_checkpoints/tokens")
          .trigger(availableNow=True).start())
    per = annotated.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents"),
                                                  F.sum(F.size("tokens")).cast("long").alias("tokens"))
    q2 = (per.writeStream.outputMode("update").foreachBatch(update_log(f"{out_dir}/by_language"))
          .option("checkpointLocation", f"{out_dir}/_checkpoints/by_language").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return {"tokens": f"{out_dir}/tokens", "by_language": f"{out_dir}/by_language"}


def language_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/by_language", ["lang", "source"], LANG_SCHEMA)


def run_watch_filings(spark: SparkSession, root: str, watchlist: DataFrame, out_dir: str,
                      forms: tuple[str, ...] = WATCH_FORMS, max_files_per_trigger: int = 64,
                      dedupe_horizon: str | None = None) -> str:
    """Append each new filing of a watched firm and form once, across restarts.

    The stream is joined to the static ``watchlist`` table (column ``cik``);
    de-duplication by accession number keeps its state in the checkpoint.
    By default every accession number seen is remembered, so a repeat is never
    emitted however late it comes; with ``dedupe_horizon`` (for example
    ``"30 days"`` of acceptance time) the state is bounded and repeats are
    caught within that horizon, while rows behind the watermark are dropped.
    """
    use_rocksdb(spark)
    filings = stream_table(spark, root, "filings", max_files_per_trigger)
    candidates = (filings.withColumn("form_type", normalized_form())
                  .where(F.col("form_type").isin(*forms))
                  .join(watchlist.select("cik").distinct(), "cik"))
    if dedupe_horizon:
        deduped = (candidates.withColumn("__event", instant_of_utc(F.col("acceptance_ts")))
                   .withWatermark("__event", dedupe_horizon)
                   .dropDuplicatesWithinWatermark(["accession_number"]))
    else:
        deduped = candidates.dropDuplicates(["accession_number"])
    watched = deduped.select("accession_number", "cik", "form_type", "file_date")
    q = (watched.writeStream.format("parquet").option("path", f"{out_dir}/alerts")
         .option("checkpointLocation", f"{out_dir}/_checkpoints/alerts").trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out_dir}/alerts"


def default_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Firms 999993 and every firm below 1000010 among the filers known to the index."""
    known = read_table(spark, root, "filings").select("cik").distinct()
    return known.where((F.col("cik") == 999993) | (F.col("cik") < 1000010))


def access_log_stream_status(spark: SparkSession, root: str) -> DataFrame:
    out = new_output_dir(spark, "weblog-stream")
    run_status_counts(spark, root, out)
    return status_counts_table(spark, out)


def stream_annotate_documents(spark: SparkSession, root: str) -> DataFrame:
    out = new_output_dir(spark, "annotate-stream")
    run_annotate_documents(spark, root, out)
    return language_counts_table(spark, out)


def watch_new_filings(spark: SparkSession, root: str) -> DataFrame:
    out = new_output_dir(spark, "filing-watch")
    path = run_watch_filings(spark, root, default_watchlist(spark, root), out)
    return spark.read.parquet(path)


def _sql_parts():
    from lodestar.plans.text_analytics import DOC_TOKENS_SQL
    from lodestar.plans.web_traffic import PARSED_REQUESTS_SQL
    return PARSED_REQUESTS_SQL, DOC_TOKENS_SQL


# DuckDB: the batch answer the weblog stream must converge to.
HOURLY_STATUS_SQL = _sql_parts()[0] + """
SELECT date_trunc('hour', ts) AS hour, status, count(*) AS requests FROM requests WHERE ts IS NOT NULL GROUP BY ALL
"""

# DuckDB: the alerts of the default watchlist when repeated accessions are exact copies.
WATCH_FILINGS_SQL = """
SELECT DISTINCT accession_number, cik, upper(trim(form_type)) AS form_type, file_date FROM filings
WHERE upper(trim(form_type)) IN ('8-K', '10-Q', '10-K') AND (cik = 999993 OR cik < 1000010)
"""

# DuckDB: the batch answer the document stream must converge to.
LANGUAGE_TOKENS_SQL = _sql_parts()[1] + """
SELECT lang, source, count(*) AS documents, CAST(sum(len(toks)) AS BIGINT) AS tokens FROM dt GROUP BY ALL
"""
