"""Stream sources and an exactly-once update-log sink for ``foreachBatch``.

Aggregating streams in update or complete mode hand each micro-batch to
:func:`update_log`.  Every batch is written to its own new folder
``batch_id=<n>/attempt=<uuid>``; a batch that already has a finished attempt
is skipped, so a batch replayed after a failure is never written twice and no
earlier output is ever overwritten.  :func:`read_latest` turns the log into
the current table: for update mode the newest row per key, for complete mode
the newest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.tables import SCHEMAS, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 64,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a landed table as a stream with its declared schema, in bounded batches."""
    path = table_path(root, name)
    reader = (spark.readStream.schema(schema or SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _finished_attempts(spark: SparkSession, log_dir: str) -> list[str]:
    root, fs = _fs(spark, log_dir)
    if not fs.exists(root):
        return []
    done = []
    for batch in fs.listStatus(root):
        if not batch.isDirectory() or not batch.getPath().getName().startswith("batch_id="):
            continue
        for attempt in fs.listStatus(batch.getPath()):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
            if attempt.isDirectory() and fs.exists(success):
                done.append(attempt.getPath().toString())
                break
    return done


def update_log(log_dir: str):
    """A ``foreachBatch`` function appending each micro-batch once to ``log_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{log_dir}/batch_id={batch_id}"
        p, fs = _fs(spark, folder)
        if fs.exists(p):
            for attempt in fs.listStatus(p):
                success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
                if fs.exists(success):
                    return
        batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")

    return write


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """Every row of the log with the ``batch_id`` that wrote it."""
    logged = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    attempts = _finished_attempts(spark, log_dir)
    if not attempts:
        return spark.createDataFrame([], logged)
    return spark.read.option("basePath", log_dir).schema(logged).parquet(*attempts)


def read_latest(spark: SparkSession, log_dir: str, keys: list[str], schema: T.StructType,
                mode: str = "update") -> DataFrame:
    """The table the log describes: newest row per key (update) or newest batch (complete)."""
    rows = read_log(spark, log_dir, schema)
    if mode == "complete":
        last = rows.agg(F.max("batch_id")).first()[0]
        return rows.where(F.col("batch_id") == last).select(*schema.fieldNames())
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("__r", F.row_number().over(newest)).where("__r = 1")
            .select(*schema.fieldNames()))
