"""General readers and writers: delimited, Parquet, JSON, lines, whole files, tables.

Thin where Spark already does the job (the value is the declared schema and
the conventions); real work where it does not (positional preambles, layouts
from a definition file, change sets applied to a snapshot).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = ",", header: bool = True,
                   schema: T.StructType | str | None = None, mode: str = "DROPMALFORMED",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """CSV, TSV or pipe files (globs and gzip work); malformed rows dropped by default."""
    reader = spark.read.option("sep", sep).option("header", header).option("mode", mode)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(paths)
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, paths: str | list[str], columns: Sequence[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Columnar scan; selecting ``columns`` here prunes the read."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(*columns) if columns else df


def read_json(spark: SparkSession, paths: str | list[str], multiline: bool = False,
              schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, or one document per file with ``multiline``; declare ``schema`` to skip inference."""
    reader = spark.read.option("multiLine", multiline)
    return (reader.schema(schema) if schema is not None else reader).json(paths)


def read_lines(spark: SparkSession, paths: str | list[str], skip: int = 0, skip_pattern: str | None = None,
               sep: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """One row per line; drop a preamble of ``skip`` lines per file or lines matching a pattern.

    A positional skip reads each file whole (``wholetext``) and numbers its
    lines, so it is exact per file; split lines into ``names`` on ``sep``.
    """
    if skip:
        files = spark.read.text(paths, wholetext=True).select(F.split("value", r"\r?\n").alias("__l"))
        lines = files.select(F.size("__l").alias("__size"), F.posexplode("__l").alias("n", "value"))
        # The text after a final line break is not a line.
        last_empty = (F.col("n") == F.col("__size") - 1) & (F.col("value") == "")
        lines = lines.where((F.col("n") >= skip) & ~last_empty).select("value")
    else:
        lines = spark.read.text(paths)
    if skip_pattern:
        lines = lines.where(~F.col("value").rlike(skip_pattern))
    if sep is None:
        return lines
    parts = F.split("value", sep)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names or [])])


def read_whole_files(spark: SparkSession, path: str, head_lines: int | None = None) -> DataFrame:
    """``(path, content)`` for every file in a tree; optionally only the first ``head_lines`` lines."""
    df = (spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
          .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
    if head_lines:
        df = df.withColumn("content", F.array_join(F.slice(F.split("content", "\n"), 1, head_lines), "\n"))
    return df


def schema_from_definition(definition: Sequence[tuple[str, str]]) -> T.StructType:
    """``(name, kind)`` pairs to a schema: ``continuous`` means double, anything else string."""
    return T.StructType([T.StructField(n.strip(), T.DoubleType() if k.strip().rstrip(".") == "continuous"
                                       else T.StringType()) for n, k in definition])


def read_with_definition(spark: SparkSession, paths: str | list[str], definition_path: str,
                         sep: str = ",") -> DataFrame:
    """Read headerless delimited data whose column names and kinds sit in a side file (``name: kind``)."""
    rows = spark.read.text(definition_path).where(F.col("value").contains(":")).collect()
    definition = [tuple(r["value"].split(":", 1)) for r in rows]
    return spark.read.schema(schema_from_definition(definition)).option("sep", sep).option(
        "ignoreLeadingWhiteSpace", True).csv(paths)


def read_labeled_vectors(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``label,f1 f2 ...`` lines to ``label double, features array<double>``."""
    lines = spark.read.text(paths)
    parts = F.split("value", ",", 2)
    return lines.select(parts[0].try_cast("double").alias("label"),
                        F.transform(F.split(F.trim(parts[1]), r"\s+"), lambda x: x.try_cast("double")).alias("features"))


def read_database(spark: SparkSession, url: str, table_or_query: str, *, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """A table or query over JDBC, read in ``partitions`` parallel ranges of ``partition_column``."""
    source = table_or_query if " " not in table_or_query.strip() else f"({table_or_query}) q"
    if partition_column is not None:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, source, properties=properties or {})


def generate_range(spark: SparkSession, start, stop, step=1, name: str = "value") -> DataFrame:
    """Integer spine ``[start, stop)`` or a timestamp spine with an interval step such as ``'1 hour'``."""
    if isinstance(start, int) and isinstance(stop, int):
        return spark.range(start, stop, step).withColumnRenamed("id", name)
    seq = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(stop).cast("timestamp_ntz"),
                     F.expr(f"INTERVAL {step}"))
    return spark.range(1).select(F.explode(seq).alias(name)).where(F.col(name) < F.lit(stop).cast("timestamp_ntz"))


def sql(spark: SparkSession, query: str, tables: dict[str, DataFrame] | None = None,
        args: dict | None = None) -> DataFrame:
    """Run SQL over named frames (as temporary views) with bound parameters."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or None)


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", sort_by: Sequence[str] | None = None,
                  partitions: int | None = None, partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet to a new path; ``sort_by`` range-clusters rows so readers skip row groups."""
    out = df
    if sort_by:
        out = (out.repartitionByRange(partitions, *sort_by) if partitions else out.repartitionByRange(*sort_by))
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str | None = None,
                    header: bool = True) -> None:
    writer = df.write.mode("errorifexists").option("sep", sep).option("header", header)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_documents(df: DataFrame, path: str, fmt: str = "json", row_tag: str = "row",
                    root_tag: str = "rows") -> None:
    """JSON lines, or XML with one ``row_tag`` element per row."""
    if fmt == "json":
        df.write.mode("errorifexists").json(path)
    else:
        df.write.mode("errorifexists").format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)


def write_table(df: DataFrame, name: str, mode: str = "errorifexists", url: str | None = None,
                properties: dict | None = None) -> None:
    """Create a catalog table from the frame's types (or a JDBC table with ``url``); append with ``mode``."""
    if url is not None:
        df.write.mode(mode).jdbc(url, name, properties=properties or {})
    else:
        df.write.mode(mode).saveAsTable(name)


def apply_changes(base: DataFrame, changes: DataFrame, key: str, seq: str) -> tuple[DataFrame, DataFrame]:
    """Apply insert, replace, update, increment and delete actions to a keyed snapshot.

    ``changes`` has ``key``, ``seq``, ``action`` and ``doc`` (a map of field to
    string value; ``increment`` values are numbers).  Actions per key apply in
    ``seq`` order; an action that does not fit (update of a missing key,
    insert of an existing one, unknown action) is rejected without stopping
    the others.  Returns the new snapshot ``(key, doc)`` and the rejects.
    """
    def fold(pdf):
        import pandas as pd
        pdf = pdf.sort_values("__seq", kind="mergesort")
        doc = pdf["__base"].iloc[0]
        doc = dict(doc) if doc is not None else None
        rejects = []
        for s, action, change in zip(pdf["__seq"], pdf["action"], pdf["doc"]):
            change = dict(change or {})
            if action == "insert" and doc is None:
                doc = change
            elif action == "replace":
                doc = change
            elif action == "update" and doc is not None:
                doc.update(change)
            elif action == "increment" and doc is not None:
                # All fields or none.
                try:
                    doc |= {k: str(float(doc.get(k) or 0) + float(v)) for k, v in change.items()}
                except (TypeError, ValueError):
                    rejects.append((s, action, "not a number"))
            elif action == "delete" and doc is not None:
                doc = None
            else:
                rejects.append((s, action, "does not apply"))
        key_value = pdf["__key"].iloc[0]
        out = pd.DataFrame({"__key": [key_value], "doc": [doc], "kind": ["row"], "seq": [None], "action": [None],
                            "reason": [None]})
        if rejects:
            out = pd.concat([out, pd.DataFrame({"__key": key_value, "doc": None, "kind": "reject",
                                                "seq": [r[0] for r in rejects], "action": [r[1] for r in rejects],
                                                "reason": [r[2] for r in rejects]})])
        return out

    doc_type = changes.schema["doc"].dataType
    b = base.select(F.col(key).alias("__key"), F.col("doc").alias("__base"))
    c = changes.select(F.col(key).alias("__key"), F.col(seq).alias("__seq"), "action", "doc")
    keyed = c.join(b, "__key", "left")
    schema = T.StructType([T.StructField("__key", base.schema[key].dataType), T.StructField("doc", doc_type),
                           T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()),
                           T.StructField("action", T.StringType()), T.StructField("reason", T.StringType())])
    folded = keyed.groupBy("__key").applyInPandas(fold, schema)
    untouched = b.join(c.select("__key").distinct(), "__key", "left_anti").select("__key", F.col("__base").alias("doc"))
    snapshot = (folded.where("kind = 'row' AND doc IS NOT NULL").select("__key", "doc").unionByName(untouched)
                .withColumnRenamed("__key", key))
    rejects = folded.where("kind = 'reject'").select(F.col("__key").alias(key), "seq", "action", "reason")
    return snapshot, rejects
