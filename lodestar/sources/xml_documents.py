"""Nested XML documents: writing, reading under an XML schema, and repairing.

A document is a row: attributes are columns that start with ``_``, child elements are columns or
arrays of structs, and text beside attributes is ``_VALUE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

BROKEN = "_broken"


def write_documents(df: DataFrame, path: str, row_tag: str) -> None:
    """One ``row_tag`` element per row, into a new folder; null attributes and elements are left out."""
    df.write.format("xml").option("rowTag", row_tag).option("rootTag", f"{row_tag}s").save(path)


def save_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file where executors can read it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()


def read_valid_documents(spark: SparkSession, path: str, row_tag: str, schema: str, xsd_path: str) -> tuple[DataFrame, DataFrame]:
    """Documents that satisfy an XML schema, and the others as (document, reason).

    Each ``row_tag`` element is checked as a whole: one bad value anywhere rejects all of it.
    """
    parsed = (spark.read.format("xml").option("rowTag", row_tag).option("rowValidationXSDPath", xsd_path)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN)
              .schema(f"{schema}, {BROKEN} string").load(path))
    # Parsed and checked once for both results.
    checkpoint_root(spark)
    parsed = parsed.checkpoint()
    broken = F.col(BROKEN)
    # Without the schema check, only text that isn't XML stays broken.
    options = {"rowTag": row_tag, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    unreadable = F.from_xml(broken, f"{BROKEN} string", options)[BROKEN].isNotNull()
    rejected = parsed.where(broken.isNotNull()).select(
        broken.alias("document"), F.when(unreadable, "not well-formed").otherwise("breaks the schema").alias("reason"))
    return parsed.where(broken.isNull()).drop(BROKEN), rejected


def refile(groups: Column, items: str, group_attribute: str, belongs_to) -> Column:
    """Move child elements under the parent they belong to, inside each document.

    ``groups`` is an array of parents that hold arrays ``items``; ``belongs_to`` gives an item's value of
    the parent's ``group_attribute``.  Parents that are missing are added, and emptied or repeated ones
    disappear.  Parents come in order of their attribute; items keep their order.
    """
    everything = F.flatten(F.transform(groups, lambda group: F.coalesce(group[items], F.array())))
    parents = F.array_sort(F.array_distinct(F.transform(everything, belongs_to)))
    return F.transform(parents, lambda parent: F.struct(
        parent.alias(group_attribute), F.filter(everything, lambda item: belongs_to(item) == parent).alias(items)))
