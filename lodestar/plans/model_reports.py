"""Evaluation reports over the label table and document splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import evaluation as ev
from lodestar.sources.tables import read_table

# DuckDB: confusion counts and per-class metrics of quality as a prediction of toxic.
CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT * FROM (VALUES (0), (1)) t(class)),
m AS (SELECT c.class,
             count(*) FILTER (WHERE l.toxic IS NOT DISTINCT FROM c.class AND l.quality IS NOT DISTINCT FROM c.class) AS tp,
             count(*) FILTER (WHERE l.toxic IS DISTINCT FROM c.class AND l.quality IS NOT DISTINCT FROM c.class) AS fp,
             count(*) FILTER (WHERE l.toxic IS NOT DISTINCT FROM c.class AND l.quality IS DISTINCT FROM c.class) AS fn,
             count(*) FILTER (WHERE l.toxic IS NOT DISTINCT FROM c.class) AS support
      FROM c, labels l GROUP BY c.class),
a AS (SELECT count(*) FILTER (WHERE toxic IS NOT DISTINCT FROM quality) / count(*) AS accuracy FROM labels)
SELECT CAST(class AS INTEGER) AS class, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN NULL
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
       support, accuracy
FROM m, a
"""

# DuckDB: the hash-ordered 20% test share of each quality stratum.
STRATIFIED_SPLIT_SQL = """
WITH j AS (SELECT d.doc_id, l.quality FROM documents d LEFT JOIN labels l USING (doc_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY quality ORDER BY md5('42:' || doc_id), doc_id) - 1 AS pos,
             count(*) OVER (PARTITION BY quality) AS n FROM j)
SELECT doc_id, quality, CASE WHEN pos < round(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def classification_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(read_table(spark, root, "labels"), "toxic", "quality", [0, 1])


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents").select("doc_id")
    joined = docs.join(read_table(spark, root, "labels").select("doc_id", "quality"), "doc_id", "left")
    return ev.stratified_split(joined, "doc_id", "quality", 0.2, 42).select("doc_id", "quality", "split")


def bootstrap_recall_job(spark: SparkSession, root: str) -> DataFrame:
    labels = read_table(spark, root, "labels")
    return ev.bootstrap_recall(labels, F.col("toxic"), F.col("quality"), replicates=200)
