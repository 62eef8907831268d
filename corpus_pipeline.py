"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables folder).  ``run`` writes what a stage returns
to the shared checkpoint folder and hands it to the next, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``; they pass text on as it is,
except that credentials are replaced by a marker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.exact_dedup import exact_duplicates
from lodestar.llm.language_id import UNKNOWN, fit_language_model, identify_language
from lodestar.llm.near_dedup import near_duplicates
from lodestar.llm.packing import TOKENIZER, pack_documents
from lodestar.llm.secret_scan import redact_secrets, scan_secrets
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is among ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without a letter.

    Where no document is labelled, no language can be told, and all texts with a letter stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return _only(docs, found.where(F.col("lang_pred") != UNKNOWN))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("kept"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials by a marker; every document stays."""
    return redact_secrets(docs, scan_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return pack_documents(docs, file.read())


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_secrets", remove_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Packed sequences of the ``documents`` table under ``tables``."""
    docs = read_table(spark, tables, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
