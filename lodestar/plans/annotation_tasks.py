"""Sentences of filing documents, their dates labelled in advance, for people to correct in an annotation tool."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.udf import short_frames
from lodestar.session import new_output_dir, spread
from lodestar.sources.tables import read_table

MIN_WORDS, MAX_WORDS = 11, 999
MONTHS = "January February March April May June July August September October November December".split()
#: A date such as "March 31, 2024", with no letter or digit next to it.
DATE = re.compile(rf"(?<![^\W_])(?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}}(?![^\W_])", re.IGNORECASE)
SENTENCE_END = re.compile(r"(?<=[.!?]) ")
TASK_SCHEMA = ("accession_number string, doc_type string, sentence int, text string, "
               "spans array<struct<start:int,end:int,label:string>>")


class _Prose(HTMLParser):
    """Text outside hidden elements; every tag or comment parts words."""
    HIDDEN = {"script", "style", "ix:header"}

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.depth = 0

    def handle_starttag(self, tag, attrs):
        self.pieces.append(" ")
        self.depth += tag in self.HIDDEN

    def handle_endtag(self, tag):
        self.pieces.append(" ")
        if tag in self.HIDDEN and self.depth:
            self.depth -= 1

    def handle_comment(self, data):
        self.pieces.append(" ")

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_data(self, data):
        if not self.depth:
            self.pieces.append(data)


def prose(html: str) -> str:
    parser = _Prose()
    parser.feed(html)
    parser.close()
    return " ".join("".join(parser.pieces).split())


def labelled_sentences(html: str | None) -> list[tuple[int, str, list[dict]]]:
    """Position among all sentences, text and date spans of each sentence of fitting length."""
    found = []
    for place, sentence in enumerate(SENTENCE_END.split(prose(html or ""))):
        if MIN_WORDS <= sentence.count(" ") + 1 <= MAX_WORDS:
            # Case folding also equates a few letters beyond ASCII, which no month name has.
            spans = [{"start": m.start(), "end": m.end(), "label": "DATE"} for m in DATE.finditer(sentence) if m[0].isascii()]
            found.append((place, sentence, spans))
    return found


def _tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in short_frames(batches):
        rows = [(number, kind, *task) for number, kind, html in batch.itertuples(index=False) for task in labelled_sentences(html)]
        yield pd.DataFrame(rows, columns=["accession_number", "doc_type", "sentence", "text", "spans"])


def annotation_tasks(docs: DataFrame) -> DataFrame:
    """One row per sentence of 11 to 999 words; a document without text has none."""
    return docs.select("accession_number", "doc_type", "html").mapInPandas(_tasks, TASK_SCHEMA)


def export_annotation_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Write the tasks as JSON lines, and return what was written."""
    out = new_output_dir(spark, "annotation-tasks")
    annotation_tasks(spread(read_table(spark, root, "filing_docs"))).write.json(out)
    return spark.read.schema(TASK_SCHEMA).json(out)
