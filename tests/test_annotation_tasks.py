"""Sentences with labelled dates."""

import re

from lodestar.plans import annotation_tasks as at
from lodestar.sources.tables import read_table

WORDS = "one two three four five six seven eight nine"


def test_sentences_and_spans():
    # Made-up page: hidden parts, entities, tags within words, dates with neighbours.
    html = (f"<HTML><Style>p {{}}</Style><IX:Header>Hidden. <b>Text.</b></IX:Header>Short one. {WORDS}&nbsp;\n"
            f"on <b>MARCH</b> 3,<!-- x -->2024. 😀 {WORDS} xMay 1, 2024 May 1, 20245 (may 12, 2023)! {WORDS} 2.5<i>ten</i> a<5 &amp; end")
    assert at.labelled_sentences(html) == [
        (1, f"{WORDS} on MARCH 3, 2024.", [{"start": len(WORDS) + 4, "end": len(WORDS) + 17, "label": "DATE"}]),
        (2, f"😀 {WORDS} xMay 1, 2024 May 1, 20245 (may 12, 2023)!",
         [{"start": len(WORDS) + 30, "end": len(WORDS) + 42, "label": "DATE"}]),
        (3, f"{WORDS} 2.5 ten a<5 & end", [])]
    assert at.labelled_sentences(None) == at.labelled_sentences("") == []


def test_length_limits():
    for words, kept in ((10, 0), (11, 1), (999, 1), (1000, 0)):
        assert len(at.labelled_sentences("w " * words)) == kept


def test_written_tasks(spark, sf001, odd):
    for root in (sf001, odd):
        tasks = at.export_annotation_tasks(spark, root).collect()
        docs = {r["accession_number"]: r["html"] for r in read_table(spark, root, "filing_docs").collect()}
        assert tasks and {task["accession_number"] for task in tasks} <= set(docs)
        for task in tasks:
            assert 10 < len(task["text"].split(" ")) < 1000
            for span in task["spans"]:
                assert re.fullmatch(r"[A-Za-z]+ \d{1,2}, \d{4}", task["text"][span["start"]:span["end"]])
        assert any(task["spans"] for task in tasks)
