"""Toxicity scores on held-out labels and on odd tables.  All texts are made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest

from lodestar.llm import toxicity

DOCS = "doc_id long, text string, toxic int, score string, weight string"
LABELS = "doc_id long, toxic int, text string"
RUDE = ["blockhead", "nitwit", "numbskull"]


def made_up_texts(n, seed):
    """Random words; every third text holds a rude one."""
    rng, found = random.Random(seed), []
    for i in range(n):
        text = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(1, 80))]
        if i % 3 == 0:
            text.insert(rng.randrange(len(text) + 1), rng.choice(RUDE))
        found.append((i, " ".join(text), int(i % 3 == 0)))
    return found


def tables(spark, rows):
    docs = spark.createDataFrame([(i, t, 1 - (y or 0), "x", "y") for i, t, y in rows], DOCS)
    return docs.repartition(3), spark.createDataFrame([(i, y, "z") for i, _, y in rows], LABELS)


@pytest.fixture(scope="module")
def model(spark):
    copies = [(10_000 + i, "the same notice", 0) for i in range(500)]
    return toxicity.fit_toxicity(*tables(spark, made_up_texts(900, 1) + copies + [(20_000, None, 0), (20_001, "x", None)]))


def test_held_out_texts(spark, model):
    rows = made_up_texts(300, 2)
    docs, _ = tables(spark, rows)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found.values())
    assert np.mean([found[i]["predicted"] == y for i, _, y in rows]) > 0.97


def test_odd_texts(spark, model):
    long = " ".join(text for _, text, y in made_up_texts(30_000, 3) if not y)
    rows = [(0, None, 0), (1, "", 0), (2, " \n", 0), (3, "NITWIT", 1), (3, "NITWIT", 1), (4, long, 0), (None, "é", 0)]
    found = toxicity.score_toxicity(tables(spark, rows)[0], model).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(rows) and score[0] == score[1] == score[2] and score[3] > 0.3 > score[0]


def test_tables_without_both_classes(spark):
    rows = [(1, "one", 1), (2, "two", 1)]
    for labelled, expected in ((rows, 1.0), ([(i, t, 0) for i, t, _ in rows], 0.0), ([], 0.0)):
        docs, labels = tables(spark, labelled)
        fitted = toxicity.fit_toxicity(docs, labels)
        found = toxicity.score_toxicity(tables(spark, rows)[0], fitted).collect()
        assert [round(r["score"], 9) for r in found] == [expected] * 2
        assert toxicity.score_toxicity(tables(spark, [])[0], fitted).count() == 0


def test_ngrams_match_a_plain_count():
    texts = pd.Series(["abcabcab", None, "xy", "Abcabcab", "ñandú ñandú " * 40])
    for block in (5, 1_000_000):
        toxicity.BLOCK_CHARS, kept = block, toxicity.BLOCK_CHARS
        pairs = [(r, b) for rows, buckets in toxicity.held_ngrams(texts) for r, b in zip(rows.tolist(), buckets.tolist())]
        toxicity.BLOCK_CHARS = kept
        counts = [len({t.lower()[i:i + n] for n in toxicity.NGRAMS for i in range(len(t) - n + 1)}) if t else 0 for t in texts]
        assert len(pairs) == len(set(pairs)) and [sum(r == row for r, _ in pairs) for row in range(5)] == counts
        assert {b for r, b in pairs if r == 0} == {b for r, b in pairs if r == 3}
