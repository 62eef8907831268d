"""Phrase collocations against a plain count of every phrase.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.llm import collocations

SCHEMA = "text string, lang string, phrase string, f long, size int, rank string"


def brute_force(rows, top=2_000):
    """Every column of the result from dictionaries of all phrases."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= 30}
    gone = {(key[0], *key[i:i + n]) for key, a in found.items() for n in range(2, len(key) - 1) for i in range(1, len(key) - n + 1)
            if 100 * a >= 80 * found[(key[0], *key[i:i + n])]}
    scored = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in gone:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, own in scored.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    common = ["the", "of", "new", "york", "city", "hall", "É", "é", "a-b", "Zoo", "zoo"]
    found = []
    for i in range(700):
        text = []
        for _ in range(rng.randrange(60)):
            text.append(rng.choice(["New York City hall", "of the", "tick tock tick tock", rng.choice(common), str(rng.randrange(500))]))
            text.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]))
        found.append(("".join(text), rng.choice(["en", "en", "de", None])))
    return found + [(None, "en"), ("", None), (" ,. ", "fr"), ("one", "la"), ("hot pair here " * 5_000, "en"),
                    ("hot pair", "en"), ("hot pair", "en")]


@pytest.mark.parametrize("shard, ranges", [(3_000_000, 16_000_000), (2_000, 4_000)])
def test_matches_a_plain_count(spark, rows, monkeypatch, shard, ranges):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    monkeypatch.setattr(collocations, "RANGE_CHARS", ranges)
    docs = spark.createDataFrame([(*row, "x", 1, 2, "y") for row in rows], SCHEMA).repartition(4)
    found = sorted(map(tuple, collocations.phrase_collocations(docs).collect()))
    expected = brute_force(rows)
    assert len(expected) > 50 and found == expected


def test_empty_tables(spark):
    assert collocations.phrase_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.phrase_collocations(spark.createDataFrame([(None, None, "", 1, 1, "")], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 2 ** 62 + 12_345
    rows = [(big, big + 7, 2 ** 63 - 1), (5 * 10 ** 12 + 1, 7 * 10 ** 12, 9 * 10 ** 12 + 5), (30, 30, 30)]
    df = spark.createDataFrame(rows, "a long, l long, r long")
    found = df.select(collocations.cut_score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [r[0] for r in found] == [2_000_000 * a // (l + r) for a, l, r in rows]
