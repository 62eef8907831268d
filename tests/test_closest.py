"""Closest names against all pairs."""

import random

import pytest

from lodestar.operators import closest
from lodestar.plans import filings
from tests.oracle import assert_matches_sql


def distance(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line, last = [i], line
        for j, y in enumerate(b, 1):
            line.append(min(last[j] + 1, line[-1] + 1, last[j - 1] + (x != y)))
    return line[-1]


@pytest.mark.parametrize("block", [4_096, 13])
def test_closest_names_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(closest, "BLOCK_NAMES", block)
    rng = random.Random(8)
    names = ["".join(rng.choices("abcé /", k=rng.randint(0, 12))) for _ in range(120)] + ["", "x" * 300, "ab", "ba"]
    left, right = names[::2] + ["zq"], names[1::2]
    frames = [spark.createDataFrame([(n,) for n in side + side[:5] + [None]], "name string") for side in (left, right)]
    found = {}
    for row in sorted(closest.closest_names(*frames, k=3).collect(), key=lambda r: r["rank"]):
        found.setdefault(row["name"], []).append((row["score"], row["match"]))
    expected = {a: sorted(((1 - distance(a, b) / max(len(a), len(b), 1), b) for b in set(right)),
                          key=lambda p: (-p[0], p[1]))[:3] for a in left}
    assert found == expected


def test_no_names_to_match(spark):
    empty = spark.createDataFrame([], "name string")
    assert closest.closest_names(spark.createDataFrame([("a",)], "name string"), empty).count() == 0


def test_registry_names_match_sql(spark, data_dir):
    for name in ("sf0.001", "sf0.1", "odd"):
        root = f"{data_dir}/{name}"
        assert_matches_sql(filings.join_fuzzy_filers(spark, root), filings.REGISTRY_NAMES_SQL, root)


def test_registry_name_without_plain_spelling(spark):
    rows = spark.createDataFrame([(1, " Acme  Co /DE/"), (2, "acme co /de/")], "cik long, company_name string")
    assert [tuple(r) for r in filings.match_registry_names(rows).collect()] == [("acme co /de/", None, None, False)]
