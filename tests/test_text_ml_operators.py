"""Text, feature, model and user-function operators on small cases and the landed tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from lodestar.operators import features as fe
from lodestar.operators import learning as le
from lodestar.operators import text_ops as to
from lodestar.operators import udf
from lodestar.sources import files
from tests.oracle import rows_of


def test_match_tokens_with_optional_step(spark):
    df = spark.createDataFrame([(1, "new york city and new city")], "doc_id long, text string")
    toks = to.tokenize(df)
    spans = rows_of(to.match_tokens(toks, [{"lower": "new"}, {"lower": "york", "optional": True},
                                           {"lower": "city"}]))
    assert sorted(spans) == [(1, 0, 3), (1, 4, 6)]


def test_cooccurrence_counts(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"])], "doc_id long, tokens array<string>")
    got = {(r["centre"], r["context"]): r["n"] for r in to.cooccurrence(df, window=1).collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 2}


def test_filter_and_normalize_tokens(spark):
    df = spark.createDataFrame([(["the", "cats", "ran", "!", "a"],)], "t array<string>")
    kept = df.select(to.filter_tokens(F.col("t"), ["the"], min_length=2).alias("k")).first()["k"]
    assert kept == ["cats", "ran"]
    rows = spark.createDataFrame([(1, "cats"), (1, "ran")], "doc_id long, token string")
    lemmas = spark.createDataFrame([("cats", "cat")], "token string, lemma string")
    assert sorted(r["token"] for r in to.normalize_tokens(rows, lemmas).collect()) == ["cat", "ran"]


def test_taxonomy_similarity(spark):
    closure = spark.createDataFrame([("c1", "n1", 1), ("c1", "root", 2), ("c2", "n1", 1), ("c2", "root", 2),
                                     ("n1", "root", 1)], "concept string, ancestor string, depth int")
    pairs = spark.createDataFrame([("c1", "c2")], "a string, b string")
    r = to.taxonomy_similarity(pairs, closure).first()
    assert r["path"] == 2 and abs(r["path_similarity"] - 1 / 3) < 1e-12


def test_standardize_and_impute(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (3.0,)], "x double")
    filled = fe.impute(df, df, ["x"], "median")
    assert sorted(r["x"] for r in filled.collect()) == [1.0, 2.0, 2.0, 3.0]
    z = [r["x"] for r in fe.standardize(filled, ["x"], ddof=0).collect()]
    assert abs(np.mean(z)) < 1e-12 and abs(np.std(z) - 1) < 1e-12


def test_chi2_selects_the_informative_feature(spark):
    rng = np.random.default_rng(0)
    rows = [(int(y), float(rng.poisson(5 + 5 * y)), float(rng.poisson(5))) for y in rng.integers(0, 2, 300)]
    df = spark.createDataFrame(rows, "y int, good double, noise double")
    assert fe.select_k_best(df, ["good", "noise"], "y", 1) == ["good"]


def test_models_separate_planted_classes(spark):
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(4)
    # Made-up points: three classes around different centres.
    centres = np.array([[0, 0, 0], [4, 0, 0], [0, 4, 0]], dtype=float)
    rows = [(float(c), Vectors.dense(centres[c] + rng.normal(size=3)), i)
            for i, c in enumerate(rng.integers(0, 3, 600))]
    df = spark.createDataFrame(rows, ["label", "features", "vec_id"])
    train, test = df.where("vec_id % 5 <> 0"), df.where("vec_id % 5 = 0")
    for model in (le.fit_logistic(train, reg=0.01), le.fit_forest(train, trees=20), le.fit_tree(train)):
        acc = model.transform(test).where("prediction = label").count() / test.count()
        assert acc > 0.8


def test_decision_rules_and_regression_report(spark):
    df = spark.createDataFrame([(0.9, False, True), (0.2, True, False), (0.6, False, False)], "s double, f boolean, v boolean")
    got = [r["decision"] for r in le.apply_decision_rules(df, "s", 0.5, F.col("f"), F.col("v")).collect()]
    assert got == [0, 1, 1]
    rep = le.regression_report(spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "y double, p double"), "y", "p").first()
    assert rep["mse"] == 0.5


def test_custom_aggregate_range(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("b", 2.0), ("a", 3.0)], "k string, v double").repartition(3)

    def chunk(pdf):
        return pdf.groupby("k", as_index=False).agg(lo=("v", "min"), hi=("v", "max"))

    def combine(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "lo": [pdf["lo"].min()], "hi": [pdf["hi"].max()]})

    def finalize(pdf):
        return pd.DataFrame({"k": pdf["k"], "range": pdf["hi"] - pdf["lo"]})

    out = udf.custom_aggregate(df, ["k"], chunk, combine, finalize, "k string, lo double, hi double",
                               "k string, range double")
    assert sorted(rows_of(out)) == [("a", 4.0), ("b", 0.0)]


def test_files_round_trip(spark, tmp_path, sf001):
    nation = spark.read.parquet(f"{sf001}/nation.parquet")
    out = str(tmp_path / "nation_csv")
    files.write_delimited(nation, out, sep="|", compression="gzip")
    back = files.read_delimited(spark, out, sep="|", schema=nation.schema)
    assert sorted(rows_of(back)) == sorted(rows_of(nation))
    pq = str(tmp_path / "orders_pq")
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    files.write_parquet(orders, pq, sort_by=["o_orderdate"], partitions=4)
    assert files.read_parquet(spark, pq, ["o_orderkey"]).count() == orders.count()
    lines = tmp_path / "with_preamble.txt"
    lines.write_text("# a\n# b\n1,2\n3,4\n")
    got = files.read_lines(spark, str(lines), skip=2, sep=",", names=["a", "b"])
    assert rows_of(got) == [("1", "2"), ("3", "4")]


def test_apply_changes(spark):
    base = spark.createDataFrame([(1, {"a": "1"}), (2, {"a": "2"})], "id long, doc map<string,string>")
    changes = spark.createDataFrame(
        [(1, 1, "update", {"b": "x"}), (1, 2, "increment", {"a": "5"}), (2, 1, "delete", None),
         (3, 1, "insert", {"a": "9"}), (3, 2, "insert", {"a": "0"}), (4, 1, "update", {"a": "1"}),
         (1, 3, "increment", {"a": "1", "b": "1"}), (1, 4, "increment", {"a": None})],
        "id long, seq long, action string, doc map<string,string>")
    snap, rejects = files.apply_changes(base, changes, "id", "seq")
    got = {r["id"]: r["doc"] for r in snap.collect()}
    assert got == {1: {"a": "6.0", "b": "x"}, 3: {"a": "9"}}
    assert sorted((r["id"], r["seq"]) for r in rejects.collect()) == [(1, 3), (1, 4), (3, 2), (4, 1)]
