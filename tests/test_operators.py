"""Small hand-made cases for the general operators, checked against known answers or brute force."""

import datetime as dt

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from lodestar.operators import aggregate as ag
from lodestar.operators import columns as co
from lodestar.operators import joins as jn
from lodestar.operators import reshape as rs
from lodestar.operators import sampling as sa
from lodestar.operators import sets as se
from lodestar.operators import stats as st
from lodestar.operators import window as wn
from lodestar.functions import strings as fs
from tests.oracle import assert_matches_sql, assert_same_rows, rows_of


def test_pivot_drops_unlisted_levels(spark):
    # Made-up stock counts; the colour "grey" is not asked for.
    rows = [("shelf", 7, "red", 12), ("shelf", 7, "blue", 5), ("lamp", 3, "blue", 9), ("lamp", 3, "grey", 30)]
    df = spark.createDataFrame(rows, "item string, aisle int, colour string, stock int")
    got = rows_of(rs.pivot(df, ["item", "aisle"], "colour", "stock", levels=["blue", "red"]))
    assert sorted(got) == [("lamp", 3, 9, None), ("shelf", 7, 5, 12)]


def test_group_aggregate_and_left_join(spark):
    df = spark.createDataFrame([("a", 7), ("a", 2), ("b", 2)], "k string, v int")
    assert sorted(rows_of(ag.group_aggregate(df, ["k"], {"v": ["sum"]}))) == [("a", 9), ("b", 2)]
    left = spark.createDataFrame([("k", 1), ("k", 2)], "key string, lval int")
    right = spark.createDataFrame([("k", 3), ("k", 4)], "key string, rval int")
    assert jn.join_left(left, right, ["key"], indicator=True).count() == 4


def test_explode_pairs_counts(spark):
    lines = ["1,a,1,b,2,c,3,d,4,e,5,f,6", "2,a,1,b,2,c,3,d,4", "3,a,1,b,2,c,3,d,4,e,5"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    assert rs.explode_pairs(df, "line").count() == 15


def test_time_diff_and_split(spark):
    day = dt.datetime
    # Across a leap day, across a year's end, the same day, and backwards.
    rows = [(day(2024, 2, 27), day(2024, 3, 1)), (day(2022, 12, 30), day(2023, 1, 2)),
            (day(2023, 6, 5), day(2023, 6, 5)), (day(2023, 6, 5), day(2023, 6, 1))]
    df = spark.createDataFrame(rows, "opened timestamp_ntz, closed timestamp_ntz")
    got = [r[0] for r in df.select(fs.time_diff(F.col("opened"), F.col("closed"))).collect()]
    assert got == [3, 3, 0, -4]
    parts = spark.createDataFrame([("north/12",)], "place string").select(
        *fs.split_columns(F.col("place"), "/", ["area", "number"]))
    assert tuple(parts.first()) == ("north", "12")


def test_index_labels_alphabetical(spark):
    from lodestar.operators.features import index_labels
    df = spark.createDataFrame([("A",), ("1",), ("4",), ("F",)], "label string")
    got = [int(r["label_index"]) for r in index_labels(df, "label", "alphabet").collect()]
    assert got == [2, 0, 1, 3]


def test_rank_ties_take_the_worst_rank(spark):
    df = spark.createDataFrame([("y", "a", 5), ("y", "b", 5), ("y", "c", 3), ("y", "d", 1)], "g string, k string, n int")
    got = {r["k"]: r["rank"] for r in wn.rank_in_group(df, ["g"], F.col("n").desc(), n=2).collect()}
    assert got == {"a": 2, "b": 2}


def test_row_index_and_page(spark):
    df = spark.range(0, 500).withColumn("x", F.col("id") * 3 + 1)
    idx = {r["x"]: r["row_index"] for r in wn.row_index(df, "x", buckets=7).collect()}
    assert [idx[3 * i + 1] for i in range(500)] == list(range(500))
    assert [r["x"] for r in sa.page(df, "x", 10, 3, step=2).orderBy("x").collect()] == [31, 37, 43]


def test_sampling_is_repeatable_and_disjoint(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    a = sa.split_rows(docs, "doc_id", [0.8, 0.2], seed=7)
    b = sa.split_rows(docs.repartition(3), "doc_id", [0.8, 0.2], seed=7)
    assert sorted(rows_of(a.select("doc_id", "split"))) == sorted(rows_of(b.select("doc_id", "split")))
    s = sa.sample_stratified(docs, "doc_id", "lang", 5)
    assert all(r["count"] == 5 for r in s.groupBy("lang").count().collect())
    boot = sa.bootstrap(docs, "doc_id", 20)
    mean_w = boot.agg(F.avg("weight")).first()[0]
    assert abs(mean_w - 1.0) < 0.05


def test_sets_and_reconcile(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "z"), (4, "w"), (3, None)], "k int, v string")
    got = {r["k"]: r["side"] for r in se.reconcile(a, b, ["k"]).collect()}
    assert got == {2: "changed", 4: "missing"}
    d = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (2, 1, "c")], "k int, t int, v string")
    assert sorted(rows_of(se.dedupe(d, ["k"], ["t"]))) == [(1, 3, "a"), (2, 1, "c")]


def test_complete_grid_and_margins(spark, sf001):
    df = spark.createDataFrame([("a", 1, 2), ("b", 2, 3)], "g string, c int, n int")
    grid = rs.complete_grid(df, ["g", "c"], fill={"n": 0})
    assert sorted(rows_of(grid)) == [("a", 1, 2), ("a", 2, 0), ("b", 1, 0), ("b", 2, 3)]
    m = ag.with_margins(spark.read.parquet(f"{sf001}/orders.parquet"), ["o_orderstatus"], {"o_totalprice": ["count"]})
    assert m.where("grouping_id = 1").first()["count_o_totalprice"] == 15000


def test_bins_quantiles_and_winsorize(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "x double")
    b = [r["x_bin"] for r in co.bin_values(df, "x", [0, 5, 10]).orderBy("x").collect()]
    assert b == [0] * 5 + [1] * 5
    q = [r["x_qbin"] for r in co.bin_quantiles(df, "x", 2).orderBy("x").collect()]
    assert q == [0] * 5 + [1] * 5
    w = [r["x"] for r in co.winsorize(df, "x", 0.1, 0.9).orderBy("x").collect()]
    assert w[0] == 1.9 and abs(w[-1] - 9.1) < 1e-9


def test_time_slice_includes_whole_end_period(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/events.parquet")
    got = co.time_slice(ev, "ts", "2024-01-05", "2024-01-06").count()
    exp = ev.where((F.col("ts") >= "2024-01-05") & (F.col("ts") < "2024-01-07")).count()
    assert got == exp


def test_radius_join_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    # Made-up points around two sites.
    pts = [(i, 40.6 + rng.uniform(0, 0.3), -74.0 + rng.uniform(0, 0.3)) for i in range(400)]
    sites = [(1, 40.652, -73.791), (2, 40.771, -73.872)]
    pdf = spark.createDataFrame(pts, "pid int, lat double, lon double")
    sdf = spark.createDataFrame(sites, "sid int, site_lat double, site_lon double")
    got = {(r["pid"], r["sid"]) for r in jn.join_radius(pdf, sdf, 2.0).collect()}

    def hav(a, b, c, d):
        a, b, c, d = map(np.radians, (a, b, c, d))
        h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
        return 2 * 6367 * np.arcsin(np.sqrt(h))
    exp = {(p, s) for p, la, lo in pts for s, sla, slo in sites if hav(la, lo, sla, slo) < 2.0}
    assert got == exp and exp


def test_fuzzy_join_finds_respelled_names(spark):
    left = spark.createDataFrame([("Acme Corp",), ("Globex Inc",)], "name string")
    right = spark.createDataFrame([("ACME CORPORATION",), ("Globex, Inc.",), ("Initech",)], "firm string")
    got = {r["name"]: r["match_firm"] for r in jn.join_fuzzy(left, right, "name", "firm").collect()}
    assert got == {"Acme Corp": "ACME CORPORATION", "Globex Inc": "Globex, Inc."}


def test_two_way_anova_sums(spark):
    rng = np.random.default_rng(2)
    rows = [(a, b, float(1 + (a == "x") + 0.5 * (b == "q") + rng.normal())) for a in "xy" for b in "pq" for _ in range(25)]
    df = spark.createDataFrame(rows, "a string, b string, y double")
    out = {r["term"]: r for r in st.anova_two_way(df, "y", "a", "b")}
    y = np.array([r[2] for r in rows])
    total = ((y - y.mean()) ** 2).sum()
    assert abs(out["a"]["ss"] + out["b"]["ss"] + out["residual"]["ss"] - total) < 1e-6
    assert out["residual"]["df"] == 97


def test_parse_quantity(spark):
    df = spark.createDataFrame([("5 km",), ("800m",), ("marathon",), ("4x100m relay",), ("1:02:03.5",), ("59.9",)],
                               "v string")
    got = [r[0] for r in df.select(fs.parse_quantity(F.col("v"), "distance")).collect()]
    assert got[:4] == [5000.0, 800.0, 42195.0, None]
    secs = [r[0] for r in df.select(fs.parse_quantity(F.col("v"), "clock")).collect()]
    assert secs[4] == 3723.5 and secs[5] == 59.9
