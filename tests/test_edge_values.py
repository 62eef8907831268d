"""Constant columns, single-class labels, missing parts and sampling with replacement."""

import math

from pyspark.sql import functions as F

from lodestar.functions.stats import f_upper_tail
from lodestar.functions.strings import regex_classify, split_columns
from lodestar.operators import aggregate, evaluation, features, window
from lodestar.operators.aggregate import histogram
from lodestar.operators.features import standardize
from lodestar.operators.joins import join_radius
from lodestar.operators.sampling import bootstrap, sample_rows
from lodestar.plans.taxonomy import taxonomy_closure
from lodestar.sources.weblog import parsed_requests


def test_missing_part_trailing_newline_and_replacement(spark):
    row = spark.createDataFrame([("CA-SF",), ("NV",)], "v string").select(*split_columns(F.col("v"), "-", ["a", "b"]))
    assert [tuple(r) for r in row.collect()] == [("CA", "SF"), ("NV", None)]
    kinds = spark.createDataFrame([("12",), ("12\n",)], "v string").select(
        regex_classify(F.col("v"), [("[0-9]+", "number")], "other").alias("k"))
    assert [r["k"] for r in kinds.collect()] == ["number", "other"]
    assert sample_rows(spark.range(1000), "id", n=10, replace=True).count() == 10


def test_radius_join_at_the_date_line_and_near_a_pole(spark):
    places = spark.createDataFrame([(1, 0.0, 179.999), (2, 89.9, 10.0), (3, 45.0, 10.0)], "id int, lat double, lon double")
    sites = spark.createDataFrame([(1, 0.0, -179.999), (2, 89.9, -170.0)], "site int, site_lat double, site_lon double")
    near = join_radius(places, sites, 25.0)
    assert sorted((r["id"], r["site"]) for r in near.collect()) == [(1, 1), (2, 2)]


def test_f_tail_against_closed_forms():
    # With two numerator degrees of freedom the tail is (1 + 2 f / d) ** (-d / 2); with two and two it is 1 / (1 + f).
    for f, d in [(0.1, 4), (3.0, 10), (25.0, 400), (4.0, 2_000_000)]:
        assert math.isclose(f_upper_tail(f, 2, d), (1 + 2 * f / d) ** (-d / 2), rel_tol=1e-7)
    assert math.isclose(f_upper_tail(1.5, 2, 2), 0.4, rel_tol=1e-12)


def test_bootstrap_weights_beyond_twenty(spark):
    weights = bootstrap(spark.range(500), "id", 4, fraction=40.0)
    assert abs(weights.agg({"weight": "avg"}).first()[0] - 40) < 1


def test_closure_of_a_cycle_ends(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "child string, parent string")
    found = sorted(tuple(r) for r in taxonomy_closure(edges).collect())
    assert found == [("a", "a", 2), ("a", "b", 1), ("b", "a", 1), ("b", "b", 2), ("c", "a", 1), ("c", "b", 2)]


def test_log_pattern_is_matched_once(spark):
    lines = spark.createDataFrame([("x",)], "line string").withColumns(
        {"source_file": F.lit("a"), "ingest_ts": F.lit("2024-01-01").cast("timestamp_ntz")})
    plan = parsed_requests(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1 and "RLIKE" not in plan


def test_null_groups_keep_their_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", 2.0)], "g string, x double")
    assert {r["g"]: r["median"] for r in aggregate.box_summary(df, "x", ["g"]).collect()} == {None: 2.0, "a": 2.0}
    bins = aggregate.histogram(df, "x", 2, ["g"]).groupBy("g").sum("count").collect()
    assert {r[0]: r[1] for r in bins} == {None: 2, "a": 2}
    ends = window.first_last(df, "x", ["g"], "x").where("g is null").select("first_x", "last_x").distinct().collect()
    assert [tuple(r) for r in ends] == [(1.0, 3.0)]


def test_nulls_are_no_match_and_no_level(spark):
    df = spark.createDataFrame([(None, None), (1, 1), (0, 1), (None, 1)], "y int, p int")
    assert evaluation.classification_report(df, "y", "p", [0, 1]).first()["accuracy"] == 0.25
    assert [r["y_1"] for r in features.one_hot(df, "y", [1]).collect()] == [0, 1, 0, 0]
