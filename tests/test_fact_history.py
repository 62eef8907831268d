"""Versions of reported facts."""

from lodestar.plans import facts
from tests.oracle import assert_matches_sql


def test_versions_match_sql(spark, data_dir):
    for name in ("sf0.1", "odd"):
        assert_matches_sql(facts.fact_history_job(spark, f"{data_dir}/{name}"), facts.FACT_HISTORY_SQL, f"{data_dir}/{name}")


def test_a_returning_value_is_a_new_version(spark):
    rows = [(day, value) for day, value in ((1, 5.0), (2, 5.0), (3, 7.0), (4, 5.0), (4, 4.0))]
    df = spark.createDataFrame(rows, "filed int, val double").selectExpr(
        "1L AS cik", "'Assets' AS tag", "'USD' AS unit", "CAST(NULL AS DATE) AS start_date", "DATE'2024-03-31' AS end_date",
        "filed", "'a' AS accn", "val", "CAST(NULL AS STRING) AS segment")
    found = facts.fact_history(df).select("known_from", "known_to", "val", "previous_val").collect()
    assert sorted(map(tuple, found)) == [(1, 3, 5.0, None), (3, 4, 7.0, 5.0), (4, None, 5.0, 7.0)]
