import datetime as dt

from lodestar.operators.joins import asof_join
from lodestar.plans import facts as fa
from lodestar.plans import filings as fi
from tests.oracle import assert_matches_sql, assert_same_rows


def test_filing_queries_match_sql(spark, sf001):
    assert_matches_sql(fi.filing_lag(spark, sf001), fi.FILING_LAG_SQL, sf001)
    assert_matches_sql(fi.filing_lag_summary(spark, sf001), fi.FILING_LAG_SUMMARY_SQL, sf001)
    assert_matches_sql(fi.filing_activity_monthly(spark, sf001), fi.FILING_ACTIVITY_SQL, sf001)
    assert_matches_sql(fi.filing_index_load(spark, sf001), fi.FILING_INDEX_SQL, sf001)


def test_filings_odd_rows(spark, odd):
    assert_matches_sql(fi.filing_lag(spark, odd), fi.FILING_LAG_SQL, odd)
    assert_matches_sql(fi.filing_index_load(spark, odd), fi.FILING_INDEX_SQL, odd)


def test_fact_queries_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(fa.current_facts_job(spark, root), fa.CURRENT_FACTS_SQL, root)
        assert_matches_sql(fa.fact_statement_job(spark, root), fa.FACT_STATEMENT_SQL, root)
        assert_matches_sql(fa.fact_fiscal_periods(spark, root), fa.FACT_FISCAL_PERIODS_SQL, root)


def _brute_asof(left, right, direction, tol):
    out = []
    for k, t, lid in left:
        cands = [(rt, rv) for rk, rt, rv in right if rk == k and k is not None and t is not None and rt is not None
                 and (rt <= t if direction == "backward" else rt >= t)
                 and (tol is None or abs((t - rt).days) <= tol)]
        if not cands:
            out.append((k, t, lid, None, None))
            continue
        best_t = max(c[0] for c in cands) if direction == "backward" else min(c[0] for c in cands)
        best_v = max(v for rt, v in cands if rt == best_t)
        out.append((k, t, lid, best_t, best_v))
    return out


def test_asof_join_agrees_with_brute_force(spark):
    d = dt.date
    # Made-up keyed dates spanning several buckets, with ties, nulls and repeats.
    left = [("a", d(2020, 1, 5), 1), ("a", d(2020, 1, 5), 2), ("a", d(2021, 6, 1), 3),
            ("a", d(2019, 1, 1), 4), ("b", d(2020, 3, 3), 5), (None, d(2020, 1, 1), 6),
            ("a", None, 7), ("c", d(2020, 1, 1), 8), ("a", d(2023, 2, 2), 9)]
    right = [("a", d(2020, 1, 5), 10), ("a", d(2020, 1, 5), 11), ("a", d(2019, 12, 31), 12),
             ("a", d(2022, 12, 1), 13), ("b", d(2020, 3, 4), 14), (None, d(2020, 1, 1), 15),
             ("a", None, 16), ("b", d(2018, 1, 1), 17)]
    ldf = spark.createDataFrame(left, "k string, t date, lid int")
    rdf = spark.createDataFrame(right, "k string, rt date, rv int")
    for direction in ("backward", "forward"):
        for tol in (None, 30):
            got = asof_join(ldf, rdf, by=["k"], left_time="t", right_time="rt", direction=direction,
                            tolerance=tol, prefer=["rv"], bucket_width=100)
            assert_same_rows([tuple(r) for r in got.collect()], _brute_asof(left, right, direction, tol))


def test_item_lists_are_trimmed(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("7.01, 2.02",), (" 2.02 ",), ("9.01",), (None,)], "items string")
    assert [r[0] for r in df.select(fi.has_item("2.02")).collect()] == [True, True, False, False]


def test_asof_results_do_not_depend_on_partitioning(spark, sf001):
    from lodestar.plans import trades as td
    from tests.oracle import rows_of
    a = sorted(rows_of(td.trades_asof_quotes(spark, sf001)), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(rows_of(td.trades_asof_quotes(spark, sf001)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
