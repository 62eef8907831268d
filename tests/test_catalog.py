from lodestar.plans import catalog as ct
from tests.oracle import assert_matches_sql


def test_catalog_queries_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(ct.coverage_curve_job(spark, root), ct.COVERAGE_CURVE_SQL, root)
        assert_matches_sql(ct.recommend_by_similarity_job(spark, root), ct.RECOMMEND_BY_SIMILARITY_SQL, root)
        assert_matches_sql(ct.risk_shares_clean_job(spark, root), ct.RISK_SHARES_SQL, root)


def test_coverage_curve_fixture(spark):
    # The published example: six risk categories and products per tier.
    counts = {"web": (1, 0, 1), "denial of service": (0, 0, 1), "local": (2, 2, 0),
              "(any)": (0, 2, 3), "remote": (1, 4, 1), "data": (2, 1, 0)}
    products, i = [], 0
    for cat, per in counts.items():
        for tier, n in zip(ct.TIERS, per):
            for _ in range(n):
                products.append((tier, f"p{i}", f"{cat} "))
                i += 1
    risks = [("web", 0.27, "a"), ("denial of service", 0.26, "b"), ("web", 0.22, "c"), ("local", 0.07, "d"),
             ("(any)", 0.06, "e"), ("local", 0.05, "f"), ("remote", 0.04, "g"), ("local", 0.03, "h"),
             ("web", 0.001, "i"), ("remote", 0.001, "j")]
    pdf = spark.createDataFrame(products, "package string, product_name string, exploit_category string")
    rdf = spark.createDataFrame([("Finance", c + " ", p, r) for c, p, r in risks],
                                "industry string, exploit_category string, cause_pct double, cause_ref_specific string")
    got = {(r["package"], r["rank"]): r["cumulative"] for r in ct.coverage_curve(rdf, pdf).collect()}
    basic = [0.135, 0.135, 0.245, 0.28, 0.28, 0.305, 0.3117, 0.3267, 0.3272, 0.3273]
    assert [round(got[("Basic", i + 1)], 4) for i in range(10)] == basic
    assert round(got[("Balanced", 10)], 4) == 0.4537


def test_validate_bundles_flags_each_rule(spark):
    # Made-up catalog rows breaking every rule once.
    rows = [("Basic", "a", "Net", 10.0, 20.0), ("Basic", "b", "Net", 10.0, 20.0),
            ("Balanced", "c", "Net", 10.0, 5.0), ("Advanced", "d", "Web", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "package string, product_name string, category string, "
                                     "supplier_price double, selling_price double")
    got = {(r["rule"], r["package"], r["category"]) for r in ct.validate_bundles(df).collect()}
    assert (1, "Basic", "Web") in got and (1, "Advanced", "Net") in got
    assert (2, "Basic", "Net") in got
    assert (3, "Balanced", None) in got
    assert (4, "Balanced", "Net") in got


def test_bundles_match_sql(spark, data_dir):
    for name in ("sf0.01", "odd"):
        root = f"{data_dir}/{name}"
        assert_matches_sql(ct.select_bundle_job(spark, root), ct.SELECT_BUNDLE_SQL, root)
