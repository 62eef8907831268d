import numpy as np

from lodestar.plans import model_reports as mr
from tests.oracle import assert_matches_sql, duck


def test_reports_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(mr.classification_report_job(spark, root), mr.CLASSIFICATION_REPORT_SQL, root)
        assert_matches_sql(mr.stratified_split_job(spark, root), mr.STRATIFIED_SPLIT_SQL, root)


def test_split_is_stable_under_repartitioning(spark, sf001):
    a = {r["doc_id"]: r["split"] for r in mr.stratified_split_job(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["doc_id"]: r["split"] for r in mr.stratified_split_job(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_bootstrap_recall_against_row_resampling(spark, sf001):
    got = {r["p"]: r["recall"] for r in mr.bootstrap_recall_job(spark, sf001).collect()}
    rows = np.array(duck(sf001).execute("SELECT toxic, quality FROM labels").fetchall(), dtype=float)
    rng = np.random.default_rng(1)
    recalls = []
    for _ in range(4000):
        s = rows[rng.integers(0, len(rows), len(rows))]
        pos = s[:, 0] == 1
        recalls.append((s[pos, 1] == 1).sum() / pos.sum() if pos.any() else 1.0)
    for p in (0.05, 0.5, 0.95):
        assert abs(got[p] - np.quantile(recalls, p)) <= 0.03
