from pyspark.sql import functions as F

from lodestar.plans import failures as fl
from lodestar.plans import trades as td
from tests.oracle import duck


def test_firm_name_variants_cover_every_spelling(spark, sf001):
    got = {r["spelling"]: r["firm"] for r in td.firm_name_variants_job(spark, sf001).collect()}
    spellings = {r[0] for r in duck(sf001).execute("SELECT DISTINCT firm FROM trades").fetchall()}
    assert set(got) == spellings
    # A spelling whose normalization is a known canonical name maps to it.
    norm = {s: " ".join(s.replace(",", "").upper().split()) for s in spellings}
    assert all(got[s] == norm[s] for s in spellings)


def test_rolling_repair(spark, sf001):
    rows = fl.rolling_repair(spark, sf001).where(F.col("rolling_repair_time").isNotNull()).collect()
    assert rows and all(r["rolling_repair_time"] >= 0 for r in rows)


def test_events_hourly_matches_sql(spark, sf001, odd):
    from lodestar.plans import events as ev
    from tests.oracle import assert_matches_sql
    for root in (sf001, odd):
        assert_matches_sql(ev.events_hourly(spark, root), ev.EVENTS_HOURLY_SQL, root)
