from lodestar.plans import failures as fl
from lodestar.plans import stations as st
from lodestar.plans import trades as td
from tests.oracle import assert_matches_sql


def test_trades_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(td.net_positions_job(spark, root), td.NET_POSITIONS_SQL, root)
        assert_matches_sql(td.trades_asof_quotes(spark, root), td.TRADES_ASOF_QUOTES_SQL, root)


def test_stations_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(st.station_flow_job(spark, root), st.STATION_FLOW_SQL, root)
        assert_matches_sql(st.station_daily_dispersion(spark, root), st.STATION_DISPERSION_SQL, root)


def test_failures_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(fl.failure_ingest(spark, root), fl.FAILURE_INGEST_SQL, root)
        assert_matches_sql(fl.failure_gaps_job(spark, root), fl.FAILURE_GAPS_SQL, root)
        assert_matches_sql(fl.reliability_summary(spark, root), fl.RELIABILITY_SQL, root)
