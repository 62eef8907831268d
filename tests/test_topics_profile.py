import math

from lodestar.plans import stations as st
from tests.oracle import assert_matches_sql


def test_missing_profile_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(st.missing_profile_job(spark, root), st.MISSING_PROFILE_SQL, root)


def test_fixture_logistic_value():
    # cs 0.660 against math 0.688 with slope 25.
    assert round(1 / (1 + math.exp(-25 * (0.688 - 0.660))), 4) == 0.6682
