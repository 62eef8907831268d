from pyspark.sql import Row

from lodestar.plans import web_traffic as wt
from lodestar.sources import weblog as wl
from tests.oracle import assert_matches_sql, duck


def test_parse_handmade_lines(spark):
    # Made-up log lines for the test, including broken ones.
    lines = [
        '1.2.3.4 - bob [10/Oct/2023:13:55:36 -0500] "GET /a.html HTTP/1.1" 200 2326 "-" "ua"',
        'h.example - - [31/Dec/2023:23:30:00 +0100] "POST /ü HTTP/2.0" 304 - "r" "a b"',
        '',
        '\ufeff#Fields: host ident user time request status size referer agent',
        '1.2.3.4 - - [10/Oct/2023:13:55:36 -0500] "GET',
        '1.2.3.4 - - [31/Feb/2023:13:55:36 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua"',
        '1.2.3.4 - - [10/Oct/2023:13:55:36 +0000] GET /a HTTP/1.1 200 1 "-" "ua"',
        '1.2.3.4 - - [10/Oct/2023:13:55:36 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua" extra',
    ]
    df = spark.createDataFrame([Row(line=l, source_file="f", ingest_ts=None) for l in lines],
                               "line string, source_file string, ingest_ts timestamp_ntz")
    out = {r["line"]: r for r in wl.parse_lines(df).collect()}
    good = out[lines[0]]
    assert good["reason"] is None and good["status"] == 200 and good["size"] == 2326
    assert str(good["ts"]) == "2023-10-10 18:55:36" and good["user"] == "bob"
    second = out[lines[1]]
    assert second["size"] is None and str(second["ts"]) == "2023-12-31 22:30:00"
    assert second["agent"] == "a b" and second["path"] == "/ü"
    assert out[""]["reason"] == "empty"
    assert out[lines[3]]["reason"] == "header"
    assert out[lines[4]]["reason"] == "malformed"
    assert out[lines[5]]["reason"] == "bad time"
    assert out[lines[6]]["reason"] == "malformed"
    assert out[lines[7]]["reason"] == "malformed"


def test_reports_match_sql(spark, sf001):
    assert_matches_sql(wt.access_log_status_counts(spark, sf001), wt.STATUS_COUNTS_SQL, sf001)
    assert_matches_sql(wt.access_log_host_report(spark, sf001), wt.HOST_REPORT_SQL, sf001)
    assert_matches_sql(wt.access_log_daily(spark, sf001), wt.DAILY_TRAFFIC_SQL, sf001)


def test_reports_on_odd_rows(spark, odd):
    assert_matches_sql(wt.access_log_daily(spark, odd), wt.DAILY_TRAFFIC_SQL, odd)


def test_approx_hosts_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(wt.EXACT_DISTINCT_HOSTS_SQL).fetchall())
    approx = {r["day"]: r["approx_hosts"] for r in wt.approx_distinct_hosts_daily(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_ingest_writes_and_balances(spark, sf001):
    requests = wt.access_log_ingest(spark, sf001)
    assert requests.columns == wl.REQUEST_COLUMNS
    expected = duck(sf001).execute(wt.PARSED_REQUESTS_SQL + "SELECT count(*) FROM requests WHERE ts IS NOT NULL").fetchall()[0][0]
    assert requests.count() == expected
