"""Odd fares and copied trades against SQL."""

from lodestar.plans import fares, trades
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table
from tests.oracle import assert_matches_sql, assert_same_rows, duck, rows_of


def test_odd_fares_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(fares.flag_odd_fares(spark, root), fares.ODD_FARES_SQL, root)


def test_few_fares(spark, sf0001):
    trips = read_table(spark, sf0001, "trips").where("lpep_dropoff_datetime > lpep_pickup_datetime")
    for n in (0, 1, 3):
        found = fares.odd_fares(trips.limit(n), new_output_dir(spark, "fares-test")).collect()
        assert len(found) == n and not any(row["odd"] for row in found)


def test_copied_trades_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        found = trades.find_copied_trades(spark, root)
        assert_matches_sql(found, trades.COPIED_TRADES_SQL, root)


def test_copied_trades_match_sql_where_many_copy(spark, sf001):
    busy = read_table(spark, sf001, "trades").selectExpr(
        "* EXCEPT (quantity, symbol)", "quantity % 3 AS quantity", "left(symbol, 1) AS symbol")
    found = trades.copied_trades(busy)
    assert found.where("leader IS NOT NULL").count() > 100
    con = duck(sf001)
    con.execute("CREATE TABLE busy AS SELECT * REPLACE (quantity % 3 AS quantity, left(symbol, 1) AS symbol) FROM trades")
    con.execute("CREATE OR REPLACE VIEW trades AS SELECT * FROM busy")
    assert_same_rows(rows_of(found), con.execute(trades.COPIED_TRADES_SQL).fetchall())


def test_leader_is_another_firm_of_the_latest_day(spark):
    # Made-up trades: firm A trades daily, B and C on some days, in other spellings too.
    rows = [("A", 1), ("a,", 1), ("C", 1), ("B", 2), ("A", 2), ("A", 3), ("B", 6), ("A", 6)]
    table = spark.createDataFrame([(f"2024-03-0{day}", firm, "X", "b ", 5) for firm, day in rows],
                                  "trade_date string, firm string, symbol string, side string, quantity long")
    found = trades.copied_trades(table.withColumn("trade_date", table["trade_date"].cast("date"))).collect()
    leaders = {(r["firm"], r["trade_date"].day): (r["leader"], r["leader_date"] and r["leader_date"].day) for r in found}
    assert leaders == {("A", 1): (None, None), ("C", 1): (None, None), ("B", 2): ("A", 1), ("A", 2): ("C", 1),
                       ("A", 3): ("B", 2), ("B", 6): ("A", 3), ("A", 6): (None, None)}
