"""Trade reports: signed net positions and trades matched to the prevailing quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.joins import MICROS_PER_DAY, asof_join
from lodestar.sources.tables import read_table

QUOTE_TOLERANCE_US = 5 * 60 * 1_000_000
QUOTE_BUCKET_US = MICROS_PER_DAY // 24

# DuckDB: signed share and dollar volume per normalized firm and symbol.
NET_POSITIONS_SQL = """
WITH t AS (
  SELECT trim(regexp_replace(upper(replace(firm, ',', '')), '\\s+', ' ', 'g')) AS firm, symbol, quantity, price,
         CASE WHEN upper(trim(side)) = 'B' THEN 1 ELSE -1 END AS sgn
  FROM trades)
SELECT firm, symbol, count(*) AS trades, CAST(sum(sgn * quantity) AS BIGINT) AS net_shares,
       coalesce(sum(sgn * quantity * price), 0.0) AS net_dollars
FROM t GROUP BY firm, symbol
"""

# DuckDB: each trade with the latest quote of its symbol within five minutes before it.
TRADES_ASOF_QUOTES_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM trades),
m AS (
  SELECT t.*, q.ts AS quote_ts, q.bid, q.ask,
         row_number() OVER (PARTITION BY t.rid ORDER BY q.ts DESC, q.ask DESC NULLS LAST, q.bid DESC NULLS LAST,
                            q.bid_size DESC, q.ask_size DESC) AS rn
  FROM t LEFT JOIN quotes q ON q.symbol = t.symbol AND q.ts <= t.exec_ts
                            AND t.exec_ts - q.ts <= INTERVAL 5 MINUTE)
SELECT trade_date, firm, symbol, side, quantity, price, exec_ts, quote_ts, bid, ask, (bid + ask) / 2 AS mid
FROM m WHERE rn = 1
"""

# DuckDB: each trade with the latest trade of the same amount by another firm one to three days before.
COPIED_TRADES_SQL = """
WITH t AS (
  SELECT DISTINCT trim(regexp_replace(upper(replace(firm, ',', '')), '\\s+', ' ', 'g')) AS firm, symbol,
         coalesce(upper(trim(side)) = 'B', false) AS is_buy, quantity, trade_date
  FROM trades WHERE quantity > 0),
led AS (
  SELECT t.firm, t.symbol, t.is_buy, t.quantity, t.trade_date, o.firm AS leader, o.trade_date AS leader_date,
         row_number() OVER (PARTITION BY t.firm, t.symbol, t.is_buy, t.quantity, t.trade_date
                            ORDER BY o.trade_date DESC NULLS LAST, o.firm) AS place
  FROM t LEFT JOIN t o ON o.symbol = t.symbol AND o.is_buy = t.is_buy AND o.quantity = t.quantity AND o.firm <> t.firm
                       AND t.trade_date - o.trade_date BETWEEN 1 AND 3)
SELECT firm, symbol, is_buy, quantity, trade_date, leader, leader_date FROM led WHERE place = 1
"""


def normalized_firm(col: str = "firm") -> Column:
    """Commas removed, upper-cased, white-space runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.upper(F.regexp_replace(F.col(col), ",", "")), r"\s+", " "))


def side_sign(col: str = "side") -> Column:
    """+1 for a buy (``B`` after trim and upper-case), -1 for every other side, null included."""
    return F.when(F.upper(F.trim(F.col(col))) == "B", F.lit(1)).otherwise(F.lit(-1))


def net_positions(trades: DataFrame) -> DataFrame:
    sgn = side_sign()
    return trades.groupBy(normalized_firm().alias("firm"), "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(sgn * F.col("quantity")).cast("bigint").alias("net_shares"),
        F.coalesce(F.sum(sgn * F.col("quantity") * F.col("price")), F.lit(0.0)).alias("net_dollars"))


def trades_with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every trade with the latest quote at or before it, at most five minutes old.

    Among quotes at the same time the larger ask, then the larger bid wins.
    Buckets of one hour per symbol spread a hot symbol over many tasks.
    """
    q = quotes.select("symbol", F.col("ts").alias("quote_ts"), "bid", "ask", "bid_size", "ask_size")
    matched = asof_join(trades, q, by=["symbol"], left_time="exec_ts", right_time="quote_ts",
                        direction="backward", tolerance=QUOTE_TOLERANCE_US, prefer=["ask", "bid"],
                        right_cols=["quote_ts", "bid", "ask", "bid_size", "ask_size"],
                        bucket_width=QUOTE_BUCKET_US)
    return matched.select(*trades.columns, "quote_ts", "bid", "ask",
                          ((F.col("bid") + F.col("ask")) / 2).alias("mid"))


def net_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return net_positions(read_table(spark, root, "trades"))


def trades_asof_quotes(spark: SparkSession, root: str) -> DataFrame:
    return trades_with_quotes(read_table(spark, root, "trades"), read_table(spark, root, "quotes"))


def firm_name_variants(trades: DataFrame) -> DataFrame:
    """Every raw firm spelling with its canonical (normalized) firm and the similarity of the two.

    The canonical list is the set of normalized names; each raw spelling is
    matched to its closest canonical name by edit distance, so a
    spelling whose normalization went wrong still finds its firm.
    """
    from lodestar.operators.joins import join_fuzzy

    raw = trades.select(F.col("firm").alias("spelling")).where(F.col("spelling").isNotNull()).distinct()
    canonical = trades.select(normalized_firm().alias("firm")).where(F.col("firm") != "").distinct()
    best = join_fuzzy(raw, canonical, "spelling", "firm", k=1)
    return best.select("spelling", F.col("match_firm").alias("firm"), "score")


def firm_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return firm_name_variants(read_table(spark, root, "trades"))


def copied_trades(trades: DataFrame, days: int = 3) -> DataFrame:
    """Every trade with the other firm that traded the same amount latest, one to ``days`` days before.

    Rows that agree in firm, symbol, direction, quantity and day are one trade.  For each amount and day only
    the first two firms can lead anybody, so a follower is compared with at most two firms a day, however
    many trade that amount.
    """
    amount = ["symbol", "is_buy", "quantity"]
    unique = trades.where("quantity > 0").select(
        normalized_firm().alias("firm"), "symbol", (side_sign() == 1).alias("is_buy"), "quantity", "trade_date").distinct()
    first_two = (unique.where("firm IS NOT NULL")
                 .selectExpr("*", "row_number() OVER (PARTITION BY symbol, is_buy, quantity, trade_date ORDER BY firm) AS place")
                 .where("place <= 2"))
    leaders = first_two.groupBy(*amount, F.col("trade_date").alias("leader_date")).agg(
        F.min("firm").alias("first"), F.max("firm").alias("second"))
    seen = leaders.select(*amount, F.explode(F.sequence(F.lit(1), F.lit(days))).alias("lag"), "leader_date", "first", "second")
    seen = seen.groupBy(*amount, F.date_add("leader_date", F.col("lag")).alias("trade_date")).agg(
        F.sort_array(F.collect_list(F.struct("leader_date", "first", "second")), asc=False).alias("days"))
    led = F.filter("days", lambda day: (day["first"] != F.col("firm")) | (day["second"] != F.col("firm")))
    return (unique.join(seen, [*amount, "trade_date"], "left").withColumn("led", F.get(led, F.lit(0)))
            .select("firm", *amount, "trade_date",
                    F.when(F.col("led.first") != F.col("firm"), F.col("led.first")).otherwise(F.col("led.second")).alias("leader"),
                    F.col("led.leader_date").alias("leader_date")))


def find_copied_trades(spark: SparkSession, root: str) -> DataFrame:
    return copied_trades(read_table(spark, root, "trades"))
