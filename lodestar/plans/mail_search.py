"""Full-text search over mail through a stored index.

Building the index reads every message once and writes three tables: postings (which message holds a
word how often), messages (sender, time and length), and totals.  Postings lie in folders by a hash of
the word and are sorted in them, so a search reads little more than the postings of its own words,
and no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.window import place_in_order
from lodestar.session import new_output_dir
from lodestar.sources.mail import parse_headers
from lodestar.sources.tables import read_table

SHELVES = 64
K1, B = 1.2, 0.75


def _shelf(word: Column) -> Column:
    return F.pmod(F.crc32(word), F.lit(SHELVES)).cast("int")


def distinct_mail(mail: DataFrame) -> DataFrame:
    """Mail files with identical content once, under the path that sorts first."""
    firsts = mail.groupBy(F.sha2("content", 256).alias("digest")).agg(F.min("path").alias("path")).select("path")
    return mail.join(firsts, "path", "left_semi")


def build_mail_index(mail: DataFrame, index_dir: str) -> None:
    """Write the index of (path, content) rows under a new folder."""
    messages = distinct_mail(mail)
    body = F.regexp_extract("content", r"(?s)^.*?\r?\n\r?\n(.*)$", 1)
    words = messages.select("path", F.regexp_extract_all(F.lower(body), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)).alias("words"))
    postings = words.select("path", F.explode("words").alias("word")).groupBy("word", "path").agg(F.count(F.lit(1)).alias("times"))
    # A frequent word's postings spread over several files of its shelf.
    (postings.withColumn("shelf", _shelf(F.col("word"))).repartitionByRange("shelf", "word", "path")
     .sortWithinPartitions("shelf", "word").write.partitionBy("shelf").parquet(f"{index_dir}/postings"))
    headers = parse_headers(messages).select("path", "sent_at", "sender")
    headers.join(words.select("path", F.size("words").alias("length")), "path").write.parquet(f"{index_dir}/messages")
    lengths = mail.sparkSession.read.parquet(f"{index_dir}/messages")
    lengths.agg(F.count(F.lit(1)).alias("messages"), F.avg("length").alias("mean_length")).write.parquet(f"{index_dir}/totals")


def word_postings(spark: SparkSession, index_dir: str, words: Sequence[str]) -> DataFrame:
    """Postings (word, path, times) of the given words only."""
    shelves = [row[0] for row in spark.createDataFrame([(w,) for w in words], "word string").select(_shelf(F.col("word"))).collect()]
    return (spark.read.parquet(f"{index_dir}/postings").where(F.col("shelf").isin(shelves) & F.col("word").isin(list(words)))
            .drop("shelf"))


def search_mail_index(spark: SparkSession, index_dir: str, must: Sequence[str], must_not: Sequence[str] = (),
                      should: Sequence[str] = (), since: str | None = None, until: str | None = None) -> DataFrame:
    """Messages that hold every word of ``must`` and none of ``must_not``, best first.

    Rows are (path, sent_at, sender, score, rank).  Words of ``should`` only raise the BM25 score.  With
    ``since`` (inclusive) or ``until`` (exclusive), messages without a readable date don't match.
    """
    scored = [*must, *should]
    held = word_postings(spark, index_dir, [*scored, *must_not])
    frequency = held.where(F.col("word").isin(scored)).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # One row per word of the query, and one row of totals.
    weighted = (held.join(F.broadcast(frequency), "word", "left")
                .crossJoin(F.broadcast(spark.read.parquet(f"{index_dir}/totals"))))
    messages = spark.read.parquet(f"{index_dir}/messages")
    if since is not None:
        messages = messages.where(F.col("sent_at") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        messages = messages.where(F.col("sent_at") < F.lit(until).cast("timestamp_ntz"))
    idf = F.log(1 + (F.col("messages") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damped = F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B + B * F.col("length") / F.col("mean_length")))
    found = (weighted.join(messages, "path").groupBy("path", "sent_at", "sender")
             .agg(F.sum(idf * damped).alias("score"), F.count_if(F.col("word").isin(list(must))).alias("needed"),
                  F.count_if(F.col("word").isin(list(must_not))).alias("banned"))
             .where((F.col("needed") == len(set(must))) & (F.col("banned") == 0)))
    ranked = place_in_order(found, [F.round("score", 9).desc(), F.col("path")], "rank")
    return ranked.select("path", "sent_at", "sender", "score", F.col("rank").cast("int").alias("rank"))


def search_mail(spark: SparkSession, root: str) -> DataFrame:
    """Mail about contracts sent in 2024 that isn't a draft, with prices and risks first."""
    index = new_output_dir(spark, "mail-index")
    build_mail_index(read_table(spark, root, "mail"), index)
    return search_mail_index(spark, index, ["contract"], ["draft"], ["price", "risk"], "2024-01-01", "2025-01-01")


# DuckDB: the same search over all texts.
SEARCH_MAIL_SQL = r"""
WITH m AS (SELECT content, min(path) AS path FROM mail GROUP BY content),
w AS (SELECT path, content, regexp_extract_all(lower(regexp_extract(content, '^.*?\r?\n\r?\n(.*)$', 1, 's')), '[\p{L}\p{Nd}]+') AS words FROM m),
t AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM w),
f AS (SELECT term, count(*) AS df FROM w, (SELECT unnest(['contract', 'price', 'risk']) AS term) WHERE list_contains(words, term) GROUP BY 1),
s AS (
  SELECT path, any_value(content) AS content, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * times * 2.2
         / (times + 1.2 * (0.25 + 0.75 * size / mean))) AS score
  FROM (SELECT path, content, term, len(list_filter(words, lambda x: x = term)) AS times, len(words) AS size
        FROM w, f WHERE list_contains(words, 'contract') AND NOT list_contains(words, 'draft')) JOIN f USING (term), t
  GROUP BY path),
h AS (
  SELECT *, regexp_extract(content, '(?:^|\n)Date: (?:[A-Za-z]{3}, *)?(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})', 1) AS d,
         lower(trim(regexp_extract(content, '(?:^|\n)From:([^\r\n]*)', 1))) AS sender
  FROM s),
z AS (SELECT *, CAST(try_strptime(d, '%d %b %Y %H:%M:%S %z') AS TIMESTAMP) AS sent_at FROM h)
SELECT path, sent_at, sender, score, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, path) AS INTEGER) AS rank
FROM z WHERE sent_at >= '2024-01-01' AND sent_at < '2025-01-01'
"""
