"""Account event replay, training summaries and name-initial rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.change_log import apply_change_log
from lodestar.operators.state_machine import ACCOUNT_MACHINE, Machine, replay
from lodestar.operators.window import rank_ties_max


def replay_accounts(events: DataFrame, machine: Machine = ACCOUNT_MACHINE,
                    reject_path: str | None = None) -> DataFrame:
    """Final state, balance, event and invalid counts per account.

    ``events`` has ``account, seq, event, amount``.  When ``reject_path`` is
    given, the invalid events (account, seq, event, state) are written there.
    """
    final, rejected = replay(events, machine, key="account", seq="seq", event="event", amount="amount")
    if reject_path is not None:
        rejected.withColumnRenamed("key", "account").write.mode("errorifexists").parquet(reject_path)
    return final.select(F.col("key").alias("account"), "state", "balance", "events", "invalid")


def changed_accounts(records: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply a change log to account records; write a new snapshot, and the failed changes with their reasons."""
    left, failed = apply_change_log(records, changes)
    left.write.parquet(f"{out_dir}/snapshot")
    failed.write.parquet(f"{out_dir}/failed")
    return records.sparkSession.read.parquet(f"{out_dir}/snapshot")


def training_log(sets: DataFrame) -> DataFrame:
    """Per day and exercise: best single-rep weight and mean weight of multi-rep sets.

    ``sets`` has ``day, exercise, reps, weight``.  A day and exercise whose only
    set is a single one-rep set is dropped.
    """
    single = F.col("reps") == 1
    multi = F.col("reps") > 1
    per = sets.groupBy("day", "exercise").agg(
        F.max(F.when(single, F.col("weight"))).alias("single_max"),
        F.avg(F.when(multi, F.col("weight"))).alias("multi_mean"),
        F.count_if(single).alias("__ns"), F.count_if(multi).alias("__nm"))
    keep = ~((F.col("__nm") == 0) & (F.col("__ns") == 1))
    return per.where(keep).select("day", "exercise", "single_max", "multi_mean")


def top_initials(named: DataFrame, n: int = 3) -> DataFrame:
    """Most common upper-cased first letters per year; ties share the worst rank.

    ``named`` has ``year, name``, one row per weighted occurrence.  A tie across
    the cut-off drops all tied letters.
    """
    counts = (named.where(F.col("name").isNotNull() & (F.length("name") > 0))
              .groupBy("year", F.upper(F.substring("name", 1, 1)).alias("initial"))
              .agg(F.count(F.lit(1)).alias("orders")))
    ranked = counts.withColumn("rank", rank_ties_max(["year"], F.col("orders").desc()))
    return ranked.where(F.col("rank") <= n).select(F.col("year").cast("int"), "initial", "orders",
                                                   F.col("rank").cast("bigint"))
