"""Account replay as a stream: events are applied in order although they arrive in any order.

Each account keeps two things in Spark's state store: its settled state (machine state, balance
and counts) and the events that may still be overtaken by earlier ones.  When the watermark
passes an event, a timer settles it and releases its place in the store, so the store holds one
small row per account and the events of the last ``lateness``.

Every batch writes, for each account it touches, the account as it stands with all events seen so
far.  The newest of these rows is the answer that a replay of the whole history would give.  An
event that arrives after the watermark has passed its time is not applied: choose ``lateness`` longer
than the longest delay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lodestar.operators.state_machine import ACCOUNT_MACHINE, Machine, run_events
from lodestar.streaming.jobs import use_rocksdb
from lodestar.streaming.sinks import read_log, update_log

_LONG, _TEXT = T.LongType(), T.StringType()
_REFUSED = T.StructType().add("seq", _LONG).add("event", _TEXT).add("state", _TEXT)
OUTPUT = (T.StructType().add("account", _LONG).add("kind", _TEXT).add("state", _TEXT).add("balance", T.DoubleType())
          .add("events", _LONG).add("invalid", _LONG).add("waiting", _LONG).add("refused", T.ArrayType(_REFUSED)))
_SETTLED = "state string, balance double, events long, invalid long"
_WAITING = "at long, seq long, event string, amount double"


def _in_order(events: list[tuple]) -> list[tuple]:
    """By sequence number, then by event and amount with missing ones first."""
    return sorted(events, key=lambda e: (e[1], e[2] is not None, e[2] or "", e[3] is not None, e[3] or 0.0))


def _rows(*rows: tuple) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=OUTPUT.fieldNames())


class AccountReplay(StatefulProcessor):
    """Holds back events until no earlier one can arrive, then settles them."""

    def __init__(self, machine: Machine):
        self.machine = machine

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.settled = handle.getValueState("settled", _SETTLED)
        self.waiting = handle.getListState("waiting", _WAITING)

    def _advance(self, account: tuple, events: list[tuple]) -> tuple[tuple, list[dict]]:
        state, balance, count, invalid = account
        events = _in_order(events)
        state, change, refused, bad = run_events(self.machine, state, [e[2] for e in events], [e[3] for e in events])
        listed = [{"seq": events[i][1], "event": events[i][2], "state": found} for i, found in bad]
        return (state, balance + change, count + len(events), invalid + refused), listed

    def _load(self) -> tuple[tuple, list[tuple]]:
        # Every call asks the state store once, so whether a value exists is read off the value.
        return tuple(self.settled.get() or (self.machine.start, 0.0, 0, 0)), [tuple(e) for e in self.waiting.get()]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for frame in rows:
            amounts = [None if pd.isna(a) else float(a) for a in frame["amount"]]
            new += zip((frame["time"].astype("datetime64[ms]").astype("int64")).tolist(), frame["seq"].tolist(),
                       [None if pd.isna(e) else e for e in frame["event"]], amounts)
        account, waiting = self._load()
        self.waiting.appendList(new)
        waiting += new
        self.handle.registerTimer(min(e[0] for e in waiting) + 1)
        now, refused = self._advance(account, waiting)
        yield _rows((key[0], "now", *now, len(waiting), refused))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        account, waiting = self._load()
        due, kept = [e for e in waiting if e[0] < passed], [e for e in waiting if e[0] >= passed]
        if not due:
            return
        account, refused = self._advance(account, due)
        self.settled.update(account)
        if kept:
            self.waiting.put(kept)
            self.handle.registerTimer(min(e[0] for e in kept) + 1)
        else:
            self.waiting.clear()
        # The events still waiting go on from the settled state.
        now, open_refusals = self._advance(account, kept)
        yield _rows((key[0], "settled", *account, len(kept), refused), (key[0], "now", *now, len(kept), open_refusals))

    def close(self) -> None:
        pass


def run_replay_stream(spark: SparkSession, events: DataFrame, out_dir: str, lateness: str,
                      machine: Machine = ACCOUNT_MACHINE) -> tuple[DataFrame, DataFrame]:
    """Replay a stream of (account, time, seq, event, amount); return accounts and refused events.

    ``time`` is a timestamp that does not fall as ``seq`` rises.  Started again with the same
    ``out_dir``, the stream goes on where it stopped.
    """
    use_rocksdb(spark)
    keyed = events.where("account is not null and time is not null and seq is not null").withWatermark("time", lateness)
    changes = keyed.groupBy("account").transformWithStateInPandas(
        AccountReplay(machine), outputStructType=OUTPUT, outputMode="Update", timeMode="EventTime")
    query = (changes.writeStream.outputMode("update").foreachBatch(update_log(f"{out_dir}/accounts"))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/accounts").trigger(availableNow=True).start())
    query.awaitTermination()
    return accounts_table(spark, out_dir), refused_events(spark, out_dir)


def accounts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each account after all events seen so far: account, state, balance, events, invalid."""
    return _newest(spark, out_dir).select("account", "state", "balance", "events", "invalid")


def _newest(spark: SparkSession, out_dir: str) -> DataFrame:
    # Of two rows from one batch, the later one was written after events were settled, so fewer wait.
    order = Window.partitionBy("account").orderBy(F.desc("batch_id"), "waiting")
    return (read_log(spark, f"{out_dir}/accounts", OUTPUT).where("kind = 'now'")
            .withColumn("place", F.row_number().over(order)).where("place = 1"))


def refused_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that the machine refused: account, seq, event, and the state that refused them."""
    settled = read_log(spark, f"{out_dir}/accounts", OUTPUT).where("kind = 'settled'").select("account", "refused")
    refused = settled.unionByName(_newest(spark, out_dir).select("account", "refused"))
    return refused.select("account", F.inline("refused"))
