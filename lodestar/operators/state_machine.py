"""Replay keyed event sequences through a finite state machine, at any key size.

A machine has few states, so the effect of a run of events is a small table:
for every state the run could start in, the state it ends in, the balance
change, and how many events were invalid.  Those tables compose, which turns
the sequential replay into a two-level scan:

1. events of one key are cut into blocks of consecutive ``seq`` ranges and
   each block is summarized for every possible start state (one pandas task
   per block, bounded by the block width);
2. per key, the block summaries are chained in order, giving each block's
   actual start state and the final state (one task per key over one row per
   block and state);
3. for the reject table, each block is replayed once more from its known
   start state.

A key holding a third of all events is therefore spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Machine:
    """States, the start state, allowed transitions and balance effects."""

    start: str
    transitions: dict[str, dict[str, str]]
    effects: dict[str, float] = field(default_factory=dict)

    @property
    def states(self) -> list[str]:
        names = {self.start, *self.transitions}
        for moves in self.transitions.values():
            names.update(moves.values())
        return sorted(names)


# Accounts: only ``open`` is valid before the first event; deposits add and
# withdrawals subtract; holds, releases, closes and reopens move between states.
ACCOUNT_MACHINE = Machine(
    start="none",
    transitions={
        "none": {"open": "open"},
        "open": {"deposit": "open", "withdraw": "open", "hold": "held", "close": "closed"},
        "held": {"deposit": "held", "release": "open", "close": "closed"},
        "closed": {"reopen": "open"},
    },
    effects={"deposit": 1.0, "withdraw": -1.0},
)

_SUMMARY = "key long, block long, start string, end string, delta double, invalid long, n long"


def run_events(machine: Machine, state: str, events: list[str], amounts: list[float]):
    """End state, balance change, refused count, and (place, state) of each refused event."""
    delta, invalid, bad = 0.0, 0, []
    for i, (ev, amt) in enumerate(zip(events, amounts)):
        nxt = machine.transitions.get(state, {}).get(ev)
        if nxt is None:
            invalid += 1
            bad.append((i, state))
            continue
        sign = machine.effects.get(ev)
        if sign is not None and amt is not None and not pd.isna(amt):
            delta += sign * float(amt)
        state = nxt
    return state, delta, invalid, bad


def _grouped_scan(df: DataFrame, keys: list[str], order: list[str], fn, schema: str) -> DataFrame:
    """Call ``fn(key_values, rows)`` once per group, groups taken from a sorted partition scan.

    Rows are hash-partitioned by ``keys`` and sorted within each partition, so
    a group is contiguous; the scan keeps only the current group in memory
    and has no per-group setup cost.
    """
    cols = df.columns
    key_idx = [cols.index(k) for k in keys]
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches):
        current, rows, out = None, [], []
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                k = tuple(row[i] for i in key_idx)
                if k != current:
                    if rows:
                        out.extend(fn(current, rows))
                    current, rows = k, []
                rows.append(row)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if rows:
            out.extend(fn(current, rows))
        if out:
            yield pd.DataFrame(out, columns=names)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(run, schema)


def replay(events: DataFrame, machine: Machine, *, key: str, seq: str, event: str, amount: str,
           block_width: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """Final ``(key, state, balance, events, invalid)`` per key and the invalid events.

    Events are ordered by ``seq`` then by event and amount.  The reject table
    holds ``key, seq, event, state`` (the state the event was refused in).
    """
    ev = events.select(F.col(key).alias("key"), F.col(seq).alias("seq"), F.col(event).alias("event"),
                       F.col(amount).cast("double").alias("amount")).where(F.col("key").isNotNull())
    ev = ev.withColumn("block", F.floor(F.col("seq") / block_width).cast("long"))
    ev = ev.select("key", "block", "seq", "event", "amount")
    order = ["seq", F.col("event").asc_nulls_first(), F.col("amount").asc_nulls_first()]
    states = machine.states

    def summarize(k, rows):
        evs, amts = [r[3] for r in rows], [r[4] for r in rows]
        out = []
        for st in states:
            end, delta, invalid, _ = run_events(machine, st, evs, amts)
            out.append((k[0], k[1], st, end, delta, invalid, len(evs)))
        return out

    summaries = _grouped_scan(ev, ["key", "block"], order, summarize, _SUMMARY)

    def chain(k, rows):
        table = {(r[1], r[2]): (r[3], r[4], r[5], r[6]) for r in rows}
        state, balance, invalid, n = machine.start, 0.0, 0, 0
        starts = []
        for b in sorted({r[1] for r in rows}):
            starts.append((k[0], b, state))
            e, d, i, c = table[(b, state)]
            state, balance, invalid, n = e, balance + d, invalid + i, n + c
        return [(key_, b, st, state, balance, n, invalid) for key_, b, st in starts]

    chained = _grouped_scan(summaries, ["key"], ["block", "start"], chain,
                            "key long, block long, start string, final_state string, balance double, "
                            "events long, invalid long")
    final = (chained.groupBy("key").agg(F.first("final_state").alias("state"), F.first("balance").alias("balance"),
                                        F.first("events").alias("events"), F.first("invalid").alias("invalid")))

    def rejects(k, rows):
        start = rows[0][5]
        _, _, _, bad = run_events(machine, start, [r[3] for r in rows], [r[4] for r in rows])
        return [(rows[i][0], rows[i][2], rows[i][3], st) for i, st in bad]

    starts = chained.select("key", "block", "start")
    rejected = _grouped_scan(ev.join(starts, ["key", "block"]).select("key", "block", "seq", "event", "amount", "start"),
                             ["key", "block"], order, rejects, "key long, seq long, event string, state string")
    return final, rejected
