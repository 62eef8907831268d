"""Apply a bulk change log to account records, where a failed change doesn't stop the others.

A run of consecutive changes to one account acts on the record it finds, which may be missing, lack
a balance or have one.  The effect of a run is therefore three outcomes, one for each case, and the
outcomes of neighbouring runs combine.  Changes are dealt out in ranges of account and order, so the
changes of a busy account lie in many tasks; each task sums up its runs row by row, and what is
joined per account afterwards is one small row for each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

PUT, SET_BALANCE, ADD, DELETE = "put", "set", "add", "delete"
KINDS = (PUT, SET_BALANCE, ADD, DELETE)
_OUTCOME = ("id long, run int, found string, present boolean, from_found boolean, balance double, "
            "keeps_segment boolean, segment string, applied long, seq long, reason string")


@dataclass(frozen=True)
class Outcome:
    """A record as a run leaves it.

    With ``from_found`` the balance is to be added to the one found, and with ``keeps_segment`` the
    segment is the one found.
    """
    present: bool
    from_found: bool = False
    balance: float | None = None
    keeps_segment: bool = False
    segment: str | None = None
    applied: int = 0

    def after(self, kind: str, balance: float, segment: str | None) -> Outcome | str:
        """The record after one more change, or why the change fails."""
        if kind == PUT:
            return Outcome(True, False, balance, False, segment, self.applied + 1)
        if not self.present:
            return "no record"
        if kind == DELETE:
            return Outcome(False, applied=self.applied + 1)
        if kind == SET_BALANCE:
            return replace(self, from_found=False, balance=balance, applied=self.applied + 1)
        if self.balance is None:
            return "no balance"
        return replace(self, balance=self.balance + balance, applied=self.applied + 1)

    def then(self, later: Outcome) -> Outcome:
        """This record after a later run, whose outcome is the one for a record like this."""
        return Outcome(later.present, self.from_found and later.from_found,
                       self.balance + later.balance if later.from_found else later.balance,
                       self.keeps_segment and later.keeps_segment,
                       self.segment if later.keeps_segment else later.segment, self.applied + later.applied)

    @property
    def case(self) -> str:
        return "missing" if not self.present else "empty" if self.balance is None else "filled"


#: What a run may find.
FOUND = {"missing": Outcome(False), "empty": Outcome(True, False, None, True), "filled": Outcome(True, True, 0.0, True)}


def _optional(value):
    return None if pd.isna(value) else value


def _sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Outcomes of every account's run in a sorted partition, and the changes that fail in each case."""
    names = [field.split()[0] for field in _OUTCOME.split(", ")]
    account, run, outcomes, rows = None, None, {}, []

    def close():
        return [(account, run, case, o.present, o.from_found, o.balance, o.keeps_segment, o.segment, o.applied, None, None)
                for case, o in outcomes.items()]

    for frame in frames:
        for row in frame.itertuples(index=False):
            if row.id != account:
                rows += close()
                account, run, outcomes = row.id, row.run, dict(FOUND)
            for case, outcome in outcomes.items():
                after = outcome.after(row.kind, row.balance, _optional(row.segment))
                if isinstance(after, str):
                    rows.append((account, run, case, None, None, None, None, None, None, row.seq, after))
                else:
                    outcomes[case] = after
        yield pd.DataFrame(rows, columns=names)
        rows = []
    yield pd.DataFrame(close(), columns=names)


def _join_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records after all runs, and which case each run found; rows come sorted by account and run."""
    account, record, last, rows = None, FOUND["missing"], None, []
    case = None

    def close():
        return [(account, None, None, record.present, record.balance, record.segment, record.applied)] if account is not None else []

    for frame in frames:
        for row in frame.itertuples(index=False):
            if row.id != account:
                rows += close()
                account, record, last = row.id, FOUND["missing"], None
            if row.run != last:
                last, case = row.run, record.case
                rows.append((account, row.run, case, None, None, None, None))
            if row.found == case:
                record = record.then(Outcome(row.present, row.from_found, _optional(row.balance), row.keeps_segment,
                                             _optional(row.segment), row.applied))
        yield pd.DataFrame(rows, columns=["id", "run", "found", "present", "balance", "segment", "applied"])
        rows = []
    yield pd.DataFrame(close(), columns=["id", "run", "found", "present", "balance", "segment", "applied"])


def apply_change_log(records: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records after all changes, and the changes that failed.

    ``records`` has id (unique), balance and segment.  ``changes`` has id, time, seq (unique), kind, balance
    and segment, and applies in order of time, then seq.  ``put`` writes a whole record, ``set`` its balance,
    ``add`` adds to the balance and ``delete`` removes the record.  A change fails if its id, time or balance
    is null or its kind is none of these, if a kind other than ``put`` finds no record, or if ``add`` finds no
    balance.  Returns (id, balance, segment, applied), where ``applied`` counts an account's successful
    changes, and (id, seq, kind, reason).
    """
    checkpoint_root(records.sparkSession)
    reason = (F.when(F.col("id").isNull(), "no id").when(F.col("time").isNull(), "no time")
              .when(F.col("balance").isNull(), "no amount")
              .when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), "unknown kind"))
    ordered = (changes.where(reason.isNull()).select("id", "time", "seq", "kind", "balance", "segment")
               .repartitionByRange("id", "time", "seq").withColumn("run", F.spark_partition_id())
               .sortWithinPartitions("id", "time", "seq"))
    # Written once: the records and the failed changes must agree on the runs.
    outcomes = ordered.mapInPandas(_sum_up, _OUTCOME).checkpoint()
    start = records.select(
        "id", F.lit(-1).alias("run"), F.lit("missing").alias("found"), F.lit(True).alias("present"),
        F.lit(False).alias("from_found"), "balance", F.lit(False).alias("keeps_segment"), "segment", F.lit(0).cast("long").alias("applied"))
    runs = start.unionByName(outcomes.where("reason is null").select(*start.columns))
    joined = (runs.repartition("id").sortWithinPartitions("id", "run")
              .mapInPandas(_join_runs, "id long, run int, found string, present boolean, balance double, segment string, applied long"))
    joined = joined.checkpoint()
    left = joined.where("present").select("id", "balance", "segment", "applied")
    failed = (outcomes.where("reason is not null").select("id", "run", "found", "seq", "reason")
              .join(joined.where("run >= 0").select("id", "run", "found"), ["id", "run", "found"]).select("id", "seq", "reason"))
    kinds = changes.select("seq", "kind")
    rejected = failed.join(kinds, "seq").select("id", "seq", "kind", "reason").unionByName(
        changes.where(reason.isNotNull()).select("id", "seq", "kind", reason.alias("reason")))
    return left, rejected
