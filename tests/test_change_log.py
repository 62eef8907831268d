"""The change log against a plain loop over all changes."""

import random

from lodestar.operators.change_log import apply_change_log
from tests.oracle import assert_same_rows

CHANGES = "id long, time int, seq long, kind string, balance double, segment string"


def plain_loop(records, changes):
    state, applied, failed = {i: (b, s) for i, b, s in records}, {}, []
    for i, time, seq, kind, balance, segment in sorted(changes, key=lambda c: (c[1] or 0, c[2])):
        found, reason = state.get(i), None
        if i is None or time is None or balance is None or kind not in ("put", "set", "add", "delete"):
            reason = "no id" if i is None else "no time" if time is None else "no amount" if balance is None else "unknown kind"
        elif kind != "put" and found is None:
            reason = "no record"
        elif kind == "add" and found[0] is None:
            reason = "no balance"
        if reason:
            failed.append((i, seq, kind, reason))
            continue
        applied[i] = applied.get(i, 0) + 1
        if kind == "delete":
            del state[i]
        else:
            state[i] = (balance, segment) if kind == "put" else (balance if kind == "set" else found[0] + balance, found[1])
    return [(i, b, s, applied.get(i, 0)) for i, (b, s) in state.items()], failed


def test_equals_a_plain_loop_with_a_busy_account(spark):
    rng = random.Random(6)
    records = [(i, rng.choice([None, 1.5, 10.0]), rng.choice(["a", None])) for i in range(40)]
    kinds = ["add"] * 6 + ["put", "set", "delete", "delete", "merge", None]
    changes = [(rng.choice([7] * 20 + list(range(60)) + [None]), rng.choice([None] + list(range(1, 30))), seq, rng.choice(kinds),
                rng.choice([0.5, 2.0, -1.0, 3.0, None]), rng.choice(["b", "c", None])) for seq in range(3_000)]
    rng.shuffle(changes)
    left, failed = apply_change_log(spark.createDataFrame(records, "id long, balance double, segment string"),
                                    spark.createDataFrame(changes, CHANGES))
    expected, refused = plain_loop(records, changes)
    assert_same_rows([tuple(r) for r in left.collect()], expected)
    assert_same_rows([tuple(r) for r in failed.collect()], refused)


def test_without_changes_or_records(spark):
    records = spark.createDataFrame([(1, None, "a")], "id long, balance double, segment string")
    changes = spark.createDataFrame([(2, 1, 1, "put", 5.0, None)], CHANGES)
    assert [tuple(r) for r in apply_change_log(records, changes.limit(0))[0].collect()] == [(1, None, "a", 0)]
    assert [tuple(r) for r in apply_change_log(records.limit(0), changes)[0].collect()] == [(2, 5.0, None, 1)]
