"""The streamed account replay against the batch replay, over restarts and events out of order."""

import random

import pytest

from lodestar.plans.accounts import replay_accounts
from lodestar.session import new_output_dir
from lodestar.streaming.replay import run_replay_stream
from lodestar.streaming.sinks import read_log
from lodestar.streaming import replay
from tests.oracle import assert_same_rows

SCHEMA = "account long, time timestamp, seq long, event string, amount double"


@pytest.fixture(scope="module")
def histories(spark):
    """Made-up events of four accounts, a minute apart, arriving in six files up to 40 minutes late."""
    rng = random.Random(3)
    kinds = ["open", "deposit", "deposit", "withdraw", "hold", "release", "close", "reopen", None]
    events = [(rng.choice([1, 1, 1, 2, 3]), i * 60.0, i, rng.choice(kinds), rng.choice([1.5, 2.0, None])) for i in range(600)]
    events += [(4, 36_000.0, 600, "open", None)]
    arrived = sorted(events, key=lambda e: e[1] + rng.uniform(0, 2_400))
    folder = new_output_dir(spark, "late-events")
    return events, [arrived[i:i + 101] for i in range(0, 601, 101)], folder


def test_stream_in_any_order_equals_batch_and_frees_its_state(spark, histories):
    events, files, folder = histories
    out = new_output_dir(spark, "replay-test")
    for part, rows in enumerate(files):
        frame = spark.createDataFrame(rows, "account long, at double, seq long, event string, amount double")
        frame = frame.selectExpr("account", "timestamp_seconds(1.7e9 + at) AS time", "seq", "event", "amount")
        frame.coalesce(1).write.mode("append").parquet(folder)
        if part % 2 or part == len(files) - 1:  # every run starts the stream again
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
            accounts, refused = run_replay_stream(spark, stream, out, "1 hour")
    whole = spark.read.parquet(folder)
    rejects = new_output_dir(spark, "replay-rejects")
    expected = replay_accounts(whole, reject_path=rejects)
    assert_same_rows([tuple(r) for r in accounts.collect()], [tuple(r) for r in expected.collect()])
    assert_same_rows([tuple(r) for r in refused.collect()],
                     [tuple(r) for r in spark.read.parquet(rejects).select(*refused.columns).collect()])
    # An hour of one event a minute, and what one file adds, may wait; 600 events went through.
    log = read_log(spark, f"{out}/accounts", replay.OUTPUT)
    assert log.agg({"waiting": "max"}).first()[0] <= 60 + 101 + 40
    assert log.where("kind = 'settled'").count() > 0
