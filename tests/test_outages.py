"""Silent stretches of doors against trying every stretch, and the service queue against a replay."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from turnstile.functions.time import instant_micros, micros
from turnstile.operators.outages import silent_doors
from turnstile.operators.queueing import queue_waits
from turnstile.plans import traffic as T

WINDOW = 900_000_000


def longest_silence(counts):
    """Best stretch of windows, by trying all: first window, one after the last, received and usual."""
    usual = np.tile(np.median(counts.reshape(5, -1), axis=0), 5)
    total = np.concatenate([[0], np.cumsum(usual - 2 * counts)])
    score = np.triu(total[None, :] - total[:, None], 1)
    if score.max() <= 0:
        return None
    starts, ends = np.nonzero(score == score.max())
    _, a, b = min(zip(ends - starts, starts, ends))
    return int(a), int(b), int(counts[a:b].sum()), int(usual[a:b].sum())


def found(df, start):
    return {r[0]: ((r[1] - start) // WINDOW, (r[2] - start) // WINDOW, r[3], r[4]) for r in
            df.select("door_id", micros("silent_from"), micros("silent_to"), "received", "usual").collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_silence_equals_trying_all_stretches(spark, name):
    start = instant_micros("2026-03-01 16:00")
    counts = {}
    for door, us in duck(data_dir(name)).execute(T.stages_sql(
            "SELECT door_id, epoch_us(received_at) FROM valid WHERE door_id IS NOT NULL")).fetchall():
        at = (us - start) // WINDOW
        if 0 <= at < 5 * 672:
            counts.setdefault(door, np.zeros(5 * 672, int))[at] += 1
    want = {door: longest_silence(n) for door, n in counts.items()}
    got = found(T.silent_doors(spark, data_dir(name)), start)
    assert got and got == {door: best for door, best in want.items() if best}


def test_planted_outage_is_found(spark):
    """A made-up door gets four swipes a window, but none for three hours across midnight; another has no outage."""
    missing = range(672 + 90, 672 + 102)
    rows = [(door, at * WINDOW + k) for door in (1, 2) for at in range(5 * 672) for k in range(4) if door == 2 or at not in missing]
    df = spark.createDataFrame(rows, "door_id int, us long").select("door_id", F.timestamp_micros("us").alias("received_at"))
    assert found(silent_doors(df, 0), 0) == {1: (672 + 90, 672 + 102, 0, 48)}
    assert silent_doors(df.limit(0), 0).isEmpty()


def test_queue_equals_a_replay(spark):
    """Crowds of made-up requests, some at the same instant, and a third of all at one."""
    draw = random.Random(2)
    times = sorted([draw.randrange(60_000_000) for _ in range(900)] + [30_000_000] * 450)
    free, want = 0, []
    for at in times:
        start = max(at, free)
        free = start + 50_000
        want.append((at, start - at))
    rows = [(i, at) for i, at in enumerate(times)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "event_id long, us long").select("event_id", F.timestamp_micros("us").alias("ts"))
    got = sorted(map(tuple, queue_waits(df).select(micros("ts"), "wait_us").collect()))
    assert got == sorted(want) and max(want, key=lambda w: w[1])[1] > 0
    assert queue_waits(df.limit(0)).isEmpty()


def test_slow_service(spark):
    """Ten made-up requests at one instant, each of which takes over half an hour."""
    df = spark.range(10).select(F.col("id").alias("event_id"), F.timestamp_micros(F.lit(0)).alias("ts"))
    assert sorted(r.wait_us for r in queue_waits(df, 2_000_000_000).collect()) == [k * 2_000_000_000 for k in range(10)]


def test_long_queue(spark):
    """50,000 made-up requests at one instant, each answered 50 ms after the one before."""
    df = spark.range(50_000).select(F.col("id").alias("event_id"), F.timestamp_micros(F.lit(0)).alias("ts"))
    total, longest = queue_waits(df).agg(F.sum("wait_us"), F.max("wait_us")).first()
    assert (total, longest) == (50_000 * 50_000 * 49_999 // 2, 49_999 * 50_000)
