"""Properties of the sequence operators on generated swipe histories.

Histories are made up for the test: a few badges, one of them hot (many
swipes over many days), with repeated timestamps. Results are compared with a
plain sequential state machine, and must not depend on partitioning.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turnstile.operators.sequence import busy_keys
from turnstile.operators import attendance, passback
from turnstile.session import prepare

BASE = dt.datetime(2026, 3, 2)
SCHEMA = "event_id long, employee_id long, ts timestamp, direction string, door_id int"

swipe = st.tuples(st.integers(1, 3), st.integers(0, 6 * 24 * 60), st.sampled_from(["IN", "OUT"]))
history = st.lists(swipe, min_size=1, max_size=60)


def _rows(items):
    rows = []
    for i, (emp, minute, d) in enumerate(items, 1):
        # Employee 1 is hot: its swipes are spread over many days at a finer grain.
        ts = BASE + dt.timedelta(minutes=minute if emp != 1 else minute * 3 % (9 * 24 * 60))
        rows.append((i, emp, ts, d, i % 5))
    return rows


def machine(rows):
    """The sequential in/out state machine, per person in (ts, event_id) order."""
    out, stays = {}, []
    by_emp = {}
    for r in rows:
        by_emp.setdefault(r[1], []).append(r)
    for emp, rs in by_emp.items():
        inside, open_stay = False, None
        for eid, _, ts, d, _ in sorted(rs, key=lambda r: (r[2], r[0])):
            if d == "IN":
                out[eid] = "passback" if inside else "ok"
                if not inside:
                    open_stay = (eid, ts)
                inside = True
            else:
                out[eid] = "ok" if inside else "orphan_exit"
                if inside:
                    stays.append((emp, open_stay[0], open_stay[1], eid, ts))
                    open_stay = None
                inside = False
        if open_stay:
            stays.append((emp, open_stay[0], open_stay[1], None, None))
    return out, sorted(stays, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history)
def test_decisions_and_stays_equal_state_machine(spark, items):
    rows = _rows(items)
    df = spark.createDataFrame(rows, SCHEMA)
    want_reasons, want_stays = machine(rows)
    decided = passback.passback_decide(df)
    assert {r.event_id: r.reason for r in decided.collect()} == want_reasons
    got_stays = sorted(((r.employee_id, r.entry_event_id, r.entry_ts, r.exit_event_id, r.exit_ts)
                        for r in passback.stay_pairing(decided).collect()), key=repr)
    assert got_stays == want_stays
    _, one_pass = passback.decide_and_pair(df)
    assert sorted((tuple(r) for r in one_pass.collect()), key=repr) == \
        sorted((tuple(r) for r in passback.stay_pairing(decided).collect()), key=repr)
    total = sum(int((x - e).total_seconds() * 1e6) for _, _, e, _, x in want_stays if x is not None)
    daily = attendance.daily_attendance(passback.stay_pairing(decided)).collect()
    assert sum(r.onsite_us for r in daily) == total


def test_results_do_not_depend_on_partitioning(spark):
    rows = _rows([(1 + i % 3, (i * 37) % (6 * 24 * 60), "IN" if i % 3 else "OUT") for i in range(300)])
    df = spark.createDataFrame(rows, SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        d = passback.passback_decide(df.repartition(int(n)))
        results.append(sorted(tuple(r) for r in d.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history)
def test_hot_badges_split_into_minute_buckets_give_same_result(spark, items):
    """With a tiny hot threshold every busy badge is cut into minute buckets; nothing changes."""
    rows = _rows(items)
    df = spark.createDataFrame(rows, SCHEMA)
    want_reasons, want_stays = machine(rows)
    busy = busy_keys(df, more_than=2)
    decided = passback.passback_decide(df, busy)
    assert {r.event_id: r.reason for r in decided.collect()} == want_reasons
    _, stays = passback.decide_and_pair(df, busy)
    got = sorted(((r.employee_id, r.entry_event_id, r.entry_ts, r.exit_event_id, r.exit_ts)
                  for r in stays.collect()), key=repr)
    assert got == want_stays


def test_stays_shuffle_their_swipes_once(spark):
    """The pass over made-up swipes and the summaries of their spans read one shuffle."""
    df = spark.range(500).select(
        F.col("id").alias("event_id"), (F.col("id") % 20).alias("employee_id"), F.timestamp_seconds(F.col("id") * 9000).alias("ts"),
        F.when(F.col("id") % 40 < 20, "IN").otherwise("OUT").alias("direction"), F.lit(1).alias("door_id"))
    stays = passback.decide_and_pair(df)[1]
    stays.collect()
    assert "ReusedExchange" in stays._jdf.queryExecution().executedPlan().toString()


def test_large_shuffles_can_be_cut_finer(spark):
    """Ten times the rows take more tasks, not larger ones, beyond the session's number of partitions."""
    prepare(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")}
    try:
        for key in keep:
            spark.conf.set(key, "10k")
        df = spark.range(100_000).groupBy(F.xxhash64("id").alias("key")).count()
        assert df.select(F.spark_partition_id().alias("part")).distinct().count() > parts
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)
