"""Access jobs against reference SQL, and the laws of the decision ledger."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from turnstile.plans import access as A
from turnstile.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,sql", [
    (A.presence_snapshot, A.PRESENCE_SNAPSHOT_SQL),
    (A.emergency_roll_call, A.EMERGENCY_ROLL_CALL_SQL),
    (A.building_occupancy, A.BUILDING_OCCUPANCY_SQL),
    (A.audit_trail, A.AUDIT_TRAIL_SQL),
    (A.audit_summary, A.AUDIT_SUMMARY_SQL),
    (A.passback_offenders, A.PASSBACK_OFFENDERS_SQL),
    (A.orphan_exits_by_door, A.ORPHAN_EXITS_BY_DOOR_SQL),
    (A.inactive_account_swipes, A.INACTIVE_ACCOUNT_SWIPES_SQL),
    (A.swipe_reject_summary, A.SWIPE_REJECT_SUMMARY_SQL),
    (A.badge_last_seen, A.BADGE_LAST_SEEN_SQL),
    (A.hourly_occupancy, A.HOURLY_OCCUPANCY_SQL),
    (A.long_stays, A.LONG_STAYS_SQL),
    (A.incremental_ledger_update, A.INCREMENTAL_LEDGER_SQL),
    (A.outage_backlog_merge, A.OUTAGE_BACKLOG_MERGE_SQL),
    (A.tailgating_pairs, A.TAILGATING_PAIRS_SQL),
])
def test_against_sql(spark, sf, con, job, sql):
    assert_same(job(spark, sf), con, sql)


def test_clean_load_is_idempotent(spark, sf):
    from turnstile.operators.swipes import swipe_normalize
    once = A.swipe_clean_load(spark, sf)
    twice = swipe_normalize(once.withColumn("controller_note", F.lit(None).cast("string")))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merging_backlog_twice_changes_nothing(spark, sf):
    from turnstile.operators.passback import backlog_reconcile
    from turnstile.functions.time import utc_instant
    c = utc_instant("2026-03-16 06:30")
    v = Pipeline(spark, sf).valid_swipes()
    merged = A.outage_backlog_merge(spark, sf)
    ledger = merged.select("event_id", "employee_id", "ts", "direction",
                           F.lit(None).cast("int").alias("door_id"), "granted", "reason")
    again = backlog_reconcile(ledger, v.where((F.col("received_at") >= c) & (F.col("ts") < c)))
    a = {r.event_id: r.reason for r in merged.collect()}
    b = {r.event_id: r.reason for r in again.collect()}
    assert a == b
