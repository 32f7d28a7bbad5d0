"""Attendance and hierarchy jobs against reference SQL, plus their laws and golden cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from turnstile.plans import attendance as T


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,sql", [
    (T.daily_attendance_site_time, T.DAILY_SITE_TIME_SQL),
    (T.employee_monthly_hours, T.EMPLOYEE_MONTHLY_HOURS_SQL),
    (T.consecutive_workdays, T.CONSECUTIVE_WORKDAYS_SQL),
    (T.weekly_overtime, T.WEEKLY_OVERTIME_SQL),
    (T.absence_report, T.ABSENCE_REPORT_SQL),
    (T.manager_scope_pairs, T.MANAGER_SCOPE_PAIRS_SQL),
    (T.manager_dashboard_report, T.MANAGER_DASHBOARD_SQL),
    (T.manager_scoped_audit, T.MANAGER_SCOPED_AUDIT_SQL),
    (T.team_subtree_headcount, T.TEAM_SUBTREE_HEADCOUNT_SQL),
    (T.employee_manager_chain, T.EMPLOYEE_MANAGER_CHAIN_SQL),
    (T.span_of_control, T.SPAN_OF_CONTROL_SQL),
    (T.team_presence_snapshot, T.TEAM_PRESENCE_SNAPSHOT_SQL),
    (T.team_rate_ranking, T.TEAM_RATE_RANKING_SQL),
    (T.team_monthly_rollup, T.TEAM_MONTHLY_ROLLUP_SQL),
])
def test_against_sql(spark, sf, con, job, sql):
    assert_same(job(spark, sf), con, sql)


def test_time_is_conserved(spark, sf):
    """Stay time equals daily time in both day cuts."""
    from turnstile.plans.pipeline import Pipeline
    p = Pipeline(spark, sf)
    stays = p.stays().agg(F.sum("duration_us")).first()[0]
    assert p.daily().agg(F.sum("onsite_us")).first()[0] == stays
    assert p.daily(8 * 3600 * 10**6).agg(F.sum("onsite_us")).first()[0] == stays


def test_stay_duration_quantiles_within_rank_error(spark, sf):
    import numpy as np
    from turnstile.plans.pipeline import Pipeline
    p = Pipeline(spark, sf)
    s = (p.stays().where(F.col("exit_ts").isNotNull())
         .join(p.tables.team_members.where(F.col("team_id").isNotNull()), "employee_id").collect())
    per = {}
    for r in s:
        per.setdefault(r.team_id, []).append(r.duration_us / 3.6e9)
    for r in T.stay_duration_quantiles(spark, sf).collect():
        xs = np.sort(per[r.team_id])
        assert r.stays == len(xs)
        for q, val in ((0.5, r.p50_h), (0.9, r.p90_h)):
            lo = xs[max(0, int(np.floor((q - 0.01) * len(xs))) - 1)]
            hi = xs[min(len(xs) - 1, int(np.ceil((q + 0.01) * len(xs))))]
            assert lo <= val <= hi


# Golden case: a made-up chain of teams 1 -> 2 -> 3 where person n belongs to and manages team n.
def _golden(spark):
    from turnstile.operators import attendance, hierarchy, passback
    rows = [(1, 1, "2024-01-01 08:00", "IN"), (2, 1, "2024-01-01 08:05", "IN"), (3, 1, "2024-01-01 12:00", "OUT"),
            (4, 1, "2024-01-01 12:01", "OUT"), (5, 1, "2024-01-01 22:00", "IN"), (6, 1, "2024-01-02 06:00", "OUT"),
            (7, 2, "2024-01-01 09:00", "OUT"), (8, 2, "2024-01-01 09:00", "IN"), (9, 3, "2024-01-01 16:00", "IN"),
            (10, 3, "2024-01-02 00:00", "OUT")]
    sw = spark.createDataFrame([(e, p, dt.datetime.fromisoformat(t), d, 1) for e, p, t, d in rows],
                               "event_id long, employee_id long, ts timestamp, direction string, door_id int")
    teams = spark.createDataFrame([(1, None, 1, "a"), (2, 1, 2, "b"), (3, 2, 3, "c")],
                                  "team_id long, parent_team_id long, manager_id long, team_name string")
    members = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1)), (2, 2, dt.date(2024, 1, 1)), (3, 3, dt.date(2024, 1, 1))],
                                    "employee_id long, team_id long, assigned_on date")
    dec = passback.passback_decide(sw)
    daily = attendance.daily_attendance(passback.stay_pairing(dec))
    closure = hierarchy.team_closure(teams)
    return dec, daily, closure, teams, members


def test_golden_hierarchy(spark):
    from turnstile.operators import hierarchy
    dec, daily, closure, teams, members = _golden(spark)
    assert {r.event_id: r.reason for r in dec.collect()} == {
        1: "ok", 2: "passback", 3: "ok", 4: "orphan_exit", 5: "ok", 6: "ok", 7: "orphan_exit", 8: "ok", 9: "ok", 10: "ok"}
    h = 3600 * 10**6
    assert {(r.employee_id, r.work_date.day): r.onsite_us for r in daily.collect()} == {
        (1, 1): 6 * h, (1, 2): 6 * h, (3, 1): 8 * h}
    assert closure.count() == 6
    report = hierarchy.team_attendance_report(daily, closure, members)
    assert {(r.team_id, r.work_date.day): (r.headcount, r.present, r.onsite_us // h) for r in report.collect()} == {
        (1, 1): (3, 2, 14), (2, 1): (2, 1, 8), (3, 1): (1, 1, 8), (1, 2): (3, 1, 6)}
    seen = hierarchy.manager_scope(members, 2, teams, closure, members, on="employee_id")
    assert sorted(r.employee_id for r in seen.collect()) == [2, 3]
    assert hierarchy.manager_scope(members, 99, teams, closure, members, on="employee_id").count() == 0


def test_cycle_is_rejected(spark):
    from turnstile.operators import hierarchy
    teams = spark.createDataFrame([(1, 3, 1, "a"), (2, 1, 2, "b"), (3, 2, 3, "c"), (4, None, 4, "d")],
                                  "team_id long, parent_team_id long, manager_id long, team_name string")
    with pytest.raises(hierarchy.TeamTreeError):
        hierarchy.team_closure(teams)
    problems = {(r.team_id, r.problem) for r in hierarchy.tree_problems(teams).collect()}
    assert problems == {(1, "cycle"), (2, "cycle"), (3, "cycle")}
    dup = spark.createDataFrame([(1, None, 1, "a"), (1, None, 1, "a"), (2, 7, 1, "b")],
                                "team_id long, parent_team_id long, manager_id long, team_name string")
    assert {r.problem for r in hierarchy.tree_problems(dup).collect()} == {"repeated_team", "unknown_parent"}


def test_backlog_golden(spark):
    from turnstile.operators import passback
    dec, *_ = _golden(spark)
    late = spark.createDataFrame([(11, 1, dt.datetime(2024, 1, 1, 8, 2), "OUT", 1)],
                                 "event_id long, employee_id long, ts timestamp, direction string, door_id int")
    merged = {r.event_id: (r.reason, r.previous_reason) for r in passback.backlog_reconcile(dec, late).collect()}
    assert merged[2] == ("ok", "passback")
    assert merged[11] == ("ok", None)
    assert all(v[0] == v[1] for k, v in merged.items() if k not in (2, 11))


TEAMS = "team_id long, parent_team_id long, manager_id long, team_name string"


def test_closure_of_deep_and_large_trees(spark):
    from turnstile.operators import hierarchy
    chain = spark.range(130).selectExpr("id team_id", "nullif(id - 1, -1) parent_team_id", "id manager_id", "'t' team_name")
    pairs = hierarchy.team_closure(chain)
    assert pairs.count() == 130 * 131 // 2
    assert pairs.where("ancestor_id + depth <> descendant_id").isEmpty()
    n = 200_000
    tree = spark.range(n).selectExpr("id team_id", "if(id = 0, null, (id - 1) div 20) parent_team_id", "id manager_id", "'t' team_name")
    depth, size, total, left = 0, 1, 0, n
    while left:
        here = min(size, left)
        total, left, depth, size = total + here * (depth + 1), left - here, depth + 1, size * 20
    assert total > 700_000 and hierarchy.team_closure(tree).count() == total


def test_long_cycle_is_reported(spark):
    from turnstile.operators import hierarchy
    ring = spark.range(150).selectExpr("id team_id", "(id + 1) % 150 parent_team_id", "id manager_id", "'t' team_name")
    with pytest.raises(hierarchy.TeamTreeError):
        hierarchy.team_closure(ring)
    assert {r.problem for r in hierarchy.tree_problems(ring).collect()} == {"cycle"}
    assert hierarchy.tree_problems(ring).count() == 150
