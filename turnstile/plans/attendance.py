"""Jobs over stays, daily attendance and the team hierarchy."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.time import utc_instant
from turnstile.operators import attendance, hierarchy, passback, restatements, shifts
from turnstile.plans.pipeline import Pipeline, stages_sql
from turnstile.session import run_dir
from turnstile.sources import write_snapshot


def attendance_daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the stay table and the daily attendance table (UTC days).

    The daily table is computed from the written stays and partitioned by
    ``work_date``; the returned frame is the written daily table.
    """
    p = Pipeline(spark, folder)
    out = run_dir(spark, "attendance_daily")
    stays = write_snapshot(p.stays(), f"{out}/stays")
    daily = attendance.daily_attendance(stays)
    return write_snapshot(daily, f"{out}/daily", partition_by=["work_date"])


def daily_attendance_site_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily attendance with days cut at the sites' local midnight (fixed UTC+8)."""
    return Pipeline(spark, folder).daily(attendance.UTC_PLUS_8_US)


def employee_monthly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Days present and time on site per employee and calendar month."""
    return attendance.monthly_hours(Pipeline(spark, folder).daily())


def weekly_overtime(spark: SparkSession, folder: str, limit_hours: float = 48.0) -> DataFrame:
    """Employee weeks (Monday to Sunday, UTC days) with more than ``limit_hours`` on site."""
    return attendance.weekly_hours(Pipeline(spark, folder).daily(), limit_hours)


def consecutive_workdays(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's longest run of consecutive days on site."""
    return attendance.longest_streak(Pipeline(spark, folder).daily())


def absence_report(spark: SparkSession, folder: str, start: _dt.date = _dt.date(2026, 3, 2),
                   end: _dt.date = _dt.date(2026, 4, 3)) -> DataFrame:
    """Per weekday in ``[start, end]``, the active team members not on site at all."""
    p = Pipeline(spark, folder)
    return attendance.absences(p.tables.team_members, p.tables.auth_users, p.daily(), start, end)


def attendance_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance that changed after its report of 06:00 UTC on the next day, so that reports can be corrected."""
    p = Pipeline(spark, folder)
    out = run_dir(spark, "attendance_restatements")
    swipes, busy = p.stored_valid_swipes(f"{out}/swipes"), p.busy_badges()
    stays = write_snapshot(passback.decide_and_pair(swipes, busy)[1].select("employee_id", "entry_ts", "exit_ts"), f"{out}/stays")
    days = write_snapshot(restatements.days_to_check(swipes, stays), f"{out}/days")
    reported = restatements.reported_attendance(swipes, days, busy=busy)
    return restatements.restatements(reported, attendance.daily_attendance(stays), days)


def shift_learning(spark: SparkSession, folder: str) -> DataFrame:
    """Three shifts learned from when people usually arrive, and everyone's own."""
    p = Pipeline(spark, folder)
    arrivals = shifts.usual_arrivals(p.valid_swipes(), p.tables.team_members)
    return shifts.learn_shifts(write_snapshot(arrivals, run_dir(spark, "usual_arrivals")))


def team_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the team tree and write its transitive closure.

    A repeated team, an unknown parent or a cycle fails the build: the
    problems are written beside the (empty) result and no closure rows are
    returned.
    """
    p = Pipeline(spark, folder)
    out = run_dir(spark, "team_closure")
    teams = p.tables.org_teams
    try:
        return write_snapshot(hierarchy.team_closure(teams), f"{out}/closure")
    except hierarchy.TeamTreeError:
        write_snapshot(hierarchy.tree_problems(teams), f"{out}/problems")
        return spark.createDataFrame([], schemas.CLOSURE)


def team_attendance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: attendance per team and UTC day over each team's whole subtree.

    Validates the tree, then writes the report partitioned by ``work_date``.
    """
    p = Pipeline(spark, folder)
    report = p.report()
    return write_snapshot(report, f"{run_dir(spark, 'team_attendance_report')}/report",
                          partition_by=["work_date"])


def _root_manager(teams: DataFrame):
    """The manager of the root team with the smallest team_id, as a scalar column."""
    root = teams.where(F.col("parent_team_id").isNull()).agg(
        F.min(F.struct("team_id", "manager_id")).alias("r"))
    return root.select(F.col("r.manager_id").alias("viewer_id"))


def manager_dashboard_report(spark: SparkSession, folder: str, viewer_id: int | None = None) -> DataFrame:
    """The team attendance report restricted to one manager's teams and their sub-teams.

    ``viewer_id`` defaults to the manager of the first root team.
    """
    p = Pipeline(spark, folder)
    teams, members = p.tables.org_teams, p.tables.team_members
    closure = p.closure()
    viewer = _root_manager(teams) if viewer_id is None else spark.range(1).select(F.lit(viewer_id).cast("long").alias("viewer_id"))
    scope_teams = (teams.join(viewer, teams.manager_id == viewer.viewer_id)
                   .select(F.col("team_id").alias("ancestor_id"))
                   .join(closure, "ancestor_id").select(F.col("descendant_id").alias("team_id")).distinct())
    # A decision depends on the person's own swipes only, so nobody else's are decided.
    people = members.join(scope_teams, "team_id", "left_semi").select("employee_id")
    swipes = p.valid_swipes().join(people, "employee_id", "left_semi")
    daily = attendance.daily_attendance(passback.decide_and_pair(swipes, p.busy_badges())[1])
    return hierarchy.team_attendance_report(daily, closure, members).join(scope_teams, "team_id", "left_semi")


def manager_scope_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every manager-employee pair the hierarchy lets a manager see."""
    p = Pipeline(spark, folder)
    return hierarchy.manager_scope_pairs(p.tables.org_teams, p.closure(), p.tables.team_members)


def manager_scoped_audit(spark: SparkSession, folder: str, viewer_id: int | None = None,
                         start: str = "2026-03-09 00:00", end: str = "2026-03-16 00:00") -> DataFrame:
    """The movement audit trail restricted to the people one manager may see."""
    p = Pipeline(spark, folder)
    teams = p.tables.org_teams
    closure = p.closure()
    pairs = hierarchy.manager_scope_pairs(teams, closure, p.tables.team_members)
    if viewer_id is None:
        people = pairs.join(_root_manager(teams), pairs.manager_id == F.col("viewer_id")).select("employee_id")
    else:
        people = pairs.where(F.col("manager_id") == viewer_id).select("employee_id")
    e = utc_instant(end)
    return passback.audit_trail(p.valid_swipes().where(F.col("ts") < e), utc_instant(start), e, employees=people,
                                busy=p.busy_badges())


def team_subtree_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: level, direct members, subtree members and teams beneath it."""
    p = Pipeline(spark, folder)
    return hierarchy.subtree_summary(p.closure(), p.tables.team_members)


def employee_manager_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each assigned employee's managers from their own team up to the root."""
    p = Pipeline(spark, folder)
    return hierarchy.manager_chains(p.tables.org_teams, p.closure(), p.tables.team_members)


def span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    """Per manager: teams managed, their direct members and everyone in scope."""
    p = Pipeline(spark, folder)
    return hierarchy.span_of_control(p.tables.org_teams, p.closure(), p.tables.team_members)


def team_presence_snapshot(spark: SparkSession, folder: str, at: str = "2026-03-18 04:00") -> DataFrame:
    """Per team (all of them): subtree headcount and how many of those are inside at ``at``."""
    p = Pipeline(spark, folder)
    closure = p.closure()
    members = p.tables.team_members
    t = utc_instant(at)
    inside = passback.presence_snapshot(p.decisions(upto=t), t).select("employee_id")
    per_team = (hierarchy.assigned(members).join(inside, "employee_id", "left_semi")
                .groupBy("team_id").agg(F.count(F.lit(1)).alias("inside")))
    rolled = hierarchy.subtree_rollup(per_team, closure, ["inside"], [])
    return (hierarchy.subtree_headcount(closure, members).join(rolled, "team_id", "left")
            .select("team_id", "headcount", F.coalesce("inside", F.lit(0)).cast("bigint").alias("inside")))


def team_rate_ranking(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each day, the ``k`` teams with the lowest attendance rate at every tree level."""
    p = Pipeline(spark, folder)
    closure = p.closure()
    report = hierarchy.team_attendance_report(p.daily(), closure, p.tables.team_members)
    return hierarchy.lowest_rate_teams(report, bounded_broadcast(hierarchy.team_levels(closure)), k)


def team_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly attendance per team subtree: person-days, time on site, days and mean rate."""
    return hierarchy.monthly_rollup(Pipeline(spark, folder).report())


def stay_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of closed-stay length per team, in hours."""
    p = Pipeline(spark, folder)
    members = bounded_broadcast(hierarchy.assigned(p.tables.team_members))
    s = p.stays().where(F.col("exit_ts").isNotNull()).join(members, "employee_id")
    q = F.percentile_approx(F.col("duration_us") / 3_600_000_000.0, [0.5, 0.9], 10000)
    return (s.groupBy("team_id").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("team_id", "stays", F.col("q")[0].alias("p50_h"), F.col("q")[1].alias("p90_h")))


# Reference SQL (DuckDB dialect) for the attendance and hierarchy jobs at their default parameters.
DAILY_SITE_TIME_SQL = stages_sql("""
SELECT employee_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS work_date,
       make_timestamp(min(ps) - 28800000000) AS first_in, make_timestamp(max(pe) - 28800000000) AS last_out,
       CAST(sum(pe - ps) AS BIGINT) AS onsite_us
FROM (SELECT employee_id, d, greatest(s, d * 86400000000) AS ps, least(e, (d + 1) * 86400000000) AS pe
      FROM (SELECT employee_id, epoch_us(entry_ts) + 28800000000 AS s, epoch_us(exit_ts) + 28800000000 AS e
            FROM stays WHERE exit_ts IS NOT NULL) x,
           LATERAL (SELECT unnest(range(x.s // 86400000000, x.e // 86400000000 + 1)) AS d))
WHERE pe > ps GROUP BY employee_id, d""")
EMPLOYEE_MONTHLY_HOURS_SQL = stages_sql("""
SELECT employee_id, CAST(date_trunc('month', work_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days_present,
       CAST(sum(onsite_us) AS BIGINT) AS onsite_us
FROM daily GROUP BY ALL""")
WEEKLY_OVERTIME_SQL = stages_sql("""
SELECT employee_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS days_present,
       CAST(sum(onsite_us) AS BIGINT) AS onsite_us
FROM daily GROUP BY ALL HAVING sum(onsite_us) > 48 * CAST(3600000000 AS BIGINT)""")
CONSECUTIVE_WORKDAYS_SQL = stages_sql("""
SELECT employee_id, CAST(arg_max(n, (n, -epoch(s))) AS INTEGER) AS longest_run, arg_max(s, (n, -epoch(s))) AS run_start
FROM (SELECT employee_id, count(*) AS n, min(work_date) AS s
      FROM (SELECT employee_id, work_date,
                   work_date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY work_date) AS INTEGER) AS g
            FROM daily) GROUP BY employee_id, g)
GROUP BY employee_id""")
# Works out every date anew from all swipes that had landed when it was reported.
ATTENDANCE_RESTATEMENTS_SQL = stages_sql("""
SELECT employee_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS work_date,
       CASE WHEN r.us IS NULL THEN 'added' WHEN f.us IS NULL THEN 'removed' ELSE 'changed' END AS change,
       r.us AS reported_us, f.us AS final_us
FROM (SELECT * FROM rows_of WHERE day_known < 1000000000) r
FULL JOIN (SELECT * FROM rows_of WHERE day_known = 1000000000) f USING (employee_id, d)
WHERE (r.first_in, r.last_out, r.us) IS DISTINCT FROM (f.first_in, f.last_out, f.us)""", """
days AS (SELECT unnest(range(min(epoch_us(ts)) // 86400000000, max(epoch_us(ts)) // 86400000000 + 1)) AS day_known FROM valid
         UNION ALL SELECT 1000000000),
landed AS (SELECT day_known, employee_id, event_id, epoch_us(ts) AS t, direction
           FROM valid JOIN days ON epoch_us(received_at) < (day_known + 1) * 86400000000::HUGEINT + 21600000000),
entries AS (
  SELECT *, lag(direction) OVER w AS prev, min(CASE WHEN direction = 'OUT' THEN t END) OVER (
    PARTITION BY day_known, employee_id ORDER BY t, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS until
  FROM landed WINDOW w AS (PARTITION BY day_known, employee_id ORDER BY t, event_id)),
cut AS (
  SELECT day_known, employee_id, d, greatest(t, d * 86400000000) AS s, least(until, (d + 1) * 86400000000) AS e
  FROM (SELECT * FROM entries WHERE direction = 'IN' AND prev IS DISTINCT FROM 'IN' AND until IS NOT NULL) x,
       LATERAL (SELECT unnest(range(x.t // 86400000000, x.until // 86400000000 + 1)) AS d)),
rows_of AS (
  SELECT day_known, employee_id, d, min(s) AS first_in, max(e) AS last_out, CAST(sum(e - s) AS BIGINT) AS us
  FROM cut WHERE e > s AND (day_known = d OR day_known = 1000000000) GROUP BY day_known, employee_id, d)
""")

ABSENCE_REPORT_SQL = stages_sql("""
SELECT CAST(d.day AS DATE) AS work_date, a.employee_id, a.team_id
FROM assigned a JOIN auth_users u ON u.id = a.employee_id AND u.is_active
JOIN (SELECT unnest(generate_series(DATE '2026-03-02', DATE '2026-04-03', INTERVAL 1 DAY)) AS day) d
  ON isodow(d.day) <= 5 AND epoch_us(u.date_joined) < epoch_us(CAST(d.day AS DATE) + 1) * 1
WHERE NOT EXISTS (SELECT 1 FROM daily dl WHERE dl.employee_id = a.employee_id AND dl.work_date = CAST(d.day AS DATE))""")
_SCOPE_CTE = """
scope_pairs AS (
  SELECT DISTINCT t.manager_id, a.employee_id
  FROM org_teams t JOIN closure c ON c.ancestor_id = t.team_id JOIN assigned a ON a.team_id = c.descendant_id
  WHERE t.manager_id IS NOT NULL),
viewer AS (SELECT arg_min(manager_id, team_id) AS viewer_id FROM org_teams WHERE parent_team_id IS NULL),
viewer_scope AS (
  SELECT DISTINCT c.descendant_id AS team_id FROM org_teams t JOIN closure c ON c.ancestor_id = t.team_id
  WHERE t.manager_id = (SELECT viewer_id FROM viewer))
"""
MANAGER_SCOPE_PAIRS_SQL = stages_sql("SELECT manager_id, employee_id FROM scope_pairs", _SCOPE_CTE)
MANAGER_DASHBOARD_SQL = stages_sql("SELECT * FROM report WHERE team_id IN (SELECT team_id FROM viewer_scope)",
                                   _SCOPE_CTE)
MANAGER_SCOPED_AUDIT_SQL = stages_sql("""
SELECT event_id, employee_id, make_timestamp(epoch_us(ts)) AS ts, direction, door_id, granted, reason, seq,
       prev_door_id, gap_us
FROM trail
WHERE ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
  AND employee_id IN (SELECT employee_id FROM scope_pairs WHERE manager_id = (SELECT viewer_id FROM viewer))""",
    _SCOPE_CTE + """,
trail AS (
  SELECT *, CAST(row_number() OVER w AS BIGINT) AS seq, lag(door_id) OVER w AS prev_door_id,
         epoch_us(ts) - lag(epoch_us(ts)) OVER w AS gap_us
  FROM decisions WINDOW w AS (PARTITION BY employee_id ORDER BY ts, event_id))""")
TEAM_SUBTREE_HEADCOUNT_SQL = stages_sql("""
SELECT t.team_id,
       CAST((SELECT max(depth) FROM closure c WHERE c.descendant_id = t.team_id) AS INTEGER) AS level,
       CAST((SELECT count(*) FROM assigned a WHERE a.team_id = t.team_id) AS BIGINT) AS direct_members,
       CAST((SELECT count(*) FROM assigned a JOIN closure c ON c.descendant_id = a.team_id
             WHERE c.ancestor_id = t.team_id) AS BIGINT) AS subtree_members,
       CAST((SELECT count(*) FROM closure c WHERE c.ancestor_id = t.team_id AND c.depth > 0) AS BIGINT) AS subtree_teams
FROM org_teams t""")
EMPLOYEE_MANAGER_CHAIN_SQL = stages_sql("""
SELECT a.employee_id, a.team_id,
       coalesce(list(m.manager_id ORDER BY m.d) FILTER (WHERE m.manager_id IS NOT NULL), CAST([] AS BIGINT[])) AS chain
FROM assigned a LEFT JOIN (
  SELECT c.descendant_id AS team_id, t.manager_id, min(c.depth) AS d
  FROM closure c JOIN org_teams t ON t.team_id = c.ancestor_id WHERE t.manager_id IS NOT NULL
  GROUP BY c.descendant_id, t.manager_id) m ON m.team_id = a.team_id
GROUP BY a.employee_id, a.team_id""")
SPAN_OF_CONTROL_SQL = stages_sql("""
SELECT t.manager_id, CAST(count(*) AS BIGINT) AS teams_managed,
       CAST((SELECT count(DISTINCT a.employee_id) FROM assigned a JOIN org_teams t2 ON t2.team_id = a.team_id
             WHERE t2.manager_id = t.manager_id) AS BIGINT) AS direct_members,
       CAST((SELECT count(*) FROM scope_pairs s WHERE s.manager_id = t.manager_id) AS BIGINT) AS scope_members
FROM org_teams t WHERE t.manager_id IS NOT NULL GROUP BY t.manager_id""", _SCOPE_CTE)
TEAM_PRESENCE_SNAPSHOT_SQL = stages_sql("""
SELECT t.team_id, CAST(coalesce(h.headcount, 0) AS BIGINT) AS headcount,
       CAST((SELECT count(*) FROM assigned a JOIN closure c ON c.descendant_id = a.team_id
             WHERE c.ancestor_id = t.team_id AND a.employee_id IN (SELECT employee_id FROM inside)) AS BIGINT) AS inside
FROM org_teams t LEFT JOIN headcounts h ON h.team_id = t.team_id""", """
inside AS (
  SELECT employee_id FROM (
    SELECT employee_id, arg_max(direction, (ts, event_id)) AS last_dir FROM decisions
    WHERE ts <= TIMESTAMPTZ '2026-03-18 04:00:00+00' GROUP BY employee_id) WHERE last_dir = 'IN')""")
TEAM_RATE_RANKING_SQL = stages_sql("""
SELECT work_date, level, CAST(rnk AS INTEGER) AS rank, team_id, attendance_rate FROM (
  SELECT r.work_date, l.level, r.team_id, r.attendance_rate,
         row_number() OVER (PARTITION BY r.work_date, l.level ORDER BY r.attendance_rate, r.team_id) AS rnk
  FROM report r JOIN (SELECT descendant_id AS team_id, CAST(max(depth) AS INTEGER) AS level FROM closure GROUP BY 1) l
    ON l.team_id = r.team_id) WHERE rnk <= 5""")
TEAM_MONTHLY_ROLLUP_SQL = stages_sql("""
SELECT team_id, CAST(date_trunc('month', work_date) AS DATE) AS month, CAST(sum(present) AS BIGINT) AS person_days,
       CAST(sum(onsite_us) AS BIGINT) AS onsite_us, CAST(count(*) AS BIGINT) AS report_days,
       avg(attendance_rate) AS mean_rate
FROM report GROUP BY ALL""")
