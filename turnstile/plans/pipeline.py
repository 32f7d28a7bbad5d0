"""The shared stages of the access pipeline, as lazy plans over one folder of tables.

raw swipes -> valid swipes -> decisions -> stays -> daily attendance; the
team closure sits beside them. Every job starts from the raw tables, so its
work grows with them; stages are decided over full history and only then
filtered by time, because a decision depends on the previous swipe, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import attendance, hierarchy, passback, swipes
from turnstile.operators.sequence import busy_keys
from turnstile.session import prepare, run_dir
from turnstile.sources import Tables, write_snapshot


class Pipeline:
    """Lazy stages over the tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.tables = Tables(spark, folder)
        self._stored = None
        self._busy = None

    def valid_swipes(self) -> DataFrame:
        return swipes.swipe_normalize(self.tables.badge_events)

    def stored_valid_swipes(self, location: str) -> DataFrame:
        """Write the clean swipe table to ``location`` once and read it back.

        For jobs that use the clean swipes more than once: every use then
        scans the stored table instead of repeating the de-duplication.
        """
        if self._stored is None:
            self._stored = write_snapshot(self.valid_swipes(), location)
        return self._stored

    def busy_badges(self) -> DataFrame | None:
        """Badges that flood a day with swipes, None where there are none; counted once and stored."""
        if self._busy is None:
            self._busy = write_snapshot(busy_keys(self.tables.badge_events), run_dir(self.spark, "busy_badges"))
        return None if self._busy.isEmpty() else self._busy

    def decisions(self, before=None, upto=None) -> DataFrame:
        """Decisions, optionally only for swipes with ts < ``before`` or ts <= ``upto``.

        A decision depends only on earlier swipes, so later ones are dropped
        before deciding rather than after: the sequence pass reads less.
        """
        v = self.valid_swipes()
        if before is not None:
            v = v.where(F.col("ts") < before)
        if upto is not None:
            v = v.where(F.col("ts") <= upto)
        return passback.passback_decide(v, self.busy_badges())

    def stays(self) -> DataFrame:
        return passback.decide_and_pair(self.valid_swipes(), self.busy_badges())[1]

    def daily(self, offset_us: int = 0) -> DataFrame:
        return attendance.daily_attendance(self.stays(), offset_us)

    def closure(self) -> DataFrame:
        return hierarchy.team_closure(self.tables.org_teams)

    def report(self) -> DataFrame:
        return hierarchy.team_attendance_report(self.daily(), self.closure(), self.tables.team_members)


# Reference SQL (DuckDB dialect) for the shared stages, written independently
# of the DataFrame code: first-OUT-after by an ignore-nulls frame instead of
# alternation, explicit day ranges, and a plain recursive walk of the tree.
# Tables are views named after the inputs. Timestamps come out as naive UTC.
# The white space class lists the characters Python's str.isspace() accepts.
WHITE_SPACE_CLASS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

SWIPE_STAGES_SQL = f"""
raw_checked AS (
  SELECT *, upper(regexp_replace(direction, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')) AS dnorm,
         CASE WHEN event_id IS NULL THEN 'missing_event_id'
              WHEN employee_id IS NULL THEN 'missing_employee'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN direction IS NULL OR upper(regexp_replace(direction, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')) NOT IN ('IN', 'OUT')
                THEN 'bad_direction' END AS reject_reason
  FROM badge_events),
valid AS (
  SELECT event_id, employee_id, ts, dnorm AS direction, door_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, employee_id, ts, dnorm, door_id) AS rn
    FROM raw_checked WHERE reject_reason IS NULL) WHERE rn = 1),
decisions AS (
  SELECT event_id, employee_id, ts, direction, door_id,
         NOT (direction = 'IN' AND coalesce(prev = 'IN', false)) AS granted,
         CASE WHEN direction = 'IN' AND prev = 'IN' THEN 'passback'
              WHEN direction = 'OUT' AND (prev IS NULL OR prev = 'OUT') THEN 'orphan_exit'
              ELSE 'ok' END AS reason
  FROM (SELECT *, lag(direction) OVER (PARTITION BY employee_id ORDER BY ts, event_id) AS prev FROM valid)),
stays AS (
  SELECT employee_id, event_id AS entry_event_id, make_timestamp(epoch_us(ts)) AS entry_ts,
         nxt.e AS exit_event_id, make_timestamp(nxt.u) AS exit_ts, nxt.u - epoch_us(ts) AS duration_us
  FROM (SELECT *, first_value(CASE WHEN direction = 'OUT' THEN {{'u': epoch_us(ts), 'e': event_id}} END IGNORE NULLS)
                  OVER (PARTITION BY employee_id ORDER BY ts, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
        FROM decisions)
  WHERE direction = 'IN' AND reason = 'ok'),
pieces AS (
  SELECT employee_id, d, greatest(s, d * 86400000000) AS ps, least(e, (d + 1) * 86400000000) AS pe
  FROM (SELECT employee_id, epoch_us(entry_ts) AS s, epoch_us(exit_ts) AS e FROM stays WHERE exit_ts IS NOT NULL) x,
       LATERAL (SELECT unnest(range(x.s // 86400000000, x.e // 86400000000 + 1)) AS d)),
daily AS (
  SELECT employee_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS work_date,
         make_timestamp(min(ps)) AS first_in, make_timestamp(max(pe)) AS last_out, CAST(sum(pe - ps) AS BIGINT) AS onsite_us
  FROM pieces WHERE pe > ps GROUP BY employee_id, d),
walk(ancestor_id, descendant_id, depth) AS (
  SELECT team_id, team_id, 0 FROM org_teams
  UNION ALL
  SELECT t.parent_team_id, w.descendant_id, w.depth + 1
  FROM walk w JOIN org_teams t ON t.team_id = w.ancestor_id WHERE t.parent_team_id IS NOT NULL),
closure AS (SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM walk),
assigned AS (SELECT employee_id, team_id FROM team_members WHERE team_id IS NOT NULL),
headcounts AS (
  SELECT c.ancestor_id AS team_id, count(*) AS headcount
  FROM assigned a JOIN closure c ON c.descendant_id = a.team_id GROUP BY c.ancestor_id),
report AS (
  SELECT p.team_id, p.work_date, CAST(h.headcount AS BIGINT) AS headcount, CAST(p.present AS BIGINT) AS present,
         CAST(p.onsite_us AS BIGINT) AS onsite_us, p.present / h.headcount AS attendance_rate
  FROM (SELECT c.ancestor_id AS team_id, dl.work_date, count(DISTINCT dl.employee_id) AS present, sum(dl.onsite_us) AS onsite_us
        FROM daily dl JOIN assigned a USING (employee_id) JOIN closure c ON c.descendant_id = a.team_id
        GROUP BY c.ancestor_id, dl.work_date) p
  JOIN headcounts h USING (team_id))
"""


def stages_sql(final_select: str, extra_ctes: str = "") -> str:
    """A full reference query: the shared stages, then ``extra_ctes``, then ``final_select``."""
    more = ",\n" + extra_ctes.strip() if extra_ctes.strip() else ""
    return "WITH RECURSIVE " + SWIPE_STAGES_SQL.rstrip() + more + "\n" + final_select


VALID_SWIPES_SQL = stages_sql("SELECT event_id, employee_id, make_timestamp(epoch_us(ts)) AS ts, direction, door_id, "
                              "make_timestamp(epoch_us(received_at)) AS received_at FROM valid")
DECISION_LEDGER_SQL = stages_sql("SELECT event_id, employee_id, make_timestamp(epoch_us(ts)) AS ts, direction, door_id, "
                                 "granted, reason FROM decisions")
STAYS_SQL = stages_sql("SELECT * FROM stays")
DAILY_ATTENDANCE_SQL = stages_sql("SELECT * FROM daily")
TEAM_CLOSURE_SQL = stages_sql("SELECT * FROM closure")
TEAM_ATTENDANCE_REPORT_SQL = stages_sql("SELECT * FROM report")
