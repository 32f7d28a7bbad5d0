"""Jobs over inner zones with readers of their own: dwell times and people limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_DAY, instant_micros
from turnstile.operators import exposure, zones
from turnstile.operators.sequence import busy_keys
from turnstile.plans.pipeline import WHITE_SPACE_CLASS, Pipeline, stages_sql
from turnstile.session import run_dir
from turnstile.sources import write_snapshot

CONTAMINATED_ON = dt.date(2026, 3, 18)


def _busy_badges(p: Pipeline) -> DataFrame | None:
    """Badges that flood site doors or zone readers, whose history is split finer."""
    both = p.tables.badge_events.select("employee_id", "ts").unionByName(p.tables.zone_reads.select("employee_id", "ts"))
    busy = write_snapshot(busy_keys(both), run_dir(p.spark, "busy_badges"))
    return None if busy.isEmpty() else busy


def _zone_times(p: Pipeline, busy: DataFrame | None) -> DataFrame:
    """Who was in which zone when."""
    return zones.zone_times(p.stays(), zones.zone_reads_valid(p.tables.zone_reads), busy)


def door_dwell_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's time on site per UTC date and inner zone, null for time in no zone.

    Adds up to the time on site of the daily attendance.
    """
    p = Pipeline(spark, folder)
    return zones.dwell_by_day(_zone_times(p, _busy_badges(p)))


def zone_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which an inner zone held more people than allowed, with the peak."""
    p = Pipeline(spark, folder)
    return zones.limit_breaches(_zone_times(p, _busy_badges(p)), p.tables.zones)


def exposure_trace(spark: SparkSession, folder: str, day: dt.date = CONTAMINATED_ON) -> DataFrame:
    """Everyone whom a contamination of the first zone on ``day`` may have reached, and when."""
    p = Pipeline(spark, folder)
    busy = _busy_badges(p)
    first_zone = p.tables.zones.agg(F.min("zone_id")).first()[0]
    start = instant_micros(dt.datetime.combine(day, dt.time()))
    times = write_snapshot(_zone_times(p, busy), run_dir(spark, "zone_times"))
    visits = exposure.zone_visits(times, busy)
    return exposure.exposure_trace(visits, F.col("zone_id") == F.lit(first_zone), start, start + MICROS_PER_DAY)


# Reference SQL (DuckDB dialect): each closed stay is cut at its own reads.
ZONE_TIMES_SQL = f"""
counted AS (
  SELECT read_id, ts, employee_id, zone_id,
         upper(regexp_replace(direction, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')) AS d
  FROM zone_reads WHERE employee_id IS NOT NULL AND ts IS NOT NULL AND zone_id IS NOT NULL),
reads AS (
  SELECT read_id, epoch_us(ts) AS t, employee_id, CASE WHEN d = 'IN' THEN zone_id END AS zone_id
  FROM (SELECT *, row_number() OVER (PARTITION BY read_id ORDER BY ts, employee_id, zone_id, d) AS rn
        FROM counted WHERE d IN ('IN', 'OUT')) WHERE rn = 1),
closed AS (
  SELECT employee_id, entry_event_id, epoch_us(entry_ts) AS s, epoch_us(exit_ts) AS e FROM stays WHERE exit_ts > entry_ts),
points AS (
  SELECT employee_id, entry_event_id, e, s AS t, 0 AS k, 0::BIGINT AS read_id, NULL::BIGINT AS zone_id FROM closed
  UNION ALL
  SELECT employee_id, entry_event_id, e, t, 1, read_id, zone_id FROM closed JOIN reads USING (employee_id) WHERE t >= s AND t < e),
zone_times AS (
  SELECT employee_id, zone_id, t AS s, lead(t, 1, e) OVER (PARTITION BY employee_id, entry_event_id ORDER BY t, k, read_id) AS e
  FROM points)
"""

DOOR_DWELL_BY_ZONE_SQL = stages_sql("""
SELECT employee_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS work_date, zone_id,
       CAST(sum(least(e, (d + 1) * 86400000000) - greatest(s, d * 86400000000)) AS BIGINT) AS dwell_us
FROM (SELECT * FROM zone_times WHERE e > s) z, LATERAL (SELECT unnest(range(z.s // 86400000000, (z.e - 1) // 86400000000 + 1)) AS d)
GROUP BY employee_id, d, zone_id""", ZONE_TIMES_SQL)

ZONE_LIMIT_BREACHES_SQL = stages_sql("""
SELECT zone_id, make_timestamp(min(t)) AS breach_start, make_timestamp(max(until)) AS breach_end, CAST(max(n) AS BIGINT) AS peak
FROM (SELECT *, count(*) FILTER (NOT too_many) OVER (PARTITION BY zone_id ORDER BY t) AS period FROM levels)
WHERE too_many GROUP BY zone_id, period""", ZONE_TIMES_SQL + """,
changes AS (
  SELECT zone_id, t, sum(c) AS c
  FROM (SELECT zone_id, s AS t, 1 AS c FROM zone_times UNION ALL SELECT zone_id, e, -1 FROM zone_times) GROUP BY zone_id, t),
counts AS (
  SELECT zone_id, t, max_people, sum(c) OVER (PARTITION BY zone_id ORDER BY t) AS n, lead(t) OVER (PARTITION BY zone_id ORDER BY t) AS until
  FROM changes JOIN zones USING (zone_id) WHERE max_people IS NOT NULL),
levels AS (SELECT *, n > 0 AND n > max_people AS too_many FROM counts)
""")
