"""Jobs over swipe traffic: load curves, shift-change peaks, door usage and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.time import instant_micros
from turnstile.operators import outages, queueing, traffic
from turnstile.plans.pipeline import Pipeline, stages_sql


def traffic_windows(spark: SparkSession, folder: str, size: str = "15 minutes") -> DataFrame:
    """IN, OUT and total swipes per 15-minute window."""
    return traffic.traffic_windows(Pipeline(spark, folder).valid_swipes(), size)


def traffic_windows_sliding(spark: SparkSession, folder: str, size: str = "60 minutes",
                            slide: str = "15 minutes") -> DataFrame:
    """Swipes over one-hour windows starting every 15 minutes."""
    return traffic.traffic_windows(Pipeline(spark, folder).valid_swipes(), size, slide)


def traffic_peaks(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each UTC day's three busiest 15-minute windows."""
    return traffic.traffic_peaks(traffic.traffic_windows(Pipeline(spark, folder).valid_swipes()), k)


def building_shift_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each building and UTC day, the busiest 15-minute window at its doors."""
    p = Pipeline(spark, folder)
    return traffic.building_peaks(p.valid_swipes(), bounded_broadcast(p.tables.doors))


def door_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per door and UTC day: entries, exits, denials and distinct people."""
    return traffic.door_daily_usage(Pipeline(spark, folder).decisions())


def approx_door_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people per door and UTC day."""
    return traffic.approx_door_visitors(Pipeline(spark, folder).valid_swipes())


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate landing-delay quantiles per UTC day of the swipe."""
    return traffic.ingest_lag_quantiles(Pipeline(spark, folder).valid_swipes())


def traffic_forecast(spark: SparkSession, folder: str, horizon_start: str | None = None) -> DataFrame:
    """Expected swipes per 15-minute window for the week after the history.

    With ``horizon_start`` (a Monday 00:00 UTC) the forecast covers that week
    and is learned from earlier swipes only, which allows held-out checks.
    """
    start = None if horizon_start is None else instant_micros(horizon_start)
    return traffic.traffic_forecast(Pipeline(spark, folder).valid_swipes(), 15, start)


def silent_doors(spark: SparkSession, folder: str, start: str = "2026-03-01 16:00", weeks: int = 5) -> DataFrame:
    """For each door the stretch of time in which its swipes most clearly failed to arrive, against its usual week."""
    return outages.silent_doors(Pipeline(spark, folder).valid_swipes(), instant_micros(start), weeks)


def decision_queue_replay(spark: SparkSession, folder: str) -> DataFrame:
    """How long people would wait, per 15-minute window, if one service took 50 ms for every decision."""
    return queueing.waits_by_window(queueing.queue_waits(Pipeline(spark, folder).valid_swipes()))


# Reference SQL (DuckDB dialect) for the exact traffic jobs.
WINDOW_COUNTS_CTE = """
windows AS (
  SELECT make_timestamp(w * 900000000) AS window_start, make_timestamp((w + 1) * 900000000) AS window_end,
         CAST(count(*) FILTER (WHERE direction = 'IN') AS BIGINT) AS ins,
         CAST(count(*) FILTER (WHERE direction = 'OUT') AS BIGINT) AS outs
  FROM (SELECT epoch_us(ts) // 900000000 AS w, direction FROM valid) GROUP BY w)
"""
TRAFFIC_WINDOWS_SQL = stages_sql("SELECT window_start, window_end, ins, outs, ins + outs AS total FROM windows",
                                 WINDOW_COUNTS_CTE)
TRAFFIC_WINDOWS_SLIDING_SQL = stages_sql("""
SELECT make_timestamp(s * 900000000) AS window_start, make_timestamp(s * 900000000 + 3600000000) AS window_end,
       CAST(count(*) FILTER (WHERE direction = 'IN') AS BIGINT) AS ins,
       CAST(count(*) FILTER (WHERE direction = 'OUT') AS BIGINT) AS outs,
       CAST(count(*) AS BIGINT) AS total
FROM (SELECT epoch_us(ts) // 900000000 - k AS s, direction FROM valid, range(0, 4) AS t(k))
GROUP BY s""")
TRAFFIC_PEAKS_SQL = stages_sql("""
SELECT day, CAST(rnk AS INTEGER) AS rank, window_start, total FROM (
  SELECT CAST(window_start AS DATE) AS day, window_start, ins + outs AS total,
         row_number() OVER (PARTITION BY CAST(window_start AS DATE) ORDER BY ins + outs DESC, window_start) AS rnk
  FROM windows) WHERE rnk <= 3""", WINDOW_COUNTS_CTE)
BUILDING_SHIFT_PEAKS_SQL = stages_sql("""
SELECT building, day, window_start, total FROM (
  SELECT building, CAST(make_timestamp(w * 900000000) AS DATE) AS day, make_timestamp(w * 900000000) AS window_start,
         CAST(count(*) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY building, CAST(make_timestamp(w * 900000000) AS DATE) ORDER BY count(*) DESC, w) AS rn
  FROM (SELECT d.building, epoch_us(v.ts) // 900000000 AS w FROM valid v JOIN doors d ON d.door_id = v.door_id)
  GROUP BY building, w) WHERE rn = 1""")
DOOR_DAILY_USAGE_SQL = stages_sql("""
SELECT door_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE direction = 'IN') AS BIGINT) AS ins,
       CAST(count(*) FILTER (WHERE direction = 'OUT') AS BIGINT) AS outs,
       CAST(count(*) FILTER (WHERE NOT granted) AS BIGINT) AS denied,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS people
FROM decisions GROUP BY door_id, CAST(make_timestamp(epoch_us(ts)) AS DATE)""")
DECISION_QUEUE_SQL = stages_sql("""
SELECT make_timestamp(us // 900000000 * 900000000) AS window_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE start > us) AS BIGINT) AS waited, CAST(sum(start - us) AS BIGINT) AS total_wait_us,
       CAST(max(start - us) AS BIGINT) AS max_wait_us
FROM (SELECT us, k * 50000 + max(us - k * 50000) OVER (ORDER BY k) AS start
      FROM (SELECT epoch_us(ts) AS us, row_number() OVER (ORDER BY ts, event_id) AS k FROM valid))
GROUP BY us // 900000000""")
