"""Jobs over badge swipes: cleaning, the decision ledger, presence, audit and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.time import MICROS_PER_HOUR, micros, utc_date, utc_instant
from turnstile.operators import ledger_store, movement, passback, swipes
from turnstile.operators.sequence import with_neighbors
from turnstile.plans.pipeline import Pipeline, stages_sql
from turnstile.session import run_dir
from turnstile.sources import write_snapshot


def swipe_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw swipes, write the quarantine of rejected rows and the clean swipe table.

    Returns the clean table: one row per event, the copy that landed first.
    """
    p = Pipeline(spark, folder)
    out = run_dir(spark, "swipe_clean_load")
    validated = swipes.swipe_validate(p.tables.badge_events)
    write_snapshot(swipes.swipe_quarantine(validated), f"{out}/quarantine")
    valid = (validated.where(F.col("reject_reason").isNull())
             .select("event_id", "employee_id", "ts", F.col("direction_norm").alias("direction"),
                     "door_id", "received_at"))
    return write_snapshot(swipes.swipe_dedup(valid), f"{out}/swipes")


def passback_ledger_build(spark: SparkSession, folder: str) -> DataFrame:
    """Decide every valid swipe and write the decision ledger."""
    p = Pipeline(spark, folder)
    return write_snapshot(p.decisions(), f"{run_dir(spark, 'passback_ledger')}/ledger")


def stay_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay on site: granted entry, the exit that ends it and its length."""
    return Pipeline(spark, folder).stays()


def long_stays(spark: SparkSession, folder: str, hours: int = 16) -> DataFrame:
    """Closed stays longer than ``hours``: forgotten exits or safety concerns."""
    s = Pipeline(spark, folder).stays()
    return (s.where(F.col("duration_us") > hours * 3_600_000_000)
            .select("employee_id", "entry_event_id", "entry_ts", "exit_ts", "duration_us"))


def presence_snapshot(spark: SparkSession, folder: str, at: str = "2026-03-18 04:00") -> DataFrame:
    """Who is inside at ``at`` (UTC), since when and through which door."""
    t = utc_instant(at)
    return passback.presence_snapshot(Pipeline(spark, folder).decisions(upto=t), t)


def emergency_roll_call(spark: SparkSession, folder: str, at: str = "2026-03-18 04:00") -> DataFrame:
    """Evacuation list: everyone inside at ``at`` with the building they entered and their username."""
    p = Pipeline(spark, folder)
    t = utc_instant(at)
    inside = passback.presence_snapshot(p.decisions(upto=t), t)
    doors = bounded_broadcast(p.tables.doors.select(F.col("door_id").alias("entry_door_id"), "building"))
    users = p.tables.auth_users.select(F.col("id").alias("employee_id"), "username")
    return (inside.join(doors, "entry_door_id", "left").join(users, "employee_id", "left")
            .select("employee_id", "username", "inside_since", "entry_door_id", "building"))


def building_occupancy(spark: SparkSession, folder: str, at: str = "2026-03-18 04:00") -> DataFrame:
    """People inside at ``at`` per building they entered, for evacuation marshals.

    Built on the presence snapshot; people whose entry door is missing or not
    in the door table are counted under a NULL building, so the counts add up
    to everyone inside. ``inactive`` counts those whose account is inactive or
    unknown, who may lack a valid badge at the muster point.
    """
    p = Pipeline(spark, folder)
    t = utc_instant(at)
    inside = passback.presence_snapshot(p.decisions(upto=t), t)
    doors = bounded_broadcast(p.tables.doors.select(F.col("door_id").alias("entry_door_id"), "building"))
    users = bounded_broadcast(p.tables.auth_users.select(F.col("id").alias("employee_id"), "is_active"))
    return (inside.join(doors, "entry_door_id", "left").join(users, "employee_id", "left")
            .groupBy("building")
            .agg(F.count(F.lit(1)).alias("inside"),
                 F.count_if(~F.coalesce(F.col("is_active"), F.lit(False))).alias("inactive")))


def audit_trail(spark: SparkSession, folder: str, start: str = "2026-03-09 00:00",
                end: str = "2026-03-16 00:00") -> DataFrame:
    """Ordered movements of every badge holder in ``[start, end)`` with history position,
    previous door and gap since the previous swipe."""
    e = utc_instant(end)
    p = Pipeline(spark, folder)
    return passback.audit_trail(p.valid_swipes().where(F.col("ts") < e), utc_instant(start), e, busy=p.busy_badges())


def audit_summary(spark: SparkSession, folder: str, start: str = "2026-03-09 00:00",
                  end: str = "2026-03-16 00:00") -> DataFrame:
    """Per person: entries, exits, denials and orphan exits in ``[start, end)``."""
    e = utc_instant(end)
    return passback.audit_summary(Pipeline(spark, folder).decisions(before=e), utc_instant(start), e)


def passback_offenders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` people with the most anti-passback denials (a top-k report)."""
    d = Pipeline(spark, folder).decisions()
    counts = (d.where(F.col("reason") == "passback").groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("passbacks")))
    top = counts.orderBy(F.col("passbacks").desc(), F.col("employee_id").asc()).limit(k)
    w = Window.orderBy(F.col("passbacks").desc(), F.col("employee_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "employee_id", "passbacks")


def orphan_exits_by_door(spark: SparkSession, folder: str) -> DataFrame:
    """Per door: exits, exits with no recorded entry and their share (tailgating on the way in)."""
    d = Pipeline(spark, folder).decisions()
    return (d.where((F.col("direction") == "OUT") & F.col("door_id").isNotNull())
            .groupBy("door_id")
            .agg(F.count(F.lit(1)).alias("exits"),
                 F.count_if(F.col("reason") == "orphan_exit").alias("orphan_exits"))
            .withColumn("orphan_share", F.col("orphan_exits") / F.col("exits")))


def tailgating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Exits without an entry, each with the person who entered by the same door within seconds of it."""
    decisions = write_snapshot(Pipeline(spark, folder).decisions(), f"{run_dir(spark, 'tailgating')}/ledger")
    return passback.tailgating_pairs(decisions)


def inactive_account_swipes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid swipes by badges whose account is inactive or does not exist."""
    p = Pipeline(spark, folder)
    users = bounded_broadcast(p.tables.auth_users.select(F.col("id").alias("employee_id"), "is_active"))
    j = p.valid_swipes().join(users, "employee_id", "left")
    issue = (F.when(F.col("is_active").isNull(), F.lit("unknown_account"))
             .when(~F.col("is_active"), F.lit("inactive_account")))
    return (j.select("event_id", "employee_id", "ts", "door_id", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def swipe_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per landing day and validation outcome, with distinct events among them."""
    t = swipes.swipe_outcomes(Pipeline(spark, folder).tables.badge_events)
    return (t.groupBy(utc_date("received_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("input_rows"), F.count_distinct("event_id").alias("events")))


def badge_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each badge's latest valid swipe and whether its account is still active."""
    p = Pipeline(spark, folder)
    last = (p.valid_swipes().groupBy("employee_id")
            .agg(F.max(F.struct("ts", "event_id", "direction", "door_id")).alias("l")))
    users = bounded_broadcast(p.tables.auth_users.select(F.col("id").alias("employee_id"), "is_active"))
    return (last.join(users, "employee_id", "left")
            .select("employee_id", F.col("l.ts").alias("last_ts"), F.col("l.direction").alias("last_direction"),
                    F.col("l.door_id").alias("last_door_id"), "is_active"))


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Number of people inside at the start of every hour of the covered period.

    Each swipe changes its holder's state by -1, 0 or +1 (inside after minus
    inside before); the count at hour H is the running sum of the changes of
    swipes with ts <= H. Changes are summed per hour first, so the running sum
    runs over one row per hour, a number bounded by the calendar.
    """
    p = Pipeline(spark, folder)
    v = p.valid_swipes().select("event_id", "employee_id", "ts", "direction")
    ctx = with_neighbors(v, "employee_id", passback.ORDER, ["direction"], prev=True, busy=p.busy_badges())
    delta = ((F.col("direction") == "IN").cast("int")
             - F.coalesce(F.col("prev.direction") == "IN", F.lit(False)).cast("int"))
    hour = F.lit(MICROS_PER_HOUR)
    # A swipe at ts first counts at the earliest hour start at or after ts;
    # the span runs from the hour holding the first swipe to the one holding the last.
    per_hour = (ctx.select((-F.floor(-micros("ts") / hour)).alias("h"), F.floor(micros("ts") / hour).alias("hf"),
                           delta.alias("d"))
                .groupBy("h").agg(F.sum("d").alias("d"), F.min("hf").alias("lo"), F.max("hf").alias("hi")))
    span = per_hour.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hours.join(per_hour.select("h", "d"), "h", "left")
            .select("h", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("inside"))
            .select(F.timestamp_micros(F.col("h") * hour).alias("hour_start"), "inside"))


def incremental_ledger_update(spark: SparkSession, folder: str, cutoff: str = "2026-03-23 00:00") -> DataFrame:
    """Decide the swipes at or after ``cutoff`` against the ledger of earlier swipes.

    The earlier ledger is built and written first; the new decisions are then
    appended to it without rewriting earlier rows. Returns the new decisions.
    """
    p = Pipeline(spark, folder)
    c = utc_instant(cutoff)
    base = run_dir(spark, "incremental_ledger")
    v = p.stored_valid_swipes(f"{base}/swipes")
    path = f"{base}/ledger"
    ledger = write_snapshot(passback.passback_decide(v.where(F.col("ts") < c), p.busy_badges()), path)
    new = passback.decide_after(ledger, v.where(F.col("ts") >= c), p.busy_badges())
    new.select(*passback.DECISION_COLUMNS).write.mode("append").parquet(path)
    appended = spark.read.schema(ledger.schema).parquet(path)
    return appended.where(F.col("ts") >= c)


def outage_backlog_merge(spark: SparkSession, folder: str, cutoff: str = "2026-03-16 06:30") -> DataFrame:
    """Merge swipes buffered during an outage into the ledger and correct the decisions they change.

    The existing ledger covers swipes landed before ``cutoff``; the backlog is
    swipes landed at or after it but made before it. The corrected ledger is
    written as a new snapshot and returned with each row's previous reason.
    """
    p = Pipeline(spark, folder)
    c = utc_instant(cutoff)
    base = run_dir(spark, "outage_backlog_merge")
    v = p.stored_valid_swipes(f"{base}/swipes")
    ledger = write_snapshot(passback.passback_decide(v.where(F.col("received_at") < c), p.busy_badges()), f"{base}/ledger")
    backlog = v.where((F.col("received_at") >= c) & (F.col("ts") < c))
    merged = passback.backlog_reconcile(ledger, backlog, p.busy_badges())
    out = write_snapshot(merged, f"{base}/ledger_merged")
    return out.select("event_id", "employee_id", "ts", "direction", "granted", "reason", "previous_reason")


def ledger_difference(spark: SparkSession, folder: str, old: str = "2026-03-23 00:00", new: str = "2026-03-24 00:00") -> DataFrame:
    """What a day of newly landed swipes changed in the decision ledger.

    The ledgers of all swipes landed before ``old`` and before ``new`` are stored, then compared
    by their checksums; only the parts that differ are read again.
    """
    p = Pipeline(spark, folder)
    base = run_dir(spark, "ledger_difference")
    v = p.stored_valid_swipes(f"{base}/swipes")
    for name, until in (("old", old), ("new", new)):
        landed = v.where(F.col("received_at") < utc_instant(until))
        ledger_store.store_ledger(passback.passback_decide(landed, p.busy_badges()), f"{base}/{name}")
    return ledger_store.ledger_difference(spark, f"{base}/old", f"{base}/new")


def impossible_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Badges seen at two buildings faster than nearly anyone moves between them: likely shared or copied."""
    p = Pipeline(spark, folder)
    moves = movement.building_moves(p.valid_swipes(), p.tables.doors, p.busy_badges())
    return movement.impossible_moves(write_snapshot(moves, f"{run_dir(spark, 'impossible_moves')}/moves"))


def frequent_door_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of doors that at least 1% of people follow within a day, to plan gates and routes."""
    p = Pipeline(spark, folder)
    return movement.frequent_door_paths(p.valid_swipes(), busy=p.busy_badges())


# Reference SQL (DuckDB dialect) for the access jobs at their default parameters.
FREQUENT_DOOR_PATHS_SQL = stages_sql("""
SELECT array_to_string(path, '>') AS path, CAST(len(path) AS INTEGER) AS doors, CAST(count(DISTINCT employee_id) AS BIGINT) AS people
FROM (SELECT employee_id, unnest(list_transform(range(i + 2, len(walk) + 1), lambda j: walk[i + 1:j])) AS path
      FROM (SELECT employee_id, walk, unnest(range(0, len(walk))) AS i
            FROM (SELECT employee_id, list(door_id ORDER BY ts, event_id) AS walk FROM valid WHERE door_id IS NOT NULL
                  GROUP BY employee_id, (epoch_us(ts) + 28800000000) // 86400000000)))
GROUP BY path HAVING people >= 2 AND people * 100 >= (SELECT count(DISTINCT employee_id) FROM valid WHERE door_id IS NOT NULL)""")
TAILGATING_PAIRS_SQL = stages_sql("""
SELECT exit_event_id, employee_id, door_id, make_timestamp(o) AS exit_ts, entry_event_id, other_employee_id, i - o AS gap_us
FROM (SELECT *, row_number() OVER (PARTITION BY exit_event_id ORDER BY abs(i - o), i, entry_event_id) AS rn
      FROM (SELECT event_id AS exit_event_id, employee_id, door_id, epoch_us(ts) AS o FROM decisions WHERE reason = 'orphan_exit')
      JOIN (SELECT event_id AS entry_event_id, employee_id AS other_employee_id, door_id, epoch_us(ts) AS i
            FROM decisions WHERE direction = 'IN' AND reason = 'ok') USING (door_id)
      WHERE abs(i - o) <= 10000000 AND employee_id <> other_employee_id)
WHERE rn = 1""")


def decide_sql(source: str) -> str:
    """Reference decisions over the swipes of CTE ``source``."""
    return f"""SELECT event_id, employee_id, ts, direction, door_id,
         NOT (direction = 'IN' AND coalesce(prev = 'IN', false)) AS granted,
         CASE WHEN direction = 'IN' AND prev = 'IN' THEN 'passback'
              WHEN direction = 'OUT' AND (prev IS NULL OR prev = 'OUT') THEN 'orphan_exit' ELSE 'ok' END AS reason
  FROM (SELECT *, lag(direction) OVER (PARTITION BY employee_id ORDER BY ts, event_id) AS prev FROM {source})"""


def _at(text: str) -> str:
    return f"TIMESTAMPTZ '{text}:00+00'"


_OPEN_AT_CTE = f"""
upto AS (SELECT * FROM decisions WHERE ts <= {_at('2026-03-18 04:00')}),
open_at AS (
  SELECT employee_id, ts, event_id, door_id FROM (
    SELECT *, count(*) FILTER (WHERE direction = 'OUT')
                OVER (PARTITION BY employee_id ORDER BY ts, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS outs_after
    FROM upto)
  WHERE direction = 'IN' AND reason = 'ok' AND coalesce(outs_after, 0) = 0)
"""
PRESENCE_SNAPSHOT_SQL = stages_sql(
    "SELECT employee_id, make_timestamp(epoch_us(ts)) AS inside_since, event_id AS entry_event_id, "
    "door_id AS entry_door_id FROM open_at", _OPEN_AT_CTE)
EMERGENCY_ROLL_CALL_SQL = stages_sql("""
SELECT o.employee_id, u.username, make_timestamp(epoch_us(o.ts)) AS inside_since, o.door_id AS entry_door_id, d.building
FROM open_at o LEFT JOIN doors d ON d.door_id = o.door_id LEFT JOIN auth_users u ON u.id = o.employee_id""", _OPEN_AT_CTE)
BUILDING_OCCUPANCY_SQL = stages_sql("""
SELECT d.building, CAST(count(*) AS BIGINT) AS inside,
       CAST(count(*) FILTER (WHERE NOT coalesce(u.is_active, false)) AS BIGINT) AS inactive
FROM open_at o LEFT JOIN doors d ON d.door_id = o.door_id LEFT JOIN auth_users u ON u.id = o.employee_id
GROUP BY d.building""", _OPEN_AT_CTE)
_TRAIL_CTE = """
trail AS (
  SELECT *, CAST(row_number() OVER w AS BIGINT) AS seq, lag(door_id) OVER w AS prev_door_id,
         epoch_us(ts) - lag(epoch_us(ts)) OVER w AS gap_us
  FROM decisions WINDOW w AS (PARTITION BY employee_id ORDER BY ts, event_id))
"""
_RANGE = f"ts >= {_at('2026-03-09 00:00')} AND ts < {_at('2026-03-16 00:00')}"
AUDIT_TRAIL_SQL = stages_sql(
    "SELECT event_id, employee_id, make_timestamp(epoch_us(ts)) AS ts, direction, door_id, granted, reason, seq, "
    f"prev_door_id, gap_us FROM trail WHERE {_RANGE}", _TRAIL_CTE)
AUDIT_SUMMARY_SQL = stages_sql(f"""
SELECT employee_id,
       CAST(count(*) FILTER (WHERE direction = 'IN' AND reason = 'ok') AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE direction = 'OUT') AS BIGINT) AS exits,
       CAST(count(*) FILTER (WHERE reason = 'passback') AS BIGINT) AS denials,
       CAST(count(*) FILTER (WHERE reason = 'orphan_exit') AS BIGINT) AS orphan_exits
FROM decisions WHERE {_RANGE} GROUP BY employee_id""")
PASSBACK_OFFENDERS_SQL = stages_sql("""
SELECT CAST(rnk AS INTEGER) AS rank, employee_id, passbacks FROM (
  SELECT employee_id, CAST(count(*) AS BIGINT) AS passbacks,
         row_number() OVER (ORDER BY count(*) DESC, employee_id) AS rnk
  FROM decisions WHERE reason = 'passback' GROUP BY employee_id) WHERE rnk <= 10""")
ORPHAN_EXITS_BY_DOOR_SQL = stages_sql("""
SELECT door_id, CAST(count(*) AS BIGINT) AS exits,
       CAST(count(*) FILTER (WHERE reason = 'orphan_exit') AS BIGINT) AS orphan_exits,
       count(*) FILTER (WHERE reason = 'orphan_exit') / count(*) AS orphan_share
FROM decisions WHERE direction = 'OUT' AND door_id IS NOT NULL GROUP BY door_id""")
INACTIVE_ACCOUNT_SWIPES_SQL = stages_sql("""
SELECT v.event_id, v.employee_id, make_timestamp(epoch_us(v.ts)) AS ts, v.door_id,
       CASE WHEN u.id IS NULL THEN 'unknown_account' ELSE 'inactive_account' END AS issue
FROM valid v LEFT JOIN auth_users u ON u.id = v.employee_id
WHERE u.id IS NULL OR NOT u.is_active""")
SWIPE_REJECT_SUMMARY_SQL = stages_sql("""
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, coalesce(reject_reason, 'valid') AS outcome,
       CAST(count(*) AS BIGINT) AS input_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM raw_checked GROUP BY ALL""")
BADGE_LAST_SEEN_SQL = stages_sql("""
SELECT l.employee_id, make_timestamp(epoch_us(l.ts)) AS last_ts, l.direction AS last_direction,
       l.door_id AS last_door_id, u.is_active
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY ts DESC, event_id DESC) AS rn FROM valid)
      WHERE rn = 1) l
LEFT JOIN auth_users u ON u.id = l.employee_id""")
HOURLY_OCCUPANCY_SQL = stages_sql("""
SELECT make_timestamp(h * 3600000000) AS hour_start, CAST(count(iv.s) AS BIGINT) AS inside
FROM (SELECT unnest(range(min(epoch_us(ts)) // 3600000000, max(epoch_us(ts)) // 3600000000 + 1)) AS h FROM valid) hours
LEFT JOIN (SELECT epoch_us(ts) AS s, direction,
                  lead(epoch_us(ts)) OVER (PARTITION BY employee_id ORDER BY ts, event_id) AS e FROM valid) iv
  ON iv.direction = 'IN' AND iv.s <= h * 3600000000 AND (iv.e IS NULL OR iv.e > h * 3600000000)
GROUP BY h""")
LONG_STAYS_SQL = stages_sql("SELECT employee_id, entry_event_id, entry_ts, exit_ts, duration_us FROM stays "
                            "WHERE duration_us > 57600000000")
INCREMENTAL_LEDGER_SQL = stages_sql(
    "SELECT event_id, employee_id, make_timestamp(epoch_us(ts)) AS ts, direction, door_id, granted, reason "
    f"FROM decisions WHERE ts >= {_at('2026-03-23 00:00')}")
OUTAGE_BACKLOG_MERGE_SQL = stages_sql(f"""
SELECT m.event_id, m.employee_id, make_timestamp(epoch_us(m.ts)) AS ts, m.direction, m.granted, m.reason,
       o.reason AS previous_reason
FROM merged m LEFT JOIN before_outage o ON o.event_id = m.event_id""", f"""
landed AS (SELECT * FROM valid WHERE received_at < {_at('2026-03-16 06:30')}),
combined AS (SELECT * FROM valid WHERE received_at < {_at('2026-03-16 06:30')} OR ts < {_at('2026-03-16 06:30')}),
before_outage AS ({decide_sql('landed')}),
merged AS ({decide_sql('combined')})
""")
LEDGER_DIFFERENCE_SQL = stages_sql("""
SELECT coalesce(o.event_id, n.event_id) AS event_id,
       CASE WHEN o.event_id IS NULL THEN 'added' WHEN n.event_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.reason AS old_reason, n.reason AS new_reason
FROM old_ledger o FULL JOIN new_ledger n ON o.event_id = n.event_id WHERE o.reason IS DISTINCT FROM n.reason""", f"""
old_swipes AS (SELECT * FROM valid WHERE received_at < {_at('2026-03-23 00:00')}),
new_swipes AS (SELECT * FROM valid WHERE received_at < {_at('2026-03-24 00:00')}),
old_ledger AS ({decide_sql('old_swipes')}),
new_ledger AS ({decide_sql('new_swipes')})""")
