"""Attendance as it was reported, from what had landed by then, against what is known now.

Two times matter: when a person swiped (``ts``) and when the swipe landed (``received_at``). The
report of a day is drawn up ``delay_us`` after its end, from the swipes landed before that instant.
It can only differ from the final figures where a swipe made before that instant landed after
it, or where a person on site at the end of the day left after it, so only those days of
those people are worked out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, from_micros, micros
from turnstile.operators.attendance import daily_attendance
from turnstile.operators.passback import decide_and_pair

REPORT_DELAY_US = 6 * MICROS_PER_HOUR
FIRST_ID, LAST_ID = -(1 << 63), (1 << 63) - 1


def _day(us: Column) -> Column:
    return F.floor(us / F.lit(MICROS_PER_DAY))


def _days(first: Column, last: Column) -> Column:
    """One row for each day from ``first`` to ``last``, none if that is before ``first``."""
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias("day")


def days_to_check(swipes: DataFrame, stays: DataFrame, delay_us: int = REPORT_DELAY_US) -> DataFrame:
    """``employee_id`` and ``day`` (since 1970) of all attendance that may differ from its report."""
    made, landed = micros("ts"), micros("received_at")
    late = swipes.select("employee_id", _days(_day(made - delay_us), _day(landed - delay_us) - 1))
    open_then = stays.select("employee_id", _days(_day(micros("entry_ts")), _day(micros("exit_ts") - delay_us) - 1))
    return late.unionByName(open_then).distinct()


def reported_attendance(swipes: DataFrame, days: DataFrame, delay_us: int = REPORT_DELAY_US,
                        busy: DataFrame | None = None) -> DataFrame:
    """``employee_id``, ``day``, ``first_in``, ``last_out`` and ``onsite_us`` as reported, for the given ``days``.

    A day's report needs the swipes of that day known by then, whether the last swipe known from
    before it was an IN, and whether any OUT after it was known. The second is a running
    maximum over the days on which swipes first counted, one row per person and day.
    """
    people = swipes.join(days.select("employee_id").distinct(), "employee_id", "left_semi")
    made, landed = micros("ts"), micros("received_at")
    counts_from = F.greatest(_day(made) + 1, _day(landed - delay_us))
    latest = people.groupBy("employee_id", counts_from.alias("day")).agg(F.max(F.struct("ts", "event_id", "direction")).alias("swipe"))
    so_far = Window.partitionBy("employee_id").orderBy("day")
    none = F.lit(None).cast(latest.schema["swipe"].dataType)
    before = (latest.withColumn("asked", F.lit(False)).unionByName(days.select("employee_id", "day", none.alias("swipe"), F.lit(True).alias("asked")))
              .select("employee_id", "day", "asked", F.max("swipe").over(so_far).alias("swipe"))
              .where("asked and swipe.direction = 'IN'"))
    later_out = (people.where(F.col("direction") == "OUT")
                 .select("employee_id", _days(_day(landed - delay_us), _day(made) - 1)).distinct()
                 .join(days, ["employee_id", "day"], "left_semi"))
    known = (people.withColumn("day", _day(made)).where(landed < (F.col("day") + 1) * MICROS_PER_DAY + delay_us)
             .join(days, ["employee_id", "day"], "left_semi"))

    # Each report is a history of its own: who was inside enters at its start, a known later exit ends it.
    report = F.struct("employee_id", "day").alias("employee_id")
    edge = lambda df, day, event_id, direction: df.select(
        F.lit(event_id).alias("event_id"), report, from_micros(day * MICROS_PER_DAY).alias("ts"), F.lit(direction).alias("direction"),
        F.lit(None).cast("int").alias("door_id"))
    history = (known.select("event_id", report, "ts", "direction", F.lit(None).cast("int").alias("door_id"))
               .unionByName(edge(before, F.col("day"), FIRST_ID, "IN"))
               .unionByName(edge(later_out, F.col("day") + 1, LAST_ID, "OUT")))
    if busy is not None:
        busy = days.join(busy, "employee_id", "left_semi").select(report)
    daily = daily_attendance(decide_and_pair(history, busy)[1])
    return daily.select("employee_id.*", "first_in", "last_out", "onsite_us")


def restatements(reported: DataFrame, final: DataFrame, days: DataFrame) -> DataFrame:
    """Each of the ``days`` whose ``reported`` and ``final`` attendance differ: added, removed or changed."""
    row = F.struct("first_in", "last_out", "onsite_us")
    final = final.select("employee_id", F.unix_date("work_date").cast("bigint").alias("day"), row.alias("new"))
    both = (days.join(reported.select("employee_id", "day", row.alias("old")), ["employee_id", "day"], "left")
            .join(final, ["employee_id", "day"], "left"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    return (both.where(~F.col("old").eqNullSafe(F.col("new")))
            .select("employee_id", F.date_from_unix_date(F.col("day").cast("int")).alias("work_date"), change.alias("change"),
                    F.col("old.onsite_us").alias("reported_us"), F.col("new.onsite_us").alias("final_us")))
