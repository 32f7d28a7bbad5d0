"""Daily attendance from stays, and the per-employee reports built on it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_DAY, micros

UTC_PLUS_8_US = 8 * 3_600 * 1_000_000


def daily_attendance(stays: DataFrame, offset_us: int = 0) -> DataFrame:
    """First in, last out and time on site per employee and day.

    Closed stays are cut at midnight of a fixed zone ``offset_us`` east of UTC
    (0 for UTC days, ``UTC_PLUS_8_US`` for the sites' local days). Each piece
    is clipped to its day; a zero-length piece (a stay ending exactly at
    midnight) adds nothing. Open stays count for nothing here. The explode
    grows with the days a stay spans, never with the data.
    """
    day = F.lit(MICROS_PER_DAY)
    off = F.lit(offset_us)
    s = micros("entry_ts") + off
    e = micros("exit_ts") + off
    first_day = F.floor(s / day)
    last_day = F.greatest(first_day, F.floor((e - 1) / day))
    pieces = (stays.where(F.col("exit_ts").isNotNull())
              .select("employee_id", s.alias("_s"), e.alias("_e"),
                      F.explode(F.sequence(first_day, last_day)).alias("_d"))
              .select("employee_id", "_d",
                      F.greatest("_s", F.col("_d") * day).alias("_ps"),
                      F.least("_e", (F.col("_d") + 1) * day).alias("_pe"))
              .where(F.col("_pe") > F.col("_ps")))
    return (pieces.groupBy("employee_id", "_d")
            .agg(F.min("_ps").alias("_fi"), F.max("_pe").alias("_lo"),
                 F.sum(F.col("_pe") - F.col("_ps")).alias("onsite_us"))
            .select("employee_id",
                    F.date_from_unix_date(F.col("_d").cast("int")).alias("work_date"),
                    F.timestamp_micros(F.col("_fi") - off).alias("first_in"),
                    F.timestamp_micros(F.col("_lo") - off).alias("last_out"),
                    F.col("onsite_us").cast("bigint").alias("onsite_us")))


def monthly_hours(daily: DataFrame) -> DataFrame:
    """Days present and time on site per employee and calendar month."""
    return (daily.groupBy("employee_id", F.trunc("work_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days_present"),
                 F.sum("onsite_us").cast("bigint").alias("onsite_us")))


def weekly_hours(daily: DataFrame, limit_hours: float | None = None) -> DataFrame:
    """Days present and time on site per employee and week (weeks start on Monday).

    With ``limit_hours`` only the weeks above that many hours are kept, for
    working-time compliance.
    """
    # The first Monday after the date a week earlier is the Monday on or before it.
    week_start = F.next_day(F.date_sub("work_date", 7), "Mon")
    out = (daily.groupBy("employee_id", week_start.alias("week_start"))
           .agg(F.count(F.lit(1)).alias("days_present"), F.sum("onsite_us").cast("bigint").alias("onsite_us")))
    if limit_hours is not None:
        out = out.where(F.col("onsite_us") > F.lit(int(limit_hours * 3_600_000_000)))
    return out


def longest_streak(daily: DataFrame) -> DataFrame:
    """Each employee's longest run of consecutive dates with a daily row.

    Gaps and islands: date minus its rank is constant along a run. The window
    holds at most one row per calendar day per person, so it stays small.
    """
    w = Window.partitionBy("employee_id").orderBy("work_date")
    runs = (daily.select("employee_id", "work_date",
                         F.date_sub("work_date", F.row_number().over(w).cast("int")).alias("_g"))
            .groupBy("employee_id", "_g")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("work_date").alias("_start")))
    best = F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"), F.col("_start")))
    return (runs.groupBy("employee_id").agg(best.alias("b"))
            .select("employee_id", F.col("b._len").cast("int").alias("longest_run"),
                    F.col("b._start").alias("run_start")))


def weekday_dates(start: _dt.date, end: _dt.date) -> Column:
    """An array column of the Monday-to-Friday dates in ``[start, end]``."""
    days = F.sequence(F.lit(start), F.lit(end))
    return F.filter(days, lambda d: F.dayofweek(d).between(2, 6))


def absences(members: DataFrame, accounts: DataFrame, daily: DataFrame,
             start: _dt.date, end: _dt.date) -> DataFrame:
    """Active team members with no daily row on a weekday in ``[start, end]``.

    A member counts from the date their account was created onwards. Each
    member row is expanded to its working dates (a generator, no cross join),
    then days present are removed with an anti join.
    """
    active = accounts.where(F.col("is_active")).select(F.col("id").alias("employee_id"), "date_joined")
    expected = (members.where(F.col("team_id").isNotNull()).select("employee_id", "team_id")
                .join(active, "employee_id")
                .select("employee_id", "team_id", "date_joined",
                        F.explode(weekday_dates(start, end)).alias("work_date"))
                .where(micros("date_joined") < F.unix_date("work_date").cast("bigint") * MICROS_PER_DAY
                       + MICROS_PER_DAY))
    return (expected.join(daily.select("employee_id", "work_date"), ["employee_id", "work_date"], "left_anti")
            .select("work_date", "employee_id", "team_id"))
