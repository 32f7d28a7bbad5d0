"""Swipe traffic over time: windows, peaks, door usage and a weekly forecast.

Windows are epoch-aligned and half-open; empty windows are omitted. All
counts are partial aggregates, so a busy door or a shift-change spike never
concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_DAY, micros, utc_date

WEEK_US = 7 * MICROS_PER_DAY


def traffic_windows(swipes: DataFrame, size: str = "15 minutes", slide: str | None = None) -> DataFrame:
    """IN, OUT and total swipes per window (denied swipes included)."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    return window_counts(swipes.withColumn("w", w))


def window_counts(swipes: DataFrame) -> DataFrame:
    """Counts per window ``w`` that the swipes already carry."""
    return (swipes.groupBy("w")
            .agg(F.count_if(F.col("direction") == "IN").alias("ins"),
                 F.count_if(F.col("direction") == "OUT").alias("outs"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ins", "outs", (F.col("ins") + F.col("outs")).alias("total")))


def traffic_peaks(windows: DataFrame, k: int = 3) -> DataFrame:
    """Each UTC day's ``k`` busiest windows, ties to the earliest start."""
    day = utc_date("window_start")
    w = Window.partitionBy("day").orderBy(F.col("total").desc(), F.col("window_start").asc())
    return (windows.withColumn("day", day).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "window_start", "total"))


def building_peaks(swipes: DataFrame, doors: DataFrame, size: str = "15 minutes") -> DataFrame:
    """For each building and UTC day, the busiest window of swipes at its doors."""
    per = (swipes.join(doors.select("door_id", "building"), "door_id")
           .groupBy("building", F.window("ts", size).alias("w"))
           .agg(F.count(F.lit(1)).alias("total"))
           .select("building", F.col("w.start").alias("window_start"), "total"))
    best = F.max(F.struct(F.col("total"), F.negative(micros("window_start")).alias("_neg"),
                          F.col("window_start")))
    return (per.groupBy("building", utc_date("window_start").alias("day")).agg(best.alias("b"))
            .select("building", "day", F.col("b.window_start").alias("window_start"),
                    F.col("b.total").alias("total")))


def door_daily_usage(decisions: DataFrame) -> DataFrame:
    """Per door and UTC day: entries, exits, denials and distinct people."""
    return (decisions.groupBy("door_id", utc_date("ts").alias("day"))
            .agg(F.count_if(F.col("direction") == "IN").alias("ins"),
                 F.count_if(F.col("direction") == "OUT").alias("outs"),
                 F.count_if(~F.col("granted")).alias("denied"),
                 F.count_distinct("employee_id").alias("people")))


def door_visitor_sketches(swipes: DataFrame, lg_k: int = 12) -> DataFrame:
    """One mergeable HyperLogLog sketch of badge holders per door and UTC day.

    DataSketches HLL keeps small sets as exact coupon lists and switches to
    the estimator only when they grow, so quiet doors are counted exactly.
    The binary sketches can be stored and unioned into weeks or sites later.
    """
    return (swipes.where(F.col("door_id").isNotNull())
            .groupBy("door_id", utc_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("employee_id", lg_k).alias("sketch")))


def approx_door_visitors(swipes: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct people per door and UTC day (about 1.6% relative error at ``lg_k=12``)."""
    return door_visitor_sketches(swipes, lg_k).select(
        "door_id", "day", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_est"))


def ingest_lag_quantiles(swipes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of landing delay (received_at - ts, seconds) per UTC day."""
    lag = (micros("received_at") - micros("ts")) / 1e6
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (swipes.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("day", "events", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s")))


def traffic_forecast(swipes: DataFrame, slot_minutes: int = 15, horizon_start_us: int | None = None) -> DataFrame:
    """Forecast swipes per window for the seven days after the history.

    A seasonal mean: each window of the week is expected to carry its average
    over the times it occurred between the first and the last swipe, quiet ones
    counted as zero. ``weeks_of_history`` says how many times that was. With
    ``horizon_start_us`` the seven days start there, and only earlier swipes are
    used. Windows that never had a swipe are omitted; without swipes there are
    no rows.
    """
    slot_us = slot_minutes * 60 * 1_000_000
    in_week = WEEK_US // slot_us
    src = swipes if horizon_start_us is None else swipes.where(micros("ts") < F.lit(horizon_start_us))
    at = F.floor(micros("ts") / F.lit(slot_us))
    per_slot = (src.select(at.alias("at"), F.pmod(at, F.lit(in_week)).alias("slot"), "direction")
                .groupBy("slot")
                .agg(F.count_if(F.col("direction") == "IN").alias("ins"), F.count_if(F.col("direction") == "OUT").alias("outs"),
                     F.min("at").alias("lo"), F.max("at").alias("hi")))
    # One row for each window of a week, so this window holds a fixed number of rows.
    every = Window.partitionBy(F.lit(0))
    spanned = per_slot.withColumns({"lo": F.min("lo").over(every), "hi": F.max("hi").over(every)})
    upto = lambda end: F.floor((end - F.col("slot")) / F.lit(in_week))
    n = upto(F.col("hi")) - upto(F.col("lo") - 1)
    first = F.col("hi") + 1 if horizon_start_us is None else F.lit(horizon_start_us // slot_us)
    start = (first + F.pmod(F.col("slot") - first, F.lit(in_week))) * F.lit(slot_us)
    return spanned.select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + F.lit(slot_us)).alias("window_end"),
        (F.col("ins") / n).alias("expected_ins"),
        (F.col("outs") / n).alias("expected_outs"),
        ((F.col("ins") + F.col("outs")) / n).alias("expected_total"),
        n.cast("int").alias("weeks_of_history"))
