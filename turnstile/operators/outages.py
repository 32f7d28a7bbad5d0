"""Doors that fell silent: the stretch in which each one's swipes most clearly failed to arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import from_micros, micros
from turnstile.operators.traffic import WEEK_US

WINDOW_US = 15 * 60_000_000


def window_scores(swipes: DataFrame, from_us: int, weeks: int, window_us: int = WINDOW_US) -> DataFrame:
    """``door_id``, ``at`` (the window's number), ``received``, ``usual`` and ``score`` of each window.

    The usual number is the median of what landed in the same window of each of ``weeks`` weeks, an odd
    number. The score is above 0 where less than half of it arrived. Windows of the week in which a door
    never had a swipe have no rows; their score would be 0.
    """
    per_week = WEEK_US // window_us
    counted = (swipes.where(F.col("door_id").isNotNull())
               .groupBy("door_id", F.floor((micros("received_at") - F.lit(from_us)) / F.lit(window_us)).alias("at"))
               .agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("at").between(0, weeks * per_week - 1)))
    week = F.floor(F.col("at") / F.lit(per_week))
    each = F.array(*[F.coalesce(F.sum(F.when(week == k, F.col("n"))), F.lit(0)) for k in range(weeks)])
    slots = counted.groupBy("door_id", (F.col("at") % per_week).alias("slot")).agg(each.alias("each"))
    return (slots.select("door_id", "slot", F.array_sort("each")[weeks // 2].alias("usual"), F.posexplode("each").alias("week", "received"))
            .select("door_id", (F.col("week") * F.lit(per_week) + F.col("slot")).alias("at"), "received", "usual",
                    (F.col("usual") - 2 * F.col("received")).alias("score")))


def silent_doors(swipes: DataFrame, from_us: int, weeks: int = 5, window_us: int = WINDOW_US) -> DataFrame:
    """For each door the unbroken stretch of windows with the greatest total score, if any is above 0.

    Of equal stretches the shortest counts, then the earliest. The best stretch that ends at a window
    starts where the total of all earlier scores was least, so running totals find it. A door
    has a fixed number of windows, however many swipes it gets.
    """
    door = Window.partitionBy("door_id").orderBy("at")
    upto = door.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = window_scores(swipes, from_us, weeks, window_us).select(
        "door_id", "at", *[F.sum(c).over(upto).alias(f"{c}_upto") for c in ("score", "received", "usual")],
        *[F.col(c) for c in ("score", "received", "usual")])
    before = F.struct((F.col("score_upto") - F.col("score")).alias("score"), F.negative("at").alias("latest"),
                      (F.col("received_upto") - F.col("received")).alias("received"), (F.col("usual_upto") - F.col("usual")).alias("usual"))
    ends = totals.withColumn("before", before).withColumn("start", F.min("before").over(upto))
    stretch = F.struct((F.col("score_upto") - F.col("start.score")).alias("score"),
                       F.negative(F.col("at") + F.col("start.latest")).alias("shortest"), F.negative("at").alias("earliest"),
                       (F.col("received_upto") - F.col("start.received")).alias("received"),
                       (F.col("usual_upto") - F.col("start.usual")).alias("usual"))
    best = ends.groupBy("door_id").agg(F.max(stretch).alias("best")).where(F.col("best.score") > 0)
    last = F.negative("best.earliest")
    return best.select("door_id", from_micros(F.lit(from_us) + (last + F.col("best.shortest")) * F.lit(window_us)).alias("silent_from"),
                       from_micros(F.lit(from_us) + (last + 1) * F.lit(window_us)).alias("silent_to"), "best.received", "best.usual")
