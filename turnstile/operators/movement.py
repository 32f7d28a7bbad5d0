"""How people move between doors: paths that many follow, and moves too fast for one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.time import diff_micros, local_date
from turnstile.operators.attendance import UTC_PLUS_8_US
from turnstile.operators.passback import ORDER
from turnstile.operators.sequence import with_neighbors
from turnstile.session import run_dir
from turnstile.sources import write_snapshot


def building_moves(swipes: DataFrame, doors: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Each pair of successive swipes of one person at doors of different buildings, and the time between them.

    Swipes at doors that ``doors`` doesn't list are passed over.
    """
    placed = (swipes.join(bounded_broadcast(doors.select("door_id", "building")), "door_id")
              .select("event_id", "employee_id", "ts", "building"))
    ctx = with_neighbors(placed, "employee_id", ORDER, ["building"], busy=busy)
    return ctx.where(F.col("prev.building") != F.col("building")).select(
        "event_id", "employee_id", F.col("prev.building").alias("from_building"), F.col("building").alias("to_building"),
        diff_micros("ts", F.col("prev.ts")).alias("move_us"))


def impossible_moves(moves: DataFrame, share: float = 0.01, min_moves: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """The moves that only about ``share`` of all moves between the same two buildings are faster than.

    Both directions count together, and pairs of buildings with fewer than ``min_moves`` moves are
    measured by all such pairs together. The limit comes from a mergeable quantile sketch, whose rank is
    off by at most one part in ``accuracy``. ``moves`` is read three times and should be stored.
    """
    pair = [F.least("from_building", "to_building").alias("one"), F.greatest("from_building", "to_building").alias("other")]
    paired = moves.select("*", *pair)
    counted = paired.groupBy("one", "other").agg((F.count(F.lit(1)) < min_moves).alias("rare"))
    group = [F.when(~F.col("rare"), F.col(c)).alias(f"group_{c}") for c in ("one", "other")]
    grouped = paired.join(bounded_broadcast(counted), ["one", "other"]).select(*moves.columns, *group)
    limits = (grouped.groupBy("group_one", "group_other").agg(F.percentile_approx("move_us", share, accuracy).alias("limit"))
              .select(F.col("group_one").alias("limit_one"), F.col("group_other").alias("limit_other"), "limit"))
    same = F.col("group_one").eqNullSafe(F.col("limit_one")) & F.col("group_other").eqNullSafe(F.col("limit_other"))
    return grouped.join(bounded_broadcast(limits), same & (F.col("move_us") <= F.col("limit"))).select(*moves.columns)


def frequent_door_paths(swipes: DataFrame, share_pct: int = 1, min_people: int = 2, offset_us: int = UTC_PLUS_8_US,
                        busy: DataFrame | None = None) -> DataFrame:
    """``path``, ``doors`` and ``people``: the sequences of successive doors that many people follow within a day.

    A path needs ``min_people`` different people and ``share_pct`` percent of all. Paths grow by one door a
    round. A longer path can only be frequent if both it without its last door and it without its
    first are, so each round joins what is left of the round before with itself, swipe to next swipe.
    Those keys are unique: a busy path or badge is spread over all tasks. People are
    counted after each one's repeats have been merged. Rounds end with the longest frequent path.
    """
    spark = swipes.sparkSession
    folder = run_dir(spark, "door_paths")
    doors = swipes.where(F.col("door_id").isNotNull()).select("event_id", "employee_id", "ts", "door_id")
    ctx = with_neighbors(doors, "employee_id", ORDER, ["door_id"], prev=False, nxt=True, busy=busy)
    steps = write_snapshot(ctx.select("event_id", "employee_id", "door_id", F.when(
        local_date("ts", offset_us) == local_date("next.ts", offset_us), F.col("next")).alias("next")), f"{folder}/steps")
    everyone = steps.select("employee_id").distinct().count()
    enough = (F.col("people") >= min_people) & (F.col("people") * 100 >= F.lit(share_pct * everyone))
    walked = steps.where(F.col("next").isNotNull()).select(
        "event_id", "employee_id", "door_id", F.col("next.event_id").alias("next_id"), F.concat_ws(">", "door_id", "next.door_id").alias("path"))
    length, found = 2, []
    while True:
        walked = write_snapshot(walked, f"{folder}/walked-{length}")
        people = walked.groupBy("path", "employee_id").agg(F.lit(1)).groupBy("path").agg(F.count(F.lit(1)).alias("people"))
        frequent = write_snapshot(people.where(enough).select("path", F.lit(length).alias("doors"), "people"), f"{folder}/paths-{length}")
        found.append(f"{folder}/paths-{length}")
        if frequent.isEmpty():
            return spark.read.schema(frequent.schema).parquet(*found)
        kept = walked.join(bounded_broadcast(frequent.select("path")), "path", "left_semi")
        after = kept.select(F.col("event_id").alias("next_id"), F.col("next_id").alias("then_id"), F.col("path").alias("rest"))
        walked = kept.join(after, "next_id").select("event_id", "employee_id", "door_id", "next_id", F.concat_ws(">", "door_id", "rest").alias("path"))
        length += 1
