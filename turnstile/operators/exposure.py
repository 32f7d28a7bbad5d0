"""Who a contamination in one inner zone may have reached, from person to person, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_HOUR, from_micros
from turnstile.operators.sequence import with_neighbors
from turnstile.session import run_dir
from turnstile.sources import write_snapshot

MICROS_TOGETHER = 15 * 60_000_000


def zone_visits(times: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """``employee_id``, ``zone_id``, ``start_us`` and ``end_us`` of every unbroken visit to a zone.

    ``times`` are the pieces of ``zone_times``; those of one zone that adjoin become one visit.
    """
    pieces = times.where(F.col("zone_id").isNotNull()).withColumn("ts", from_micros("start_us"))
    ctx = with_neighbors(pieces, "employee_id", ["ts"], ["zone_id", "start_us", "end_us"], nxt=True, busy=busy)
    same = lambda other: F.coalesce(F.col(f"{other}.zone_id") == F.col("zone_id"), F.lit(False))
    first = ~(same("prev") & (F.col("prev.end_us") == F.col("start_us")))
    last = ~(same("next") & (F.col("next.start_us") == F.col("end_us")))
    # Of a visit only its first and last piece are left, so the one after a first piece ends it.
    ends = (ctx.select(*pieces.columns, first.alias("first"), last.alias("last")).where(F.col("first") | F.col("last")))
    ctx = with_neighbors(ends, "employee_id", ["ts"], ["end_us"], prev=False, nxt=True, busy=busy)
    return ctx.where("first").select("employee_id", "zone_id", "start_us",
                                     F.when(F.col("last"), F.col("end_us")).otherwise(F.col("next.end_us")).alias("end_us"))


def _slots(visits: DataFrame, together_us: int, slot_us: int) -> DataFrame:
    """Visits cut at the edges of time slots; each part keeps the end of its visit, ``end_us``.

    Parts from which less than ``together_us`` is left can neither expose nor be exposed.
    """
    first, last = F.floor(F.col("start_us") / slot_us), F.floor((F.col("end_us") - together_us) / slot_us)
    return (visits.where(F.col("end_us") - F.col("start_us") >= together_us)
            .withColumn("slot", F.explode(F.sequence(first, last)))
            .select("employee_id", "zone_id", "slot", F.greatest("start_us", F.col("slot") * slot_us).alias("at_us"), "end_us"))


def _reached(parts: DataFrame, carriers: DataFrame, together_us: int, slot_us: int) -> DataFrame:
    """The earliest ``exposed_us`` of everyone who spent ``together_us`` in a zone with a carrier.

    No pairs of people are formed. Whoever is in a zone at some instant is exposed by the
    carrier already there who stays longest, or else by the next one to come who stays long
    enough. Both are running extremes over the zone's people in the order of time.
    """
    since = F.greatest("at_us", "exposed_us")
    carrying = (parts.join(carriers, "employee_id").withColumn("since", since)
                .where((F.col("end_us") - F.col("since") >= together_us) & (F.col("since") < (F.col("slot") + 1) * slot_us))
                .select("zone_id", "slot", F.col("since").alias("at_us"), F.col("end_us").alias("stays_until"), F.col("since").alias("comes_at")))
    none = F.lit(None).cast("bigint")
    met = parts.join(carrying.select("zone_id", "slot").distinct(), ["zone_id", "slot"], "left_semi")
    both = (met.withColumns({"stays_until": none, "comes_at": none})
            .unionByName(carrying.withColumns({"employee_id": none, "end_us": none})))
    slot = Window.partitionBy("zone_id", "slot")
    present = F.max("stays_until").over(slot.orderBy("at_us"))
    coming = F.min("comes_at").over(slot.orderBy(F.col("at_us").desc()))
    soonest = F.least(F.when(present >= F.col("at_us") + together_us, F.col("at_us") + together_us),
                      F.when(coming + together_us <= F.col("end_us"), coming + together_us))
    return (both.select("employee_id", soonest.alias("exposed_us")).where(F.col("employee_id").isNotNull() & F.col("exposed_us").isNotNull())
            .groupBy("employee_id").agg(F.min("exposed_us").alias("exposed_us")))


def exposure_trace(visits: DataFrame, source: Column, from_us: int, to_us: int,
                   together_us: int = MICROS_TOGETHER, slot_us: int = MICROS_PER_HOUR) -> DataFrame:
    """``employee_id`` and ``exposed_at``, the earliest instant at which each person was exposed.

    Everyone in a zone for which ``source`` holds, at any time from ``from_us`` up to ``to_us``, is exposed
    from their first moment there. Whoever then spends ``together_us`` in any zone with an
    exposed person is exposed at the end of that time, and so on. Each round looks only at the
    people whose time became known or earlier in the round before, until there are none. A
    zone's people are compared within slots of ``slot_us``, so a crowded zone is spread over
    many tasks. Every round is stored, and a lost executor costs its tasks alone.
    """
    folder = run_dir(visits.sparkSession, "exposure")
    visits = write_snapshot(visits, f"{folder}/visits")
    parts = write_snapshot(_slots(visits, together_us, slot_us), f"{folder}/parts")
    there = visits.where(source & (F.col("start_us") < to_us) & (F.col("end_us") > from_us))
    known = fresh = write_snapshot(there.groupBy("employee_id").agg(F.min(F.greatest("start_us", F.lit(from_us))).alias("exposed_us")),
                                   f"{folder}/known-0")
    step = 0
    while not fresh.isEmpty():
        step += 1
        reached = _reached(parts, fresh, together_us, slot_us).join(known.withColumnRenamed("exposed_us", "before"), "employee_id", "left")
        fresh = write_snapshot(reached.where(F.col("before").isNull() | (F.col("exposed_us") < F.col("before"))).drop("before"),
                               f"{folder}/fresh-{step}")
        known = write_snapshot(known.unionByName(fresh).groupBy("employee_id").agg(F.min("exposed_us").alias("exposed_us")),
                               f"{folder}/known-{step}")
    return known.select("employee_id", from_micros("exposed_us").alias("exposed_at"))
