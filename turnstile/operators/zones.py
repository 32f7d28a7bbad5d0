"""Time in inner zones: who was in which zone when, dwell per day and breaches of the people limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.joins import join_dim
from turnstile.functions.text import py_strip
from turnstile.functions.time import MICROS_PER_DAY, from_micros, micros, utc_date
from turnstile.operators.sequence import with_neighbors

# What moves a person, in the order in which it counts at one instant.
LEFT_SITE, ENTERED_SITE, READ = 0, 1, 2


def zone_reads_valid(raw: DataFrame) -> DataFrame:
    """Usable zone reads, one per ``read_id``, with ``direction`` IN or OUT.

    Copies of a read collapse to the least by time, person and zone, IN before OUT.
    """
    direction = F.upper(py_strip(F.col("direction")))
    usable = (raw.where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull() & F.col("zone_id").isNotNull())
              .withColumn("direction", direction).where(F.col("direction").isin("IN", "OUT")))
    least = F.min(F.struct("ts", "employee_id", "zone_id", "direction")).alias("r")
    return usable.groupBy("read_id").agg(least).select("read_id", "r.*")


def zone_times(stays: DataFrame, reads: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """``employee_id``, ``zone_id``, ``start_us`` and ``end_us`` of every unbroken piece of a closed stay.

    A person enters the site into no zone (null). Each read during the stay puts them into
    its zone or, for an OUT, into none, until the next read or the exit. Reads outside
    closed stays are ignored. Pieces of no length are left out; a repeated IN of the same
    zone gives two adjoining pieces.
    """
    none = F.lit(None).cast("bigint").alias("zone_id")
    closed = stays.where(F.col("exit_ts") > F.col("entry_ts"))
    step = lambda ts, what: closed.select("employee_id", F.col(ts).alias("ts"), F.lit(what).alias("what"),
                                          F.lit(0).cast("bigint").alias("read_id"), none)
    moves = step("entry_ts", ENTERED_SITE).unionByName(step("exit_ts", LEFT_SITE)).unionByName(
        reads.select("employee_id", "ts", F.lit(READ).alias("what"), "read_id",
                     F.when(F.col("direction") == "IN", F.col("zone_id")).alias("zone_id")))
    ctx = with_neighbors(moves, "employee_id", ["ts", "what", "read_id"], [], prev=False, nxt=True,
                         next_match=F.col("what") != READ, busy=busy)
    # The next site event is an exit only for somebody who is on site.
    return (ctx.where((F.col("next_match.what") == LEFT_SITE) & (F.col("next.ts") > F.col("ts")))
            .select("employee_id", "zone_id", micros("ts").alias("start_us"), micros("next.ts").alias("end_us")))


def dwell_by_day(times: DataFrame) -> DataFrame:
    """Microseconds in each zone per person and UTC date; time across midnight is divided."""
    day = F.lit(MICROS_PER_DAY)
    days = F.sequence(F.floor(F.col("start_us") / day), F.floor((F.col("end_us") - 1) / day))
    spent = F.least("end_us", (F.col("d") + 1) * day) - F.greatest("start_us", F.col("d") * day)
    return (times.withColumn("d", F.explode(days))
            .groupBy("employee_id", F.date_from_unix_date(F.col("d").cast("int")).alias("work_date"), "zone_id")
            .agg(F.sum(spent).cast("bigint").alias("dwell_us")))


def limit_breaches(times: DataFrame, zones: DataFrame) -> DataFrame:
    """Every longest period in which a zone holds more people than its ``max_people``.

    Entries and exits of one instant are added up first, so people who change places do not
    split a period. The number inside is a running total within each zone and day plus that
    of the days before, so no zone's history lands in one task.
    """
    limits = zones.where(F.col("max_people").isNotNull()).select("zone_id", "max_people")
    change = F.explode(F.array(F.struct(F.col("start_us").alias("at"), F.lit(1).alias("by")),
                               F.struct(F.col("end_us").alias("at"), F.lit(-1).alias("by"))))
    changes = (times.where(F.col("zone_id").isNotNull()).select("zone_id", change.alias("c"))
               .groupBy("zone_id", from_micros("c.at").alias("ts")).agg(F.sum("c.by").alias("by"))
               .where(F.col("by") != 0).withColumn("day", utc_date("ts")))
    earlier = Window.partitionBy("zone_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (changes.groupBy("zone_id", "day").agg(F.sum("by").alias("by"))
              .select("zone_id", "day", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("before")))
    inside = F.sum("by").over(Window.partitionBy("zone_id", "day").orderBy("ts")) + F.col("before")
    levels = join_dim(changes.join(before, ["zone_id", "day"]).withColumn("inside", inside), limits, "zone_id")
    over = (F.col("inside") > 0) & (F.col("inside") > F.col("max_people"))
    ctx = with_neighbors(levels.select("zone_id", "ts", "inside", over.alias("over")), "zone_id", ["ts"], [],
                         prev=False, next_match=~F.col("over"))
    # All changes of one breach share the instant that ends it.
    return (ctx.where("over").groupBy("zone_id", F.col("next_match.ts").alias("breach_end"))
            .agg(F.min("ts").alias("breach_start"), F.max("inside").cast("bigint").alias("peak"))
            .select("zone_id", "breach_start", "breach_end", "peak"))
