"""Waiting times at one access service that answers all doors one request at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import micros
from turnstile.session import run_dir
from turnstile.sources import write_snapshot

SERVICE_US = 50_000


def queue_waits(swipes: DataFrame, service_us: int = SERVICE_US) -> DataFrame:
    """``ts`` and ``wait_us`` of every swipe, answered in the order of time and event id.

    The k-th request starts at the greatest of ``arrival[j] + (k - j) * service`` over all requests j up to
    it, so the queue needs no replay one by one: it is a running maximum of ``arrival[j] - j * service``.
    Requests are split into ranges of about equal size, whatever their times. Only one row of each range
    is carried on to the later ones. The split is stored, so that a retry keeps it.
    """
    split = write_snapshot(swipes.select("ts", "event_id").repartitionByRange("ts", "event_id").withColumn("part", F.spark_partition_id()),
                           run_dir(swipes.sparkSession, "queue"))
    order = Window.partitionBy("part").orderBy("ts", "event_id")
    placed = split.withColumn("k", F.row_number().over(order).cast("bigint") - 1).withColumn("slack", micros("ts") - F.col("k") * F.lit(service_us))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("slack").alias("slack"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), "slack")
              .select("part", "before", F.max(F.col("slack") - F.col("before") * F.lit(service_us)).over(earlier).alias("carried")))
    start = (F.greatest(F.max("slack").over(order) - F.col("before") * F.lit(service_us), "carried")
             + (F.col("before") + F.col("k")) * F.lit(service_us))
    return placed.join(F.broadcast(before), "part").select("ts", (start - micros("ts")).alias("wait_us"))


def waits_by_window(waits: DataFrame, size: str = "15 minutes") -> DataFrame:
    """Requests, how many had to wait, and their total and longest wait, by the window of arrival."""
    return (waits.groupBy(F.window("ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("wait_us") > 0).alias("waited"),
                 F.sum("wait_us").alias("total_wait_us"), F.max("wait_us").alias("max_wait_us"))
            .select(F.col("w.start").alias("window_start"), "requests", "waited", "total_wait_us", "max_wait_us"))
