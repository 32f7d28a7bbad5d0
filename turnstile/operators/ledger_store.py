"""Stored ledgers with a tree of checksums, so that two of them are compared by reading only what differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros
from turnstile.operators.passback import DECISION_COLUMNS
from turnstile.session import run_dir
from turnstile.sources import write_snapshot

LEDGER_SCHEMA = "event_id long, employee_id long, ts timestamp, direction string, door_id int, granted boolean, reason string"


def _hour() -> Column:
    return F.floor(micros("ts") / F.lit(MICROS_PER_HOUR)).alias("hour")


def stored_rows(spark: SparkSession, location: str) -> DataFrame:
    """The rows of a stored ledger, with the ``day`` of their folder."""
    return spark.read.schema(f"{LEDGER_SCHEMA}, day long").parquet(f"{location}/rows")


def store_ledger(ledger: DataFrame, location: str) -> None:
    """Write a decision ledger to ``location``: one folder a day, by time, and a checksum for every hour.

    A checksum adds up the hashes of the rows, so neither their order nor the number of files matters.
    """
    rows = ledger.select(*DECISION_COLUMNS, F.floor(micros("ts") / F.lit(MICROS_PER_DAY)).alias("day"))
    rows.hint("rebalance", "day").sortWithinPartitions("day", "ts").write.partitionBy("day").parquet(f"{location}/rows")
    # Hashing skips nulls, so where they stand is hashed too.
    row_hash = F.xxhash64(*DECISION_COLUMNS, *[F.col(c).isNull() for c in DECISION_COLUMNS])
    hours = (stored_rows(ledger.sparkSession, location).groupBy("day", _hour())
             .agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(20,0)")).alias("checksum")))
    write_snapshot(hours, f"{location}/checksums")


def changed_hours(spark: SparkSession, old: str, new: str) -> DataFrame:
    """``day`` and ``hour`` of the parts in which two stored ledgers differ; only checksums are read."""
    sums = [spark.read.parquet(f"{location}/checksums").select("day", "hour", F.struct("n", "checksum").alias(name))
            for location, name in ((old, "old"), (new, "new"))]
    return sums[0].join(sums[1], ["day", "hour"], "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("day", "hour")


def ledger_difference(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Events that two stored ledgers don't share or decide differently: ``event_id``, ``change``, ``old_reason``, ``new_reason``.

    Folders of days without a difference aren't opened, and of the other days only the hours that differ
    are compared. An event whose time changed is found too, since both of its hours then differ.
    """
    hours = write_snapshot(changed_hours(spark, old, new), run_dir(spark, "changed_hours"))
    # One number for each day, so that the scan leaves out the other folders.
    days = [r.day for r in hours.select("day").distinct().collect()]

    def changed(location: str, name: str) -> DataFrame:
        rows = stored_rows(spark, location).where(F.col("day").isin(days)).withColumn("hour", _hour())
        return (rows.join(bounded_broadcast(hours), ["day", "hour"], "left_semi")
                .select("event_id", F.struct(*DECISION_COLUMNS).alias(name)))

    both = changed(old, "old").join(changed(new, "new"), "event_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    return both.select("event_id", change.alias("change"), F.col("old.reason").alias("old_reason"), F.col("new.reason").alias("new_reason"))
