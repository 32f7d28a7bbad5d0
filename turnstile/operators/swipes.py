"""Validation and de-duplication of raw badge swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import py_strip

SWIPE_COLUMNS = ["event_id", "employee_id", "ts", "direction", "door_id", "received_at"]

# Reasons a raw swipe is unusable, checked in this order.
REJECT_REASONS = ["missing_event_id", "missing_employee", "bad_timestamp", "bad_direction"]


def swipe_validate(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for a usable row) and normalise ``direction`` to IN/OUT.

    Direction is accepted after removing surrounding white space and ignoring
    case; anything else, NULL included, is ``bad_direction``. ``door_id`` may
    be NULL and unknown badge holders are kept.
    """
    # Most directions are as they should be, and comparing is much quicker than stripping.
    norm = F.when(F.col("direction").isin("IN", "OUT"), F.col("direction")).otherwise(F.upper(py_strip(F.col("direction"))))
    reason = (F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
              .when(F.col("employee_id").isNull(), F.lit("missing_employee"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
              .when(norm.isNull() | ~norm.isin("IN", "OUT"), F.lit("bad_direction")))
    return raw.withColumn("reject_reason", reason).withColumn(
        "direction_norm", F.when(F.col("reject_reason").isNull(), norm))


def swipe_quarantine(validated: DataFrame) -> DataFrame:
    """Every rejected input row, unchanged, with its reason."""
    return validated.where(F.col("reject_reason").isNotNull()).drop("direction_norm")


def swipe_dedup(swipes: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy that landed first.

    An aggregate, not a window, so each task collapses its own copies before
    the shuffle: an event redelivered a billion times still moves one row per
    map task. Ties on ``received_at`` resolve on the other columns, a copy
    with a door preferred to one without, so the result does not depend on
    input order.
    """
    first = F.min(F.struct("received_at", "employee_id", "ts", "direction",
                           F.col("door_id").isNull().alias("no_door"), "door_id")).alias("f")
    return (swipes.groupBy("event_id").agg(first)
            .select("event_id", "f.employee_id", "f.ts", "f.direction", "f.door_id", "f.received_at"))


def swipe_normalize(raw: DataFrame) -> DataFrame:
    """Valid swipes, one per event, with ``direction`` upper-case IN or OUT."""
    # The plain null tests are implied by a NULL reject reason; stated
    # separately they reach the Parquet scan as pushed filters.
    present = (F.col("event_id").isNotNull() & F.col("employee_id").isNotNull() & F.col("ts").isNotNull()
               & F.col("direction").isNotNull())
    valid = (swipe_validate(raw).where(present & F.col("reject_reason").isNull())
             .select("event_id", "employee_id", "ts", F.col("direction_norm").alias("direction"),
                     "door_id", "received_at"))
    return swipe_dedup(valid)


def swipe_outcomes(raw: DataFrame) -> DataFrame:
    """Each raw row with ``outcome``: its reject reason, or ``valid``."""
    return swipe_validate(raw).withColumn("outcome", F.coalesce("reject_reason", F.lit("valid")))
