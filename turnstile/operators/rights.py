"""Periods in which accounts held staff or superuser rights, and whether those were used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.operators.sequence import with_neighbors

# The right that each flag of an account gives.
RIGHTS = {"is_staff": "staff", "is_superuser": "superuser"}


def rights_periods(history: DataFrame) -> DataFrame:
    """``username``, ``held_right``, ``first_version``, ``granted_at`` and ``ended_at`` of every unbroken time with a right.

    ``history`` holds the versions that ``account_history`` gives. Versions that differ in other values don't split
    a period. A null start means before the history, a null end that the right is still held.
    """
    flags = F.array(*[F.struct(F.lit(right).alias("held_right"), F.coalesce(F.col(flag), F.lit(False)).alias("held")) for flag, right in RIGHTS.items()])
    # The version's number takes the place of time in the sequence helper.
    each = (history.select("username", "version", "valid_from", F.inline(flags)).withColumn("holder", F.struct("username", "held_right"))
            .withColumn("at", F.timestamp_micros(F.col("version").cast("long"))))
    cut = {"time_col": "at", "bucket_us": 1_000_000}
    before = with_neighbors(each, "holder", ["at"], ["held"], **cut)
    turns = before.where(F.coalesce("prev.held", F.lit(False)) != F.col("held")).drop("prev")
    after = with_neighbors(turns, "holder", ["at"], ["valid_from"], prev=False, nxt=True, **cut)
    return after.where("held").select("username", "held_right", F.col("version").alias("first_version"),
                                      F.col("valid_from").alias("granted_at"), F.col("next.valid_from").alias("ended_at"))


def rights_use(periods: DataFrame, logins: DataFrame) -> DataFrame:
    """Add to each period ``logins``, the number of successful logins in it, and ``last_login``.

    ``logins`` are classified as ``login_outcome`` gives them. The periods are broadcast when they are
    small, so an account with most of the logins causes no skew.
    """
    used = logins.where(F.col("status") == 200).select(F.col("user.username").alias("_user"), "ts")
    inside = ((F.col("username") == F.col("_user")) & (F.col("granted_at").isNull() | (F.col("ts") >= F.col("granted_at")))
              & (F.col("ended_at").isNull() | (F.col("ts") < F.col("ended_at"))))
    counted = (used.join(bounded_broadcast(periods), inside).groupBy("username", "held_right", "first_version")
               .agg(F.count(F.lit(1)).alias("logins"), F.max("ts").alias("last_login")))
    return (periods.join(counted, ["username", "held_right", "first_version"], "left")
            .select(*periods.columns, F.coalesce("logins", F.lit(0)).cast("long").alias("logins"), "last_login"))
