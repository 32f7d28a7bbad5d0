"""Helpers shared by the corpus operators: tables, id order and running totals."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.session import run_dir
from turnstile.sources.tables import write_snapshot

ROWS_PER_BUCKET = 10_000
TEXTS_AT_ONCE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so that later steps
    and retries start from stored rows."""
    return write_snapshot(df, run_dir(df.sparkSession, job))


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds few texts as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def running_total(df: DataFrame, groups: list[str], order: str, ties: list[str], value: str, name: str,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``order`` must be a column of evenly spread 64-bit hashes. Its top bits cut
    every group into buckets of about ``rows_per_bucket`` rows, each summed on
    its own, so a group holding most rows is spread over many tasks. Only one
    row per bucket is ordered across a whole group. ``df`` is read three times
    and should be a stored table; ``groups`` must not be null.
    """
    bits = max(0, math.ceil(math.log2(max(df.count(), 1) / rows_per_bucket)))
    bucket = F.shiftright(F.col(order), 64 - bits) if bits else F.lit(0).cast("long")
    df = df.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(before, keys)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_before", "_inside"))


def id_ranges(df: DataFrame, id_col: str, rows_per_range: int) -> list[int]:
    """Ids that cut ``df`` into ranges of about ``rows_per_range`` rows.

    Every cut is an id of the table, so it is the first id of its range. Only
    the id column is read.
    """
    n = df.count()
    k = math.ceil(n / rows_per_range)
    if k < 2:
        return []
    fractions = [i / k for i in range(1, k)]
    cuts = df.agg(F.percentile_approx(id_col, fractions, max(10_000, 20 * k))).first()[0]
    return sorted(set(cuts or []))


def range_number(cuts: list[int]):
    """A column function: the number of the range that an id falls in. Null ids come first."""
    at = np.array(cuts, dtype="int64")

    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(at, ids.to_numpy(), side="right"))

    return lambda ids: number(F.coalesce(ids.cast("long"), F.lit(-(2**63))))
