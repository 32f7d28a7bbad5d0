"""Consecutive numbers in a global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, order: Column, name: str) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in the order of ``order``.

    Rows are split into ranges, numbered within each, and moved up by the number of
    rows in earlier ranges. The split is checkpointed, so a retry keeps it.
    """
    split = (df.withColumn("_order", order).repartitionByRange("_order")
             .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = split.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy("_order"))
    return (split.withColumn("_inside", inside).join(before, "_range")
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_order", "_range", "_before", "_inside"))
