"""Joins against dimension tables with a checked broadcast.

A side is broadcast only after measuring it: if it holds at most ``max_rows``
rows and ``MAX_BROADCAST_BYTES`` it is shipped to every task and the large side is not shuffled; beyond
that the join falls back to a shuffle join, where adaptive execution splits
skewed partitions of the large side (one hot badge or hot account).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# About 2M narrow dimension rows stay well under the default 8 GB broadcast limit.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 8 for a fixed-size value, else the length of its text."""
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType)
    sizes = [F.lit(8) if isinstance(f.dataType, fixed) else F.coalesce(F.octet_length(df[f.name].cast("string")), F.lit(0))
             for f in df.schema]
    return reduce(add, sizes)


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it is small enough in rows and bytes, else ``dim`` unchanged."""
    n, size = dim.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(dim)), F.lit(0))).first()
    return F.broadcast(dim) if n <= max_rows and size <= MAX_BROADCAST_BYTES else dim


def join_dim(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
             max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a large ``fact`` side with a dimension, broadcasting the dimension when small."""
    return fact.join(bounded_broadcast(dim, max_rows), on, how)
