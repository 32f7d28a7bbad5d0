"""Neighbours in each badge holder's ordered history, safe under key skew.

A plain ``Window.partitionBy(key)`` sends all rows of one key to one task; a
single badge (a kiosk, a stuck reader) holding a third of all swipes would
then stall the job. Here the window is partitioned by ``(key, bucket)``,
where the bucket is a span of time, and a small second pass over one summary
row per ``(key, bucket)`` carries the context across bucket edges:

1. within each bucket: ``lag`` / ``lead`` / ``row_number``;
2. per bucket: first row, last row and row count (a partial aggregate);
3. per key, over buckets only: the previous bucket's last row, the next
   bucket's first row and the running count of earlier rows;
4. joined back on ``(key, bucket)``; the large side is already partitioned
   that way, so only the summary is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.time import MICROS_PER_DAY, micros

_BUCKET = "_seq_bucket"
MICROS_PER_MINUTE = 60_000_000
# Nobody swipes this often in a day; a badge that does lies on a stuck reader.
BUSY_ROWS_PER_DAY = 10_000


def busy_keys(rows: DataFrame, key: str = "employee_id", time_col: str = "ts",
              more_than: int = BUSY_ROWS_PER_DAY, span_us: int = MICROS_PER_DAY) -> DataFrame:
    """Keys with more than ``more_than`` rows in one span of time.

    Count on the raw table: that reads two columns, needs no de-duplication and
    never gives less than the true number.
    """
    span = F.floor(micros(time_col) / F.lit(span_us)).alias("_span")
    return (rows.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).groupBy(key, span)
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > more_than).select(key).distinct())


def bucket_column(df: DataFrame, key: str, time_col: str, bucket_us: int,
                  busy: DataFrame | None, fine_us: int = MICROS_PER_MINUTE):
    """The bucket of each row: ``bucket_us`` spans, or ``fine_us`` spans for ``busy`` keys.

    Busy keys are few and broadcast after a size check. Each key uses one
    granularity throughout, so bucket numbers stay ordered within a key.
    """
    coarse = F.floor(micros(time_col) / F.lit(bucket_us))
    if busy is None:
        return df.withColumn(_BUCKET, coarse)
    marked = busy.select(key, F.lit(True).alias("_busy"))
    fine = F.floor(micros(time_col) / F.lit(fine_us))
    return (df.join(bounded_broadcast(marked), key, "left")
            .withColumn(_BUCKET, F.when(F.col("_busy"), fine).otherwise(coarse))
            .drop("_busy"))


def with_neighbors(df: DataFrame, key: str, order: list[str], carry: list[str],
                   prev: bool = True, nxt: bool = False, ordinal: bool = False,
                   next_match: Column | None = None,
                   time_col: str = "ts", bucket_us: int = MICROS_PER_DAY,
                   busy: DataFrame | None = None) -> DataFrame:
    """Add ``prev`` / ``next`` struct columns holding ``order + carry`` of the previous /
    next row of the same ``key`` in ``order`` (NULL at the ends), ``ordinal``, the
    1-based position of the row in its key's whole history, and ``next_match``,
    the first later row for which the condition ``next_match`` holds.

    Keys in the table ``busy`` (see ``busy_keys``) are cut into minute buckets instead.

    "First later match" uses a growing frame over the reversed order, which
    Spark evaluates incrementally, never a quadratic unbounded-following frame.
    """
    fields = list(dict.fromkeys(order + carry))
    packed = F.struct(*fields)
    # One explicit exchange feeds both the window and the per-bucket summary,
    # so the input is shuffled (and computed) once. Rows without a key or time
    # have no history and are dropped first; filtering here, below the
    # exchange, keeps both branches identical so the exchange is reused, and
    # the join below then needs no further shuffle of the large side.
    present = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    b = bucket_column(present, key, time_col, bucket_us, busy).repartition(key, _BUCKET)
    w = Window.partitionBy(key, _BUCKET).orderBy(*order)
    cols = []
    if prev:
        cols.append(F.lag(packed).over(w).alias("_in_prev"))
    if nxt:
        cols.append(F.lead(packed).over(w).alias("_in_next"))
    if ordinal:
        cols.append(F.row_number().over(w).alias("_in_pos"))
    if next_match is not None:
        w_rev = (Window.partitionBy(key, _BUCKET).orderBy(*[F.col(o).desc() for o in order])
                 .rowsBetween(Window.unboundedPreceding, -1))
        cols.append(F.last(F.when(next_match, packed), ignorenulls=True).over(w_rev).alias("_in_match"))
    local = b.select("*", *cols)

    # The summary reads every input column, so its projection of the shared
    # exchange is the window branch's and Spark reuses the exchange.
    whole = F.struct(*fields, *[c for c in df.columns if c not in fields])
    aggs = [F.min(whole).alias("_first"), F.max(whole).alias("_last"), F.count(F.lit(1)).alias("_n")]
    if next_match is not None:
        aggs.append(F.min(F.when(next_match, whole)).alias("_first_match"))
    summary = b.groupBy(key, _BUCKET).agg(*aggs)
    w2 = Window.partitionBy(key).orderBy(_BUCKET)
    ctx_cols = []
    if prev:
        ctx_cols.append(F.lag(F.struct(*[F.col("_last")[f].alias(f) for f in fields])).over(w2).alias("_ctx_prev"))
    if nxt:
        ctx_cols.append(F.lead(F.struct(*[F.col("_first")[f].alias(f) for f in fields])).over(w2).alias("_ctx_next"))
    if ordinal:
        ctx_cols.append((F.sum("_n").over(w2) - F.col("_n")).alias("_ctx_before"))
    if next_match is not None:
        w2_rev = (Window.partitionBy(key).orderBy(F.col(_BUCKET).desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
        first_match = F.when(F.col("_first_match").isNotNull(),
                             F.struct(*[F.col("_first_match")[f].alias(f) for f in fields]))
        ctx_cols.append(F.last(first_match, ignorenulls=True).over(w2_rev).alias("_ctx_match"))
    context = summary.select(key, _BUCKET, *ctx_cols)
    joined = local.join(context, [key, _BUCKET], "left")
    out = []
    if prev:
        out.append(F.coalesce("_in_prev", "_ctx_prev").alias("prev"))
    if nxt:
        out.append(F.coalesce("_in_next", "_ctx_next").alias("next"))
    if ordinal:
        out.append((F.col("_in_pos") + F.col("_ctx_before")).alias("ordinal"))
    if next_match is not None:
        out.append(F.coalesce("_in_match", "_ctx_match").alias("next_match"))
    return joined.select(*df.columns, *out)
