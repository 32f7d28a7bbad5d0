"""Fingerprints of improbable features, for telling how much two texts share.

Every window of 64 bytes is ranked by its entropy: the more varied its bytes, the less
likely it occurs elsewhere by chance. The windows that stay the rarest of their
neighbourhood for long are the text's features. They go into a chain of Bloom filters, a
new one after every 160 features. Two texts are as alike as the bits that their filters
share beyond those that chance explains. Short texts have a second chain, of smaller windows,
which tells more about two short texts; a short and a long one are compared by the first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.common import few_at_once

# Bytes in a window, and windows in a neighbourhood.
WINDOW = 64
# Texts of fewer bytes have few such windows and are also cut into smaller ones.
SHORT_TEXT, SHORT_WINDOW = 512, 16
FEATURES_PER_FILTER = 160
FILTER_BITS = 2048
HASHES = 5
# Share of the possible excess over chance that still counts as nothing in common.
NOISE = 0.1

_C = np.arange(WINDOW + 2)
# Count times its logarithm, in whole numbers so that sums do not depend on their order.
SPREAD = np.round(_C * np.log2(np.maximum(_C, 1)) * 2**16).astype(np.int64)
# Odd factors from the fractional bits of the golden ratio.
FACTORS = np.cumsum(np.full(WINDOW // 8, 0x9E3779B97F4A7C15, np.uint64)) | np.uint64(1)


def window_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The rank of every window, lower for higher entropy, from byte counts that slide along."""
    n = len(data)
    order = np.argsort(data, kind="stable")
    key = data[order].astype(np.int64) * (n + 2 * size) + order
    at = np.arange(n)
    ahead, behind = np.empty(n, np.int64), np.empty(n, np.int64)
    ahead[order] = np.searchsorted(key, key + size) - at  # of the same byte in the window that starts here
    behind[order] = at - np.searchsorted(key, key - size)  # and in the window that ends before here
    leaves, enters = ahead[:n - size], behind[size:]
    change = SPREAD[leaves - 1] - SPREAD[leaves] + SPREAD[enters + 1] - SPREAD[enters]
    change[data[:n - size] == data[size:]] = 0
    first = SPREAD[np.bincount(data[:size], minlength=1)].sum()
    return np.concatenate([[first], first + np.cumsum(change)]) >> 14


def feature_starts(data: np.ndarray, size: int) -> np.ndarray:
    """Where windows start that are the rarest of at least a quarter of their neighbourhoods."""
    ranks = window_ranks(data, size)
    best = ranks << 32 | np.arange(len(ranks))
    step = 1
    while step < size and len(best) > step:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    winners = best & 0xFFFFFFFF
    new = np.flatnonzero(np.diff(winners, prepend=-1))
    wins = np.diff(np.append(new, len(winners)))
    often = new[wins >= size // 4]
    return winners[often if len(often) else new]


def filter_chain(data: np.ndarray, size: int) -> str:
    """The filters over the windows of ``size`` bytes, in base64."""
    starts = feature_starts(data, size) if size >= SHORT_WINDOW else [0]
    features = np.lib.stride_tricks.sliding_window_view(data, size)[starts]
    features = np.pad(features, ((0, 0), (0, WINDOW - size)))
    words = np.ascontiguousarray(features).view("<u8")
    h = ((words ^ words >> np.uint64(31)) * FACTORS).sum(1, dtype=np.uint64)
    for shift in (30, 27, 31):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(0xBF58476D1CE4E5B9)
    h = h[np.sort(np.unique(h, return_index=True)[1])]
    filters = np.zeros((-(-len(h) // FEATURES_PER_FILTER), FILTER_BITS), np.uint8)
    row = np.arange(len(h)) // FEATURES_PER_FILTER
    for i in range(HASHES):
        filters[row, (h >> np.uint64(11 * i + 9)) % np.uint64(FILTER_BITS)] = 1
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def fingerprint(text: bytes) -> str:
    """The filters of a text in base64; empty for an empty text.

    In short texts a point and the filters of smaller windows follow. A text shorter than
    any window is one feature.
    """
    if not text:
        return ""
    data = np.frombuffer(text, np.uint8)
    large = filter_chain(data, WINDOW) if len(data) >= WINDOW else ""
    return large if len(data) >= SHORT_TEXT else f"{large}.{filter_chain(data, min(SHORT_WINDOW, len(data)))}"


def likeness(a: str, b: str) -> float:
    """How much two fingerprints share, from 0 to 1, by the best partner of every filter of the shorter chain."""
    if a == b:
        return 1.0
    (a, _, small_a), (b, _, small_b) = a.partition("."), b.partition(".")
    if small_a and small_b:
        a, b = small_a, small_b
    if not a or not b:
        return 0.0
    few, many = sorted((np.frombuffer(base64.b64decode(x), "<u8").reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=len)
    ones, others = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (few, many))
    total = 0.0
    for row, own in zip(few, ones):
        shared = np.bitwise_count(many & row).sum(1, dtype=np.int64)
        most = np.minimum(others, own)
        chance = others * own / FILTER_BITS
        chance += NOISE * (most - chance)
        total += own * max(0.0, float(((shared - chance) / np.maximum(most - chance, 1e-9)).max()))
    return min(1.0, total / float(max(ones.sum(), others.sum())) if len(few) < len(many) else total / float(ones.sum()))


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with each text column in ``columns`` replaced by its fingerprint under the new name.

    Null is empty. Texts that a few hundred rows hold more than once are read once.
    """
    kept = [f for f in df.schema if f.name not in columns]
    schema = T.StructType([*kept, *(T.StructField(new, T.StringType()) for new in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            texts = [batch.column(c).cast(pa.binary()).to_pylist() for c in columns]
            known = {t: fingerprint(t or b"") for t in dict.fromkeys(chain(*texts))}
            prints = [pa.array([known[t] for t in column], pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *prints], schema.names)

    return df.mapInArrow(run, schema)


def likeness_of(a: str, b: str) -> Column:
    """The likeness of two columns of fingerprints."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return F.pandas_udf(compare, "double")(a, b)
