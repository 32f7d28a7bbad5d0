"""Pack token sequences of fixed length with as few of them as possible.

The plan is made on counts by length, not on documents: there are at most as many
lengths as a sequence holds tokens. Each pattern starts from the longest piece left. Its
gap is filled exactly by one, two or three lengths whose sum is looked up in an index of
single lengths and pair sums, as often as the counts allow. Where no combination fits, the
longest piece that still fits goes in and the search goes on for the smaller gap.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import few_at_once, running_total, stored
from turnstile.llm.tokens import encoder

CAPACITY = 4096


class LengthIndex:
    """Which lengths are left, how many of each, and which sums two of them make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._pair_sums = None

    def take(self, lengths: list[int], times: int) -> None:
        for length, uses in Counter(lengths).items():
            self.counts[length] -= uses * times
            if self.counts[length] == 0:
                self._pair_sums = None

    def pair_sums(self) -> np.ndarray:
        if self._pair_sums is None:
            spectrum = np.fft.rfft(self.counts > 0, 2 * len(self.counts))
            self._pair_sums = np.fft.irfft(spectrum * spectrum)[:len(self.counts)] > 0.5
        return self._pair_sums

    def allows(self, lengths: list[int]) -> bool:
        return all(self.counts[length] >= uses for length, uses in Counter(lengths).items())

    def pair(self, total: int, used: list[int]) -> list[int] | None:
        low = np.arange(1, total // 2 + 1)
        for a in low[(self.counts[low] > 0) & (self.counts[total - low] > 0)]:
            if self.allows([*used, int(a), total - int(a)]):
                return [total - int(a), int(a)]
        return None

    def exactly(self, gap: int, used: list[int]) -> list[int] | None:
        """One, two or three lengths with the sum ``gap``, on top of those in use."""
        if self.allows([*used, gap]):
            return [gap]
        if self.pair_sums()[gap] and (found := self.pair(gap, used)):
            return found
        first = np.arange(gap - 2, 0, -1)
        for a in first[(self.counts[first] > 0) & self.pair_sums()[gap - first]]:
            if found := self.pair(gap - int(a), [*used, int(a)]):
                return [int(a), *found]
        return None


def plan_patterns(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each. ``counts[n]`` pieces have length n."""
    left = LengthIndex(counts.astype(np.int64).copy())
    patterns = []
    while len(lengths := np.flatnonzero(left.counts)):
        pattern = [int(lengths[-1])]
        gap = capacity - pattern[0]
        while gap:
            if found := left.exactly(gap, pattern):
                pattern += found
                break
            spare = left.counts[:gap + 1].copy()
            for length in pattern:
                if length <= gap:
                    spare[length] -= 1
            fits = np.flatnonzero(spare > 0)
            if not len(fits):
                break
            pattern.append(int(fits[-1]))
            gap -= pattern[-1]
        times = int(min(left.counts[length] // uses for length, uses in Counter(pattern).items()))
        left.take(pattern, times)
        patterns.append((pattern, times))
    return patterns


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of ``doc_id``, ``piece`` and ``length``.

    Pieces of one length are numbered in the order of a hash and take the places
    of that length in turn, so no piece passes through the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    slots: dict[int, list[tuple[int, int, int]]] = {}  # by length: number of pieces, first sequence, offset
    sequence = 0
    for pattern, times in plan_patterns(counts, capacity):
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((times, sequence, offset))
            offset += length
        sequence += times
    rows = [(length << 40, *x) for length in sorted(slots) for x in slots[length]]
    base, times, first, offsets = (np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 4
    # Where each run of places starts, as length * 2^40 + number of the piece.
    before = np.cumsum(times) - times
    new = np.concatenate([[True], base[1:] != base[:-1]]) if len(base) else np.zeros(0, bool)
    starts = base + before - np.repeat(before[new], np.diff(np.append(np.flatnonzero(new), len(base))))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 40) + number.to_numpy(np.int64)
        at = np.searchsorted(starts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": first[at] + key - starts[at], "offset": offsets[at]})

    keyed = pieces.withColumns({"_hash": F.xxhash64("doc_id", "piece"), "_one": F.lit(1)})
    numbered = running_total(keyed, ["length"], "_hash", ["doc_id", "piece"], "_one", "_number")
    return (numbered.withColumn("_seat", seat("length", "_number"))
            .select(*pieces.columns, "_seat.sequence_id", "_seat.offset"))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of each document and ``end_id``, cut only where they exceed ``capacity``.

    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of the
    piece's ids as 32-bit integers. A null text is empty.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in few_at_once(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there."""
    return place(stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
