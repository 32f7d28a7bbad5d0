"""A compressed file of token ids that answers questions without being unpacked.

The ids of one shard are kept as a wavelet matrix: one plane of bits per binary
digit, highest first, where each plane holds the ids in the order left by a stable
partition on the digits above it. Counts of ones before each block give rank and
select, and with them the token at any place, how often a token occurs before a
place, and where it occurs, each by reading a few small blocks. Planes are cut into
blocks that are compressed one by one.

Layout: magic, length of the header, the header as JSON, then the sections that it
lists: document ids, document ends, and for each plane its block offsets, counts of
ones and blocks.
"""

from __future__ import annotations

import json

import numpy as np
import zstandard

MAGIC = b"TOKWM001"
BLOCK_BYTES = 8192
BLOCK_BITS = BLOCK_BYTES * 8


def encode_shard(tokens: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray) -> bytes:
    """The file of one shard. ``doc_ends`` counts the tokens up to each document's end."""
    levels = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
    left = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
    squeeze = zstandard.ZstdCompressor(level=1).compress
    sections = [doc_ids.astype("<i8").tobytes(), doc_ends.astype("<i8").tobytes()]
    zeros = []
    for level in reversed(range(levels)):
        ones = (left >> level & 1).astype(bool)
        packed = np.packbits(ones, bitorder="little")
        raw = packed.tobytes()
        blocks = []
        for at in range(0, len(raw), BLOCK_BYTES):
            block = raw[at:at + BLOCK_BYTES]
            small = squeeze(block)
            blocks.append(small if len(small) < len(block) else block)
        offsets = np.cumsum([0, *map(len, blocks)], dtype="<i8")
        counts = np.add.reduceat(np.bitwise_count(packed), range(0, len(packed), BLOCK_BYTES), dtype="i8") if blocks else []
        before = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        sections += [offsets.tobytes(), before.tobytes(), b"".join(blocks)]
        zeros.append(len(left) - int(before[-1]))
        left = np.concatenate([left[~ones], left[ones]])
    header = json.dumps({"tokens": len(tokens), "levels": levels, "zeros": zeros,
                         "sections": list(map(len, sections))}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *sections])


class TokenShard:
    """Reads a shard's file; ``data`` may be bytes or a memory map."""

    def __init__(self, data):
        self.data = memoryview(data)
        if bytes(self.data[:8]) != MAGIC:
            raise ValueError("not a token shard")
        start = 12 + int.from_bytes(self.data[8:12], "little")
        head = json.loads(bytes(self.data[12:start]))
        self.n, self.levels, self.zeros = head["tokens"], head["levels"], head["zeros"]
        at = np.cumsum([start, *head["sections"]])
        parts = [self.data[a:b] for a, b in zip(at, at[1:])]
        self.doc_ids, self.doc_ends = (np.frombuffer(p, "<i8") for p in parts[:2])
        self.planes = [(np.frombuffer(parts[i], "<i8"), np.frombuffer(parts[i + 1], "<i8"), parts[i + 2])
                       for i in range(2, len(parts), 3)]
        self.expand = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return self.n

    def _block(self, plane: int, i: int) -> np.ndarray:
        offsets, _, blocks = self.planes[plane]
        raw = blocks[offsets[i]:offsets[i + 1]]
        whole = min(BLOCK_BYTES, (self.n + 7) // 8 - i * BLOCK_BYTES)
        return np.frombuffer(raw if len(raw) == whole else self.expand(raw, max_output_size=whole), np.uint8)

    def _bits(self, plane: int, i: int) -> np.ndarray:
        return np.unpackbits(self._block(plane, i), bitorder="little")

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before place ``at``."""
        i, rest = divmod(at, BLOCK_BITS)
        before = int(self.planes[plane][1][i])
        return before + int(self._bits(plane, i)[:rest].sum()) if rest else before

    def _place(self, plane: int, bit: int, k: int) -> int:
        """Place of the ``k``-th (from 0) ``bit`` of a plane."""
        before = self.planes[plane][1]
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.n) - before
        i = int(np.searchsorted(before, k, side="right")) - 1
        return i * BLOCK_BITS + int(np.flatnonzero(self._bits(plane, i) == bit)[k - before[i]])

    def token(self, at: int) -> int:
        """The token at a place."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for plane in range(self.levels):
            bit = int(self._bits(plane, at // BLOCK_BITS)[at % BLOCK_BITS])
            ones = self._ones(plane, at)
            at = self.zeros[plane] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _run(self, token: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences before ``stop`` lie below the last plane."""
        start = 0
        if token >> self.levels:
            return 0, 0
        for plane in range(self.levels):
            low, high = self._ones(plane, start), self._ones(plane, stop)
            if token >> self.levels - 1 - plane & 1:
                start, stop = self.zeros[plane] + low, self.zeros[plane] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """How often a token occurs, before place ``stop`` if given."""
        start, end = self._run(token, self.n if stop is None else stop)
        return end - start

    def find(self, token: int, k: int = 0) -> int:
        """Place of the token's ``k``-th occurrence, from 0."""
        start, stop = self._run(token, self.n)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for plane in reversed(range(self.levels)):
            bit = token >> self.levels - 1 - plane & 1
            at = self._place(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """All tokens in order, by undoing the partitions from the last plane up."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        values = np.zeros(self.n, kind)
        for plane in reversed(range(self.levels)):
            n_blocks = len(self.planes[plane][0]) - 1
            packed = np.concatenate([self._block(plane, i) for i in range(n_blocks)]) if n_blocks else np.zeros(0, np.uint8)
            ones = np.unpackbits(packed, count=self.n, bitorder="little").astype(bool)
            up = np.empty_like(values)
            up[~ones] = values[:self.zeros[plane]]
            up[ones] = values[self.zeros[plane]:] | kind(1 << self.levels - 1 - plane)
            values = up
        return values
