"""Count the greedy longest-match pieces of texts in one pass over each word.

The vocabulary is a trie. Where a match cannot go on, the node's failure link leads to the
node of what is left after its longest pieces are taken off, and the node holds how many
those were. So every byte of a word is read once and no piece is ever built.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import few_at_once

MAX_CACHED_WORDS = 1_000_000


class PieceCounter(dict):
    """Maps a word, as bytes, to the number of its pieces.

    A piece that starts a word starts with a space in the vocabulary. A word that the
    vocabulary cannot spell counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = True
        self.children = children
        self.failure: list[int | None] = [None] * len(children)
        self.popped = [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                rest, popped = self.failure[parent], self.popped[parent]
                while rest is not None and byte not in children[rest]:
                    popped += self.popped[rest]
                    rest = self.failure[rest]
                if rest is not None:
                    self.failure[node], self.popped[node] = children[rest][byte], popped

    def __missing__(self, word: bytes) -> int:
        count = self.count(b" " + word)
        if len(self) < MAX_CACHED_WORDS:
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        children, failure, popped = self.children, self.failure, self.popped
        node, count = 0, 0
        for byte in word:
            while byte not in children[node]:
                count += popped[node]
                node = failure[node]
                if node is None:
                    return 1
            node = children[node][byte]
        while node:
            count += popped[node]
            node = failure[node]
        return 1 if node is None else count


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """The worker's counter for a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as f:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in f if line.strip()])


def piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_pieces`` and ``longest``, the most pieces of one word.

    Words are runs without ASCII white space; null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(vocabulary).__getitem__
        for batch in few_at_once(batches):
            rows = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = list(map(pieces, (text or b"").split()))
                rows.append((len(found), sum(found), max(found, default=0)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in zip(*rows))],
                                                 ["doc_id", "n_words", "n_pieces", "longest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long, longest long")
