"""Rank documents for queries by their words, over an index in strata of equal length.

A term counts for more the rarer it is and the oftener it occurs, and for less the longer the
document is. Length enters as one small whole number, so documents fall into strata that share
it. There, what a term adds depends on how often it occurs alone, and is worked out once. The
most that a stratum can reach for a query decides when it is visited and whether at all. Each task
indexes a part of the documents and searches it for all queries; the best of all parts are ranked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import few_at_once, stored

BEST = 10
# Queries of one pass over the documents; the workers hold their terms.
QUERIES_AT_ONCE = 5_000
DOCS_AT_ONCE = 20_000
# Documents of the first visit of a part; every further one takes twice as many.
FIRST_VISIT = 64
# Terms are runs of ASCII letters and digits and of all other characters from 128 on; only A-Z change.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_TERMS).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n``, the terms of the document, and which of ``vocabulary`` occur in it (``ids``) how often (``tfs``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            sizes, ids, tfs = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                ids.append(list(found))
                tfs.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))],
                ["doc_id", "n", "ids", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, ids array<int>, tfs array<int>")


def documents_with(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms occurs. Every task counts its own documents first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("ids").flatten().to_numpy(zero_copy_only=False), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["id", "df"])

    df = np.zeros(size, np.int64)
    for r in counted.select("ids").mapInArrow(run, "id int, df long").groupBy("id").agg(F.sum("df").alias("df")).collect():
        df[r.id] = r.df
    return df


class StratifiedIndex:
    """Postings of some documents, ordered by stratum (equal ``m``), term and occurrences."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, ids: np.ndarray, tfs: np.ndarray, per_doc: np.ndarray, size: int):
        self.doc_ids, self.size = doc_ids, size
        self.m, stratum = np.unique(m, return_inverse=True)
        self.docs_in = np.bincount(stratum)
        doc = np.repeat(np.arange(len(m)), per_doc)
        key = stratum[doc] * size + ids
        order = np.lexsort((tfs, key))
        self.doc, key, tfs = doc[order], key[order], tfs[order].astype(np.int64)
        new = np.append(True, (key[1:] != key[:-1]) | (tfs[1:] != tfs[:-1])) if len(key) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        once = 1_000_000_000 * tfs[first] // (1000 * tfs[first] + 8 * self.m[key[first] // size])
        self.impact = np.repeat(once, np.diff(np.append(first, len(key))))
        # The lists of one term in one stratum; the last posting has the greatest impact.
        self.start = first[np.append(True, key[first][1:] != key[first][:-1])] if len(key) else first
        self.end = np.append(self.start[1:], len(key))[:len(self.start)]
        self.key = key[self.start]

    def lists(self, strata: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each stratum and each of the ``wanted`` terms in it: the places of both and of the list."""
        keys = (strata[:, None] * self.size + wanted).ravel()
        at = np.minimum(np.searchsorted(self.key, keys), max(0, len(self.key) - 1))
        hit = np.flatnonzero(self.key[at] == keys) if len(self.key) else np.zeros(0, int)
        return hit // len(wanted), hit % len(wanted), at[hit]

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int = BEST) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this index as (-score, doc_id), for terms with their weights times repeats."""
        every = np.arange(len(self.m))
        stratum, term, at = self.lists(every, wanted)
        bound = np.zeros(len(self.m), np.int64)
        np.add.at(bound, stratum, weights[term] * self.impact[self.end[at] - 1])
        order, visit = np.argsort(-bound, kind="stable"), FIRST_VISIT
        before = np.cumsum(self.docs_in[order])
        done = 0
        while done < len(order):
            least = -best[k - 1][0] if len(best) == k else 1
            upto = np.searchsorted(before, (before[done - 1] if done else 0) + visit, "right") + 1
            now = order[done:upto][bound[order[done:upto]] >= least]
            if not len(now):  # no later stratum can reach more
                break
            _, term, at = self.lists(now, wanted)
            length = self.end[at] - self.start[at]
            place = np.repeat(self.start[at] - np.append(0, length.cumsum()[:-1]), length) + np.arange(length.sum())
            docs, slot = np.unique(self.doc[place], return_inverse=True)
            score = np.zeros(len(docs), np.int64)
            np.add.at(score, slot, np.repeat(weights[term], length) * self.impact[place])
            good = np.flatnonzero(score >= least)
            if len(good) > k:
                good = good[np.lexsort((self.doc_ids[docs[good]], -score[good]))[:k]]
            best = sorted(best + list(zip((-score[good]).tolist(), self.doc_ids[docs[good]].tolist())))[:k]
            done, visit = upto, visit * 2
        return best


def _search_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in words) for _, words in queries]
    size = max(1, len(vocabulary))
    counted = stored(count_terms(docs, vocabulary), "counted_terms")
    total_docs, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * total_docs + 2) / (2 * int(df) + 1))) for df in documents_with(counted, size)])
    asked = [(np.array(list(c), int), np.array([weight[t] * times for t, times in c.items()], np.int64)) for c in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]

        def look(part: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(part)
            column = lambda name: table.column(name).combine_chunks()
            sizes, of = np.unique(column("n").to_numpy(), return_inverse=True)
            m = np.array([25 + 75 * int(n) * total_docs // total for n in sizes], np.int64)[of]
            index = StratifiedIndex(column("doc_id").fill_null(-2**63).to_numpy(), m, column("ids").flatten().to_numpy(), column("tfs").flatten().to_numpy(),
                                    column("ids").value_lengths().to_numpy(), size)
            for i, (wanted, weights) in enumerate(asked):
                if len(wanted):
                    best[i] = index.search(wanted, weights, best[i], k)

        part, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                part.append(batch)
                rows += batch.num_rows
            if rows >= DOCS_AT_ONCE:
                look(part)
                part, rows = [], 0
        if part:
            look(part)
        found = [(i, doc_id, -score) for i, rows in enumerate(best) for score, doc_id in rows]
        for column in [list(zip(*found))] * bool(found):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in column], ["query", "doc_id", "score"])

    found = counted.where("n > 0").mapInArrow(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(queries)], "query long, item_id long")
    return (ranked.join(F.broadcast(ids), "query")
            .select("item_id", "rank", F.when(F.col("doc_id") > -2**63, F.col("doc_id")).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Equal scores are ranked by
    ascending ``doc_id``, a null one first. A null text has no terms; a query without terms finds nothing.
    Repeated documents are ranked one by one, repeated queries are asked once. Queries are taken in blocks of ``at_once``, each
    with a pass over all documents, so the workers never hold more than one block's terms.
    """
    asked = queries.select(F.col("item_id").cast("long"), "text").distinct()
    found, block = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long"), []
    for row in asked.toLocalIterator():
        block.append((row.item_id, terms(row.text)))
        if len(block) == at_once:
            found, block = found.unionByName(_search_block(docs, block, k)), []
    return found.unionByName(_search_block(docs, block, k)) if block else found
