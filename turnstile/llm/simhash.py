"""Near-duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into so few segments that two fingerprints within the allowed
distance have one segment that differs in at most one bit. Every segment is indexed
once for each of its bits with that bit left out. Two such segments then share a
variant, so near fingerprints meet by equality, and their whole distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import few_at_once, stored
from turnstile.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Members of one variant that are compared in one task; larger ones are compared block by block.
BLOCK = 16_384


def fingerprint(text: str, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all shingles; 0 without words."""
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - words_in_shingle].tolist()]
    stops = (ends[min(words_in_shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8), bitorder="little")
        total += bits.reshape(-1, BITS).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(total * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            found = [fingerprint(t or "", words_in_shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def segment_variants(max_distance: int) -> list[int]:
    """For each variant the mask of the bits that it keeps: one segment but for one bit."""
    n = max_distance // 2 + 1  # then some segment has at most one of the differing bits
    cuts = [BITS * i // n for i in range(n + 1)]
    return [sum(1 << b for b in range(start, stop) if b != left_out)
            for start, stop in pairwise(cuts) for left_out in range(start, stop)]


def spanning_links(fps: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within ``fps``, each to a first member found.

    Walks from member to member over those not reached yet, so a tight group
    takes one pass and yields one link per member instead of every pair.
    """
    links, left = [], fps
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_distance
            if near.any():
                found = left[near]
                links += [(int(root), int(f)) for f in found]
                queue += list(found)
                left = left[~near]
    return links


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` within ``max_distance`` bits.

    ``distinct`` is a stored table of different fingerprints. Not every near pair
    is listed, but whatever a chain of near pairs connects is connected. A variant
    with more than ``block`` members is cut into blocks by a hash, and every pair
    of blocks is compared in a group of its own.
    """
    masks = segment_variants(max_distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    index = distinct.select("fp", F.posexplode(F.array(*map(F.lit, signed))).alias("variant", "mask")).select(
        "fp", F.col("variant").cast("short").alias("variant"), F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
    large = (index.groupBy("variant", "part").agg(F.count("*").alias("n")).where(F.col("n") > block)
             .withColumn("n", F.ceil(F.col("n") / (block // 2)).cast("int")))
    large = stored(large, "simhash_large")
    none = F.lit(0)
    if large.isEmpty():
        index = index.withColumns({"i": none, "j": none})
    else:
        own = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
        index = (index.join(large, ["variant", "part"], "left").withColumn("own", F.coalesce(own, none))
                 .withColumn("other", F.explode(F.sequence(none, F.coalesce(F.col("n") - 1, none))))
                 .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}))
    keys = ["variant", "part", "i", "j"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # of the group that the next batch may go on with
        for batch in batches:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in (*keys, "fp")]
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now)]
            new = np.zeros(len(now[0]), bool)
            for key in now[:-1]:
                new[1:] |= key[1:] != key[:-1]
            starts = np.concatenate([[0], np.flatnonzero(new)])
            rest = [x[starts[-1]:] for x in now]
            yield from found(now[-1].view(np.uint64), starts)
        if rest is not None:
            yield from found(rest[-1].view(np.uint64), np.array([0, len(rest[-1])]))

    def found(fps: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = np.diff(starts)
        pairs = starts[:-1][size == 2]
        pairs = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_distance]
        links = [np.stack([fps[pairs], fps[pairs + 1]], 1)]
        for start, n in zip(starts[:-1][size > 2], size[size > 2]):
            if more := spanning_links(fps[start:start + n], max_distance):
                links.append(np.array(more, np.uint64))
        both = np.unique(np.concatenate(links), axis=0).view(np.int64)
        if len(both):
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

    return (index.select(*keys, "fp").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "a long, b long"))


def _grouped(docs: DataFrame, words_in_shingle: int, max_distance: int) -> DataFrame:
    """``doc_id`` and ``fp`` of every document, and the ``component_id`` and ``first_fp`` of the document that its group starts with."""
    prints = stored(fingerprints(docs, words_in_shingle), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    roots = connected_components(near_links(distinct.select("fp"), max_distance))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = F.min(F.when(F.col("first_id").isNotNull(), F.struct("first_id", "fp"))).alias("first")
    component = (grouped.join(grouped.groupBy("root").agg(first), "root")
                 .select("fp", F.col("first.first_id").alias("component_id"), F.col("first.fp").alias("first_fp")))
    return prints.join(component, "fp")


def near_duplicate_groups(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``, the smallest id that
    a chain of fingerprints within ``max_distance`` bits reaches.

    Documents without words have the fingerprint zero, linked like any other.
    Repeated rows are each returned. A row with a null id links others and gets
    the smallest id of its group, null if there is none.
    """
    return _grouped(docs, words_in_shingle, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns.

    Documents with a null id stay, as no other row can stand for them by its id. The join
    takes the ids that go, which are far fewer than those that stay. Where different texts
    share an id, they are told apart by their fingerprints.
    """
    @F.pandas_udf("long")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "") for t in texts], np.uint64).view(np.int64))

    groups = stored(_grouped(docs, SHINGLE_WORDS, MAX_DISTANCE).where("doc_id is not null"), "simhash_groups")
    per_id = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("rows"))
    again = stored(per_id.where("rows > 1"), "simhash_repeated")
    leaving = groups.where("doc_id <> component_id or fp <> first_fp").select(F.col("doc_id").alias("_id"), F.col("fp").alias("_fp"))
    gone = stored(leaving.distinct(), "simhash_gone")
    if again.isEmpty():
        return docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")
    repeated = docs.join(again, docs["doc_id"] == again["_id"], "left_semi").withColumns({"_id": F.col("doc_id").cast("long"), "_fp": fingerprint_of("text")})
    return (docs.join(gone.unionByName(again.select("_id", F.lit(0).cast("long").alias("_fp"))), docs["doc_id"] == F.col("_id"), "left_anti")
            .unionByName(repeated.dropDuplicates(["_id", "_fp"]).join(gone, ["_id", "_fp"], "left_anti").select(*docs.columns)))
