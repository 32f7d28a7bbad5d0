"""Mix overlapping sources to target weights.

Documents are grouped by the set of sources that they belong to. A minimum-cost flow
sends the words of these groups to the quotas of the sources, where every further copy
of a document costs more than the last, so that nothing is repeated while unread text of
the same sources is left. Inside a group, documents are drawn in the order of a seeded hash.
"""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.joins import bounded_broadcast
from turnstile.llm.common import running_total, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2


def words_in(text):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words wanted of each source.

    The sources, in code point order with null last, take the weights in turn and share
    ``share`` times all words by them. No target exceeds ``max_copies`` times its source;
    what that leaves over is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free = share * sum(sizes.values()), sum(weight.values())
    target = {}
    # Once the sources with the least room for their weight are full, the rest share what is left.
    for s in sorted(order, key=lambda s: sizes[s] / weight[s]):
        most = max_copies * sizes[s]
        target[s] = float(most) if left * weight[s] > most * free else left * weight[s] / free
        if target[s] == most:
            left, free = left - most, free - weight[s]
    return {s: target[s] for s in order}


def min_cost_flow(capacity: dict[tuple, int], cost: dict[tuple, int], start, end) -> dict[tuple, int]:
    """The largest flow from ``start`` to ``end`` at the least cost, by cheapest augmenting paths.

    ``capacity`` has the edges (from, to, number); parallel edges differ in their number.
    """
    edges: list[list] = []  # to, capacity left, cost, reverse edge
    out: dict = {}
    for key, room in capacity.items():
        a, b, _ = key
        out.setdefault(a, []).append(len(edges))
        edges.append([b, room, cost.get(key, 0)])
        out.setdefault(b, []).append(len(edges))
        edges.append([a, 0, -cost.get(key, 0)])
    while True:
        best, via, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for e in out.get(node, []):
                to, room, price = edges[e]
                if room > 0 and best[node] + price < best.get(to, math.inf):
                    best[to], via[to] = best[node] + price, e
                    if to not in waiting:
                        waiting.add(to)
                        queue.append(to)
        if end not in best:
            return {key: edges[2 * i + 1][1] for i, key in enumerate(capacity)}
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount


def words_to_take(groups: dict[tuple, int], targets: dict[str | None, float],
                  max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words to draw from each group of documents with the same sources, repeats counted.

    Sources that no document connects are planned apart, and one on its own needs no search.
    """
    leader: dict = {}

    def top(source):
        while leader.setdefault(source, source) != source:
            leader[source] = source = leader[leader[source]]
        return source

    for first, *others in filter(None, groups):
        for other in others:
            leader[top(other)] = top(first)
    together: dict = {}
    for group in groups:
        if group:
            together.setdefault(top(group[0]), []).append(group)
    taken = dict.fromkeys(groups, 0)
    for part in together.values():
        if len(part) == 1:
            taken[part[0]] = min(max_copies * groups[part[0]], sum(round(targets[s]) for s in set(part[0])))
        else:
            taken |= _flow_to_quotas({g: groups[g] for g in part}, targets, max_copies)
    return taken


def _flow_to_quotas(groups: dict[tuple, int], targets: dict[str | None, float], max_copies: int) -> dict[tuple, int]:
    capacity, cost = {}, {}
    for group, size in groups.items():
        for copy in range(max_copies):
            edge = "start", ("group", group), copy
            capacity[edge], cost[edge] = size, copy * copy
        for source in group:
            capacity[("group", group), ("source", source), 0] = max_copies * size
    for source in {s for group in groups for s in group}:
        capacity[("source", source), "end", 0] = round(targets[source])
    flow = min_cost_flow(capacity, cost, "start", "end")
    return {g: sum(flow["start", ("group", g), copy] for copy in range(max_copies)) for g in groups}


def copies_by_group(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                    max_copies: int = MAX_COPIES) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes the documents of each group, and the target of each source.

    ``sized`` is a stored table of ``doc_id``, ``sources`` (an array), ``size`` and
    ``_hash``, the seeded order. The first result has for each group of equal
    ``sources`` the ``_whole`` copies that all its documents get, and the hash
    ``_below`` which documents get one more. The driver holds one number for each
    source and each combination of sources in use, never one for each document.
    """
    spark = sized.sparkSession
    groups = {tuple(r.sources): r.size for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes = {}
    for group, size in groups.items():
        for source in group:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes, weights, share, max_copies) if sum(sizes.values()) else dict.fromkeys(sizes, 0.0)
    taken = words_to_take(groups, targets, max_copies)
    wanted = spark.createDataFrame(
        [(list(g), *(divmod(taken[g], groups[g]) if groups[g] else (0, 0))) for g in groups],
        T.StructType([sized.schema["sources"], T.StructField("_whole", T.LongType()), T.StructField("_rest", T.LongType())]))
    earlier = running_total(sized, ["sources"], "_hash", ["doc_id"], "size", "_earlier")
    # A document is drawn when more than half of it lies within the words still wanted.
    drawn = earlier.join(bounded_broadcast(wanted), "sources").where(F.col("_earlier") + F.col("size") / 2 < F.col("_rest"))
    last = drawn.groupBy("sources").agg(F.max("_hash").alias("_below"))
    plan = stored(wanted.join(last, "sources", "left").select("sources", "_whole", "_below"), "mix")
    known = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    return plan, known


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``_copies``, how often the mix takes each row of ``docs``, by its ``_sources`` and ``_hash``."""
    copies = F.col("_whole") + F.coalesce(F.col("_hash") <= F.col("_below"), F.lit(False)).cast("long")
    plan = bounded_broadcast(plan.withColumnRenamed("sources", "_planned"))
    return docs.join(plan, F.col("_sources") == F.col("_planned")).withColumn("_copies", copies).drop("_planned", "_whole", "_below")


def seeded_order(seed: int):
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mix_shares(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size`` in words, the ``source_size`` and ``target`` of its source,
    and ``taken``, the words that the mix takes of it, repeats counted."""
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), words_in(F.col("text")).alias("size"),
                               seeded_order(seed).alias("_hash")), "mix_sizes")
    plan, known = copies_by_group(sized)
    mixed = with_copies(sized.withColumnRenamed("sources", "_sources"), plan)
    source = F.col("_sources")[0]
    return (mixed.withColumn("_source", source).join(bounded_broadcast(known), F.col("_source").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns they came with."""
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), words_in(F.col("text")).alias("size"),
                               seeded_order(seed).alias("_hash")), "mix_sizes")
    plan, _ = copies_by_group(sized)
    keyed = docs.withColumns({"_sources": F.array("source"), "_hash": seeded_order(seed)})
    again = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))
    return with_copies(keyed, plan).withColumn("_copy", again).select(*docs.columns)
