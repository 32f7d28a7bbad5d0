"""Spread records over shards through a fixed set of virtual slots.

Every record hashes into one of thousands of slots for good. Only the small map from slots
to shards decides where slots live. It is versioned, first made from the bytes in each slot,
and later edited: growing or rebalancing moves whole slots and leaves all others in place.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import running_total, stored

SLOTS = 16_384
RECORD_OVERHEAD = 8


def slot_of(key: str = "doc_id", slots: int = SLOTS):
    """The fixed slot of a record; rows with a null key share one."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def new_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Shards for all slots: the largest slot left goes to the emptiest shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        filled, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (filled + slot_bytes.get(slot, 0), shard))
    return out


def rebalanced(old: dict[int, int], slot_bytes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """An edited map for ``shards`` shards that moves slots only from shards over their fair
    share, by more than ``tolerance``, or no longer in use, to the emptiest ones."""
    fair = sum(slot_bytes.values()) / shards
    filled = dict.fromkeys(range(shards), 0)
    inside: dict[int, list[int]] = {}
    for slot, shard in old.items():
        inside.setdefault(shard, []).append(slot)
        if shard < shards:
            filled[shard] += slot_bytes.get(slot, 0)
    moving = [s for shard, own in inside.items() if shard >= shards for s in own]
    for shard, own in inside.items():
        own.sort(key=lambda s: (slot_bytes.get(s, 0), s))
        while shard < shards and own and filled[shard] > fair * (1 + tolerance):
            slot = own.pop()
            size = slot_bytes.get(slot, 0)
            if size and filled[shard] - size >= fair * (1 - tolerance):
                filled[shard] -= size
                moving.append(slot)
    out, heap = dict(old), [(size, shard) for shard, size in filled.items()]
    heapq.heapify(heap)
    for slot in sorted(moving, key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (size + slot_bytes.get(slot, 0), shard))
    return out


def stored_map(records: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map as a stored table: ``version``, ``slot``, ``shard``, ``bytes``.

    ``records`` has ``virtual_slot`` and ``size``. The driver holds one number for each slot.
    """
    sizes = {r["virtual_slot"]: r["bytes"] for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}
    version, where = 1, None
    if previous is not None:
        old = previous.select("version", "slot", "shard").collect()
        version, where = old[0]["version"] + 1, {r["slot"]: r["shard"] for r in old}
    where = rebalanced(where, sizes, shards) if where else new_map(sizes, shards)
    rows = [(version, slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(where.items())]
    return stored(records.sparkSession.createDataFrame(rows, "version int, slot int, shard int, bytes long"), "slot_map")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every document with its ``size`` in bytes, its ``shard`` and its place there, ``slot``.

    Shards hold near equal bytes. ``text_crc32`` is the checksum of the text, that of
    an empty one for null. Rows with equal ids share a virtual slot and so a shard.
    """
    text = F.coalesce("text", F.lit(""))
    records = stored(docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                                 F.crc32(text).alias("text_crc32"), slot_of().alias("virtual_slot")), "shard_records")
    where = stored_map(records, shards).select(F.col("slot").alias("virtual_slot"), "shard", "version")
    placed = (records.join(F.broadcast(where), "virtual_slot")
              .withColumns({"_order": F.xxhash64("doc_id", "text_crc32"), "_one": F.lit(1)}))
    return (running_total(placed, ["shard"], "_order", ["doc_id", "text_crc32"], "_one", "place")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version")))
