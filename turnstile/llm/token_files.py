"""Writes a corpus as token files in ascending order of document ids, one wavelet matrix each."""

from __future__ import annotations

import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.common import few_at_once, stored
from turnstile.llm.tokens import encoder
from turnstile.llm.wavelet import TokenShard, encode_shard
from turnstile.session import run_dir

# Encoding is most of the work here, so more words are kept than elsewhere, in about 200 MB.
MAX_CACHED_WORDS = 900_000
TOKENS_PER_SHARD = 2_500_000
# Text in one range of ids: enough ranges to keep a small cluster busy, but none beyond the greatest size.
USUAL_RANGE_BYTES, GREATEST_RANGE_BYTES = 8 * 1024 ** 2, 1024 ** 3
SHARDS_PER_RANGE = 1 << 24


def _write(location: str, data: bytes) -> None:
    """Write a file whole or not at all, so that a lost or repeated task leaves no part of one."""
    from pyarrow import fs

    # Spark's names for the scheme of one store, of which pyarrow knows the first.
    store, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
    store.create_dir(posixpath.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)


def _ranges(docs: DataFrame) -> int:
    """How many ranges of ids to cut ``docs`` into."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    busy = 8 * docs.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(size / GREATEST_RANGE_BYTES), min(busy, math.ceil(size / USUAL_RANGE_BYTES)))


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                       tokens_per_shard: int = TOKENS_PER_SHARD) -> DataFrame:
    """Encode every document and write shard files of documents in ascending id order.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty, and rows with a
    null id come first, under the id -2^63. ``end_id`` follows each document. A file is
    closed once it holds ``tokens_per_shard`` tokens, so a task never holds more than that and one
    document, however long the texts are and however many share an id. Returns one row per
    file: ``shard``, ascending with the ids, ``docs``, ``n_tokens`` and ``start``, the tokens of all
    files before it. An empty table gives no file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, MAX_CACHED_WORDS).encode
        ids, parts, ends, shard = [], [], [], None

        def close() -> pa.RecordBatch:
            upto = np.cumsum(ends)
            _write(f"{folder}/shard-{shard:015d}.tokens", encode_shard(np.frombuffer(b"".join(parts), "<u4"), np.array(ids), upto))
            row = pa.RecordBatch.from_pydict({"shard": [shard], "docs": [len(ids)], "n_tokens": [int(upto[-1])]})
            for held in (ids, parts, ends):
                held.clear()
            return row

        held = 0
        for batch in few_at_once(batches):
            for number, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "text"))):
                if shard is None:
                    shard = number * SHARDS_PER_RANGE
                part = encode(text or "") + end
                ids.append(doc_id)
                parts.append(part)
                ends.append(len(part) // 4)
                held += ends[-1]
                if held >= tokens_per_shard:
                    yield close()
                    shard, held = shard + 1, 0
        if ids:
            yield close()

    ordered = (docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "text")
               .repartitionByRange(_ranges(docs), "doc_id").withColumn("range", F.spark_partition_id().cast("long"))
               .sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(write, "shard long, docs long, n_tokens long"), "token_shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``shard``, ``doc_id``, ``start`` in its shard,
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                file = TokenShard(content.as_buffer())
                ids = file.tokens().astype("<u4")
                starts = np.concatenate([[0], file.doc_ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, file.doc_ends)]
                number = int(path.as_py().rpartition("-")[2].partition(".")[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), number, "i8")), pa.array(file.doc_ids), pa.array(starts),
                     pa.array(file.doc_ends - starts), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return files.select("path", "content").mapInArrow(
        read, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files and list every document as the files hold it:
    ``doc_id``, ``start`` in the whole corpus, ``n_tokens``, ``ids_crc32`` and ``shard``."""
    folder = run_dir(docs.sparkSession, "token_files")
    files = write_token_shards(docs, folder, tokenizer, end_id)
    if files.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long, shard long")
    found = read_token_shards(docs.sparkSession, folder)
    return (found.join(files.select("shard", F.col("start").alias("_first")), "shard")
            .select("doc_id", (F.col("_first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "shard"))
