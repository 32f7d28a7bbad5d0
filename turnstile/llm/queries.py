"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm import (mixing, packing, page_text, piece_counts, quality, ranked_search, secret_scan, sharding, simhash, surrogates,
                           token_files, whitening)
from turnstile.llm.common import read_table

SHARDS = 24
# Whoever knows the secret can tell which surrogate stands for a guessed entity; pass your own.
SECRET = "change me"


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as wavelet-matrix token files and list each document as they hold it."""
    return token_files.token_index(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy longest-match piece counts of every document."""
    return piece_counts.piece_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, with near equal bytes in each shard."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)


def surrogate_documents(spark: SparkSession, folder: str, secret: str = SECRET) -> DataFrame:
    """The documents with personal data replaced, and how many entities that took."""
    docs = read_table(spark, folder, "documents")
    return surrogates.replace_personal_data(docs, secret).withColumnRenamed("_replaced", "n_replaced")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mix_shares(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those found by pattern."""
    model = secret_scan.default_model(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return secret_scan.secret_digests(secret_scan.find_secrets(read_table(spark, folder, "documents"), model))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight strongest components, scaled to unit variance."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"))
