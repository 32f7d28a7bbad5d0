"""Token ids, token files and piece counts against the tokenizer itself and plain searches."""

import base64
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from turnstile.llm.piece_counts import PieceCounter, piece_counts
from turnstile.llm.token_files import read_token_shards, token_index, write_token_shards
from turnstile.llm.tokens import encoder
from turnstile.llm.wavelet import TokenShard, encode_shard


def plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(tokenizers, name):
    path = os.path.join(tokenizers, name)
    want = plain(path)
    for text in filter(None, ODD_TEXTS):
        assert encoder(path).encode(text) == want(text).tobytes(), text[:50]


@pytest.mark.parametrize("n", [0, 1, 9, 65_536, 200_001])
def test_wavelet_answers(n):
    tokens = np.minimum(np.random.default_rng(n).zipf(1.4, n), 50_000)
    shard = TokenShard(encode_shard(tokens, np.array([7]), np.array([n])))
    assert len(shard) == n and (shard.tokens() == tokens).all()
    for at in range(0, n, max(1, n // 7)):
        token = int(tokens[at])
        places = np.flatnonzero(tokens == token)
        assert shard.token(at) == token
        assert shard.count(token) == len(places) and shard.count(token, at) == (places < at).sum()
        assert [shard.find(token, k) for k in (0, len(places) - 1)] == [places[0], places[-1]]
    assert shard.count(49_999_999) == 0
    with pytest.raises(IndexError):
        shard.find(49_999_999)


def test_token_files_hold_every_document(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    got = sorted(token_index(odd_docs, path, end_id=2).collect(), key=lambda r: r.start)
    docs = sorted(((r.doc_id if r.doc_id is not None else -2**63, r.text or "") for r in odd_docs.collect()), key=lambda d: d[0])
    start = 0
    for row, (doc_id, text) in zip(got, docs, strict=True):
        ids = np.append(plain(path)(text), np.uint32(2)).astype("<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_index(odd_docs.limit(0), path, end_id=2).count() == 0


def test_files_are_closed_when_full(spark, tokenizers, tmp_path):
    """Made-up documents, a third under one id: no file goes beyond its size by more than one document."""
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = [(5 if i % 3 else i, "word " * (i % 40)) for i in range(300)] + [(301, "long " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    files = write_token_shards(docs, str(tmp_path), path, 2, tokens_per_shard=500).orderBy("shard").collect()
    assert len(files) > 5 and sum(f.docs for f in files) == 301 and max(f.n_tokens for f in files[:-1]) < 550
    assert [f.start for f in files] == [sum(f.n_tokens for f in files[:i]) for i in range(len(files))]
    found = read_token_shards(spark, str(tmp_path)).orderBy("shard", "start").collect()
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)


def longest_match(word, vocabulary):
    count, at = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_piece_counts_equal_greedy_search(spark, odd_docs, tokenizers):
    small = {b" a", b" ab", b"b", b"bcd", b"c", b"abcde"}
    words = [bytes(w, "ascii") for w in ("a", "ab", "abc", "abcd", "abcbcd", "abcx", "abcde", "x", "bb")]
    assert [PieceCounter(small)[w] for w in words] == [longest_match(b" " + w, small) for w in words]
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        vocabulary = {base64.b64decode(line.split()[0]) for line in f}
    for row, doc in zip(piece_counts(odd_docs, path).collect(), odd_docs.collect(), strict=True):
        counts = [longest_match(b" " + w, vocabulary) for w in (doc.text or "").encode().split()]
        assert (row.n_words, row.n_pieces, row.longest) == (len(counts), sum(counts), max(counts, default=0))
