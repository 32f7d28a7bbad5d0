"""Find secrets in texts: by their usual notation, and by letters that follow each other at random.

Assigned passwords, access keys and long hexadecimal numbers have patterns. For other keys, two
Markov models say how likely each character follows the one before it, in random strings and in ordinary
identifiers. A run of characters is a secret where the first model explains it so much better
that this outweighs how rare secrets are. Both models are trained from labelled samples.
"""

from __future__ import annotations

import base64
import math
import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import few_at_once

# Kinds of spans, in the order in which they are listed where they start together.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Only where one of these stands can a secret be assigned.
ASSIGNED = re.compile(r"(?ai:pass(?:word|wd)|secret|token|api_?key)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_ASSIGNED = 12
SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
# A run is taken for ordinary unless it is a million times as likely among random strings.
PRIOR = math.log(1e6)


def random_strings(n: int = 20_000, seed: int = 1) -> Iterator[str]:
    """Samples of keys as programs make them: hexadecimal, base 32, 36 and 64, in groups or not."""
    draw = random.Random(seed)
    for _ in range(n):
        size = draw.choice([16, 20, 24, 32, 40, 43, 64])
        kind = draw.randrange(6)
        if kind == 0:
            yield base64.b64encode(draw.randbytes(size * 3 // 4)).decode()
        elif kind == 1:
            yield base64.urlsafe_b64encode(draw.randbytes(size * 3 // 4)).decode().rstrip("=")
        else:
            letters = ("0123456789ABCDEF", "0123456789abcdef", string.ascii_uppercase + string.digits,
                       string.ascii_letters + string.digits)[kind - 2]
            yield "".join(draw.choices(letters, k=size))


def identifiers(words: list[str], n: int = 60_000, seed: int = 2) -> Iterator[str]:
    """Samples of ordinary runs: ``words`` joined as in names, paths, addresses and long words, with dates and numbers."""
    draw = random.Random(seed)
    for _ in range(n):
        some = draw.choices(words, k=draw.randint(2, 6))
        kind = draw.randrange(8)
        if kind == 0:
            yield "".join(w.capitalize() for w in some)
        elif kind == 1:
            yield "_".join(some).upper()
        elif kind == 2:
            number = str(draw.randrange(10 ** draw.randint(1, 12)))
            yield draw.choice("-_/").join([*some[:2], number, *some[2:]])
        elif kind == 3:
            yield draw.choice(["{}-{:02}-{:02}T{:02}", "{}/{:02}/{:02}/{}", "{}{:02}{:02}-{:06}", "{}-{:04}-{:04}-{:04}"]).format(
                draw.randint(1900, 2099), draw.randint(1, 12), draw.randint(1, 28), draw.randint(0, 23))
        elif kind == 4:
            yield draw.choice("-=_*+/").join([""] * draw.randint(10, 60))
        else:
            yield draw.choice(["", "", "-", "_", "/"]).join(some)


def vocabulary_words(path: str) -> list[str]:
    """The entries of a file of token ranks that are words or parts of words, of ASCII letters only."""
    with open(path, "rb") as lines:
        entries = (base64.b64decode(line.split()[0]).strip() for line in lines)
        return [e.decode().lower() for e in entries if len(e) > 2 and e.isalpha()]


class RandomnessModel:
    """How much more likely each character follows another in random strings than in ordinary ones, as logarithms."""

    def __init__(self, random_samples: Iterable[str], ordinary_samples: Iterable[str]):
        self.code = np.full(256, len(SYMBOLS), np.uint8)
        self.code[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
        self.gain = self._logs(random_samples) - self._logs(ordinary_samples)

    def _logs(self, samples: Iterable[str]) -> np.ndarray:
        k = len(SYMBOLS) + 1  # the last one stands for the start and for anything else
        codes = self.code[np.frombuffer((" " + " ".join(samples)).encode("latin-1", "replace"), np.uint8)].astype(int)
        seen = np.bincount(codes[:-1] * k + codes[1:], minlength=k * k).reshape(k, k) + 0.5
        return np.log(seen / seen.sum(1, keepdims=True))

    def ratio(self, run: str) -> float:
        """The logarithm of the likelihood ratio of a run of ``SYMBOLS``."""
        codes = self.code[np.frombuffer(b" " + run.encode(), np.uint8)]
        return float(self.gain[codes[:-1], codes[1:]].sum())

    def is_secret(self, run: str) -> bool:
        return self.ratio(run) > PRIOR


@lru_cache(maxsize=2)
def default_model(vocabulary: str) -> RandomnessModel:
    return RandomnessModel(random_strings(), identifiers(vocabulary_words(vocabulary)))


def find_spans(text: str, model: RandomnessModel) -> list[tuple[int, int, int]]:
    """Start, place of the kind in ``KINDS`` and end of every secret, in order. Random runs that touch another span are part of it."""
    spans = []
    if ASSIGNED.search(text):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(spans)
    at = 0
    for m in RUN.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, _, end in known[at:at + 3]) and model.is_secret(m.group()):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array of ``kind``, ``start`` and ``end``, in code points, end exclusive.

    A null text is empty and has none; repeated rows are each returned. ``model`` is a table of
    fixed size and goes to the workers with the code.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t, model)] if t else []
                     for t in batch.column("text").to_pylist()]
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the spans with patterns, and all spans as text."""
    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
