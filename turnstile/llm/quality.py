"""Quality rules whose cutoffs follow the data of each language and source.

Every text is measured once. The measures of each (language, source) are gathered in
mergeable quantile sketches: counts over logarithmic bins, so that a quantile is known
to within 5 % and sketches merge by adding counts. A document fails when a measure lies
far outside the usual spread of its own group, so noisy sources are held to their own
normal and no language is judged by the spelling habits of another. A group of few documents
says little about what is usual, so it borrows from its language, and a small language from all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.common import few_at_once, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\f"

# Ratios that grow with noise: column, numerator, denominator, and the least spread, so
# that a group without any spread does not reject a document for one stray symbol.
RATIOS = {
    "symbols": ("n_symbols", "n_words", 0.05),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1),
    "repeated_words": ("n_repeat_words", "n_words", 0.05),
    "word_length": ("word_chars", "n_words", 1.0),
}
# A document fails beyond the median plus this many times the distance from the median to the upper quartile.
SPREADS = 6.0
# With this many documents, a group's own sketch counts as much as what it borrows; with ten times as many, 99 %.
FEW_DOCUMENTS = 16
BIN_GROWTH = 1.1

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found twice or more in the text."""
    if len(words) < 9:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
    order = np.sort(h)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(h, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    edge[starts] += 1
    edge[starts + 8] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def measure_text(text: bytes) -> tuple[int, ...]:
    """``MEASURES`` of one text but for ``word_chars``."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text) - len(text.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_measures`` of whole-text counts; a null text counts as empty."""
    schema = T.StructType([f for f in docs.schema if f.name != "_measures"]
                          + [T.StructField("_measures", T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))])
    names = [f.name for f in schema[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            texts = pc.fill_null(batch.column("text"), "")
            raw = texts.cast(pa.binary()).to_pylist()
            rows = np.array([measure_text(t) for t in raw], np.int64).reshape(-1, 5)
            spaces = np.array([len(t) - len(t.translate(None, WHITE_SPACE)) for t in raw], np.int64)
            chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False) - spaces
            parts = [rows[:, 0], chars, *rows[:, 1:].T]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], MEASURES)],
                [*names, "_measures"])

    return docs.select(*names).mapInArrow(run, schema)


def base_failed():
    """Too short, or mostly repeated phrases."""
    m = F.col("_measures")
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def ratio(name: str):
    top, bottom, _ = RATIOS[name]
    m = F.col("_measures")
    return m[top] / F.greatest(m[bottom], F.lit(1))


def sketches(measured: DataFrame) -> DataFrame:
    """Counts by (lang, source, rule, bin) over the documents that pass the base rules.

    Bin 0 holds zero, bin b the values up to ``BIN_GROWTH`` ** (b - 200). Sketches of
    several tables merge by adding the counts of equal keys.
    """
    values = F.explode(F.map_from_arrays(F.array(*map(F.lit, RATIOS)), F.array(*map(ratio, RATIOS)))).alias("rule", "value")
    step = F.ceil(F.log(BIN_GROWTH, F.col("value"))) + 200
    return (measured.where(~base_failed()).select("lang", "source", values)
            .withColumn("bin", F.when(F.col("value") > 0, F.greatest(step, F.lit(1))).otherwise(0))
            .groupBy("lang", "source", "rule", "bin").agg(F.count("*").alias("n")))


def blended(sketch: DataFrame, group: list[str], usual: DataFrame) -> DataFrame:
    """The share of each bin in every ``group`` and rule, blended with the shares in ``usual``.

    ``usual`` has the columns of ``group`` but for the last. The fewer documents a group has,
    the more it takes from there.
    """
    total = F.sum("n").over(Window.partitionBy(*group, "rule"))
    own = sketch.groupBy(*group, "rule", "bin").agg(F.sum("n").alias("n")).withColumn("total", total)
    trust = F.col("total") * F.col("total") / (F.col("total") * F.col("total") + FEW_DOCUMENTS**2)
    wider = usual.select(*(F.col(c).alias(f"_{c}") for c in usual.columns))
    same = F.col("rule") == F.col("_rule")
    for c in group[:-1]:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    borrowed = (own.select(*group, "rule", "total").distinct().join(wider, same)
                .select(*group, "rule", F.col("_bin").alias("bin"), ((1 - trust) * F.col("_share")).alias("share")))
    return (own.select(*group, "rule", "bin", (trust * F.col("n") / F.col("total")).alias("share")).unionByName(borrowed)
            .groupBy(*group, "rule", "bin").agg(F.sum("share").alias("share")))


def cutoffs(sketch: DataFrame) -> DataFrame:
    """One row for each (lang, source): the highest allowed value of every rule.

    ``sketch`` is read several times and should be a stored table.
    """
    everywhere = (sketch.groupBy("rule", "bin").agg(F.sum("n").alias("n"))
                  .select("rule", "bin", (F.col("n") / F.sum("n").over(Window.partitionBy("rule"))).alias("share")))
    shares = blended(sketch, ["lang", "source"], blended(sketch, ["lang"], everywhere))
    upto = F.sum("share").over(Window.partitionBy("lang", "source", "rule").orderBy("bin"))
    value = F.when(F.col("bin") > 0, F.pow(F.lit(BIN_GROWTH), F.col("bin") - 200)).otherwise(0.0)
    quantile = lambda q: F.min(F.when(F.col("upto") >= q - 1e-9, F.col("value")))  # less what rounding may take
    quartiles = (shares.withColumns({"upto": upto, "value": value})
                 .groupBy("lang", "source", "rule").agg(quantile(0.5).alias("mid"), quantile(0.75).alias("high")))
    least = F.create_map(*(F.lit(x) for name, (_, _, spread) in RATIOS.items() for x in (name, spread)))
    highest = F.col("mid") + SPREADS * F.greatest(F.col("high") - F.col("mid"), least[F.col("rule")])
    return (quartiles.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source"))
            .agg(F.map_from_entries(F.collect_list(F.struct("rule", highest))).alias("_highest")))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``_base_failed`` and ``_kept``. Documents of a null language or source form
    groups of their own. ``measured`` is read twice and should be a stored table.

    The cutoffs are stored first: Spark then knows their size and ships them to the
    texts where they are few, instead of moving every text.
    """
    limits = stored(cutoffs(stored(sketches(measured), "quality_sketches")), "quality_cutoffs")
    same = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    fits = F.lit(True)
    for name in RATIOS:
        fits &= ratio(name) <= F.col("_highest")[name]
    return (measured.join(limits, same, "left")
            .withColumn("_base_failed", base_failed())
            .withColumn("_kept", ~F.col("_base_failed") & F.coalesce(fits, F.lit(True)))
            .drop("_lang", "_source", "_highest"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and whether the rules keep it."""
    measured = stored(measure(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality")
    counts = [f"_measures.{m}" for m in MEASURES if m != "n_lines"]
    return judge(measured).select("doc_id", *counts, F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with."""
    return judge(stored(measure(docs), "quality")).where("_kept").select(*docs.columns)
