"""Near-duplicates, quality, mixing, packing and sharding against plain Python versions."""

import itertools
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import xxhash

from turnstile.llm import mixing, packing, quality, sharding, simhash


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, odd_docs):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(20)]
    edited = [f"{t} {rng.choice('xyz')}" for t in base for _ in range(4)]
    rows = [(100 + i, t) for i, t in enumerate(base + edited)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    want = Counter((d, f"{f:016x}", smallest[g]) for (d, f), g in zip(prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    kept = [r.doc_id for r in simhash.keep_one_of_each(odd_docs).collect()]
    assert sorted(d for d in kept if d is not None) == sorted(d for d, _, c in want if d == c and d is not None and d < 100) and None in kept


def test_texts_that_share_an_id_are_kept_apart(spark):
    words = lambda seed, n=60: " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))
    rows = [(1, words(1)), (1, words(2)), (1, words(2)), (2, words(1)), (3, words(3)), (3, words(4)), (4, words(4)), (5, words(5)), (5, words(5)), (None, words(5))]
    kept = simhash.keep_one_of_each(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fp int")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [(1, words(1)), (1, words(2)), (3, words(3)), (3, words(4)), (5, words(5)), (0, words(5))])


def test_links_in_blocks_connect_the_same(spark):
    """A variant with many members is compared block by block and loses no link."""
    rng = random.Random(1)
    fps = sorted({rng.getrandbits(8) << 8 for _ in range(300)} | {127 << 56 | rng.getrandbits(6) for _ in range(50)})
    distinct = spark.createDataFrame([(f,) for f in fps], "fp long")

    def parts(block):
        root = {f: f for f in fps}
        for a, b in simhash.near_links(distinct, block=block).collect():
            old, new = root[a], root[b]
            root = {f: new if r == old else r for f, r in root.items()}
        groups = defaultdict(set)
        for f, r in root.items():
            groups[r].add(f)
        return sorted(map(sorted, groups.values()))

    assert parts(8) == parts(10_000) and len(parts(8)) == 2


def test_quality_measures_and_adaptive_cutoffs(spark, odd_docs):
    phrase = "one two three four five six seven eight"
    text = f"{phrase} nine ten\n{phrase}\n\n{phrase} $ #\n{phrase}"
    assert quality.measure_text(text.encode()) == (36, 2, 4, 1, 32)
    # In source a symbols are usual, in source b they are not.
    clean = " ".join(f"word{i}" for i in range(50))
    noisy = clean.replace(" ", " $ ")
    rows = [(i, noisy if i < 20 else clean, "a" if i < 20 else "b", "en") for i in range(40)] + [(40, noisy, "b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert [r.doc_id for r in quality.quality_verdicts(docs).where("not kept").collect()] == [40]
    verdicts = quality.quality_verdicts(odd_docs)
    assert verdicts.count() == odd_docs.count() and verdicts.where("kept is null or base_failed is null").isEmpty()
    assert quality.keep_good(odd_docs).columns == odd_docs.columns
    assert quality.quality_verdicts(odd_docs.limit(0)).count() == 0


def test_small_groups_borrow_their_cutoffs(spark):
    """Junk does not pass for being alone, or among few, in its source or language."""
    clean = " ".join(f"word{i}" for i in range(50))
    junk = clean.replace(" ", " $ ")  # made up for the test
    rows = [(i, clean, "large", "en") for i in range(60)]
    rows += [(100, junk, "single", "en"), (101, junk, "few", "en"), (102, junk, "few", "en"), (103, clean, "few", "en"),
             (104, junk, "single", "fr"), (105, clean, "other", "fr"), (106, junk, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    rejected = {r.doc_id for r in quality.quality_verdicts(docs).where("not kept").collect()}
    assert rejected == {100, 101, 102, 104, 106}


def test_targets_and_flow():
    sizes = {"a": 100, "b": 1000, None: 10}
    targets = mixing.source_targets(sizes)
    assert list(targets) == ["a", "b", None] and targets["a"] == 200 and targets[None] == 20
    assert abs(sum(targets.values()) - 1665) < 1e-6
    # Documents that lie in both sources serve the one that lacks words before anything is repeated.
    groups = {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert mixing.words_to_take(groups, {"a": 200.0, "b": 100.0}) == {("a",): 100, ("b",): 100, ("a", "b"): 100}


def test_flow_equals_the_best_of_all():
    """Over small groups, the words taken are as many, and as seldom repeated, as the best of all choices."""
    for seed in range(25):
        draw = random.Random(seed)
        names = "abcd"[:draw.randint(1, 4)]
        groups = {tuple(sorted(draw.sample(names, draw.randint(1, min(2, len(names)))))): draw.randint(0, 3) for _ in range(3)}
        targets = {s: float(draw.randint(0, 4)) for s in names}

        def fits(taken):  # every set of groups finds room in the sources it touches
            return all(sum(taken[g] for g in some) <= sum(targets[s] for s in set().union(*some))
                       for k in range(1, len(groups) + 1) for some in itertools.combinations(groups, k))

        value = lambda taken: (sum(taken.values()), -sum(max(0, taken[g] - groups[g]) for g in groups))
        choices = (dict(zip(groups, n)) for n in itertools.product(*(range(2 * size + 1) for size in groups.values())))
        got = mixing.words_to_take(groups, targets)
        assert fits(got) and value(got) == max(map(value, filter(fits, choices)))


def test_a_source_for_every_domain():
    sizes = {f"site{i}": i % 97 for i in range(100_000)}
    start = time.monotonic()
    taken = mixing.words_to_take({(s,): n for s, n in sizes.items()}, mixing.source_targets(sizes))
    assert time.monotonic() - start < 60
    assert abs(sum(taken.values()) / sum(sizes.values()) - 1.5) < 0.01


def test_mix_with_a_column_named_sources(spark):
    docs = spark.createDataFrame([(i, "a b c", f"s{i % 2}", "mine") for i in range(20)], "doc_id long, text string, source string, sources string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and 25 <= mixed.count() <= 35


def test_mix_meets_targets(spark, odd_docs):
    rows = [(i, "w " * (1 + i * 7 % 50), "abc"[i % 5 % 3]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.mix_shares(docs).toPandas()
    assert (shares.taken <= 2 * shares["size"]).all()
    for _, own in shares.groupby("source_size"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 50
    taken = mixing.mix_shares(docs).toPandas().set_index("doc_id").taken
    assert (taken.sort_index() == shares.set_index("doc_id").taken.sort_index()).all()
    assert mixing.mix_shares(odd_docs).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_shares(odd_docs.limit(0)).count() == 0


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(5)
    for counts in (rng.integers(0, 40, 101), np.eye(101, dtype=int)[60] * 1000, np.zeros(101, int)):
        counts[0] = 0
        used = Counter()
        sequences = 0
        for pattern, times in packing.plan_patterns(counts, 100):
            assert sum(pattern) <= 100 and times > 0
            sequences += times
            for length in pattern:
                used[length] += times
        assert used == Counter({i: int(n) for i, n in enumerate(counts) if n})
    assert sum(t for _, t in packing.plan_patterns(rng.integers(1, 40, 101) * (np.arange(101) > 0), 100)) > 0


def test_packed_pieces_lie_without_gaps(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    packed = packing.pack_documents(odd_docs, path).toPandas()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 4096)
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


def test_shards_and_map_versions(spark, odd_docs):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 900)) for i in range(3000)], "doc_id long, text string")
    placed = sharding.shard_documents(docs, 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 908
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    slot_bytes = placed.groupby("virtual_slot")["size"].sum().to_dict()
    old = sharding.new_map(slot_bytes, 7)
    new = sharding.rebalanced(old, slot_bytes, 8)
    assert {new[s] for s in new if new[s] != old[s]} == {7}
    assert sharding.shard_documents(odd_docs, 3).count() == odd_docs.count()
    assert sharding.shard_documents(odd_docs.limit(0), 3).count() == 0
