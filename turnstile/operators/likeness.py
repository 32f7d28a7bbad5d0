"""Accounts whose names and emails are nearly alike, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.text import PY_WHITESPACE
from turnstile.session import run_dir
from turnstile.sources import write_snapshot

# Sets with more elements meet in single ones; names and emails seldom have as many triples.
LARGE_SET = 30


def account_text() -> Column:
    """First name, last name and the part of the email before its first @, in lower case and with single spaces."""
    joined = F.concat_ws(" ", "first_name", "last_name", F.substring_index("email", "@", 1))
    return F.trim(F.regexp_replace(F.translate(F.lower(joined), PY_WHITESPACE, " " * len(PY_WHITESPACE)), " +", " "))


def triples(text: Column) -> Column:
    """The different sequences of three successive characters of ``text``; none if it is shorter."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def _threes(elements: Column) -> Column:
    """A hash of every three elements of an array, in the array's order."""
    after = lambda values, i: F.slice(values, i + 2, F.size(values))
    return F.flatten(F.transform(elements, lambda x, i: F.flatten(F.transform(
        after(elements, i), lambda y, j: F.transform(after(after(elements, i), j), lambda z: F.xxhash64(x, y, z))))))


def _marks(elements: Column) -> list[Column]:
    """128 bits in two numbers; each element sets the one that its hash names.

    Where the bits of two sets differ, some element is in only one of them, and each such bit has another element.
    """
    place = lambda x: F.pmod(F.xxhash64(x), F.lit(128))
    half = lambda k: F.transform(F.filter(elements, lambda x: F.floor(place(x) / 64) == k), lambda x: F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (place(x) % 64).cast("int")))
    return [F.aggregate(half(k), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b)).alias(f"marks{k}") for k in range(2)]


def _meeting_keys(sets: DataFrame, at_least: float) -> tuple[DataFrame, DataFrame]:
    """Keys under which each set meets all larger ones, and all smaller ones, that may be similar enough.

    With the elements of two sets in one order, the k-th that they share has all but k of the shared ones after it.
    So it stands near the start of both, and the more they must share, the nearer. Sets of usual size
    meet in three elements at once, which few others have in common; for small sets that is too
    many, and large ones would have too many threes, so these meet in one. The smaller set decides.
    """
    n = F.size("elements")
    # The least that a set shares with a similar larger one, and with a similar smaller one.
    with_larger = F.ceil(n * F.lit(2 * at_least / (1 + at_least)) - 1e-9)
    with_smaller = F.ceil(n * F.lit(at_least) - 1e-9)
    usual = (with_larger >= 3) & (n <= LARGE_SET)
    start = lambda least, k: F.slice("elements", F.lit(1), F.least(n, n - least + k).cast("int"))
    ones = lambda least: F.transform(start(least, 1), lambda x: F.xxhash64(x))
    none = F.array().cast("array<bigint>")
    smaller = F.when(usual, _threes(start(with_larger, 3))).otherwise(ones(with_larger))
    # The sizes of smaller partners run from with_smaller to n; those that aren't usual meet in one element.
    meets_few = F.ceil(with_smaller * F.lit(2 * at_least / (1 + at_least)) - 1e-9) < 3
    larger = F.concat(F.when((with_larger >= 3) & (with_smaller <= LARGE_SET), _threes(start(with_smaller, 3))).otherwise(none),
                      F.when(meets_few | (n > LARGE_SET), ones(with_smaller)).otherwise(none))
    # A small table of sets has a great many keys, so its making is spread over all tasks.
    spread = sets.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = lambda keys: spread.select("group", n.alias("n"), "marks0", "marks1", F.explode(F.array_distinct(keys)).alias("key"))
    return keyed(smaller), keyed(larger)


def similar_pairs(sets: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``account_id``, ``other_id`` and ``similarity`` of all accounts whose sets share enough of their elements.

    ``sets`` has ``id`` and ``elements``, an array without repeats; empty ones are in no pair. Similarity is the number
    of common elements by that of all. Each set's elements are put in one order, rarest first, and only sets that
    meet in their rarest ones are compared. Accounts with equal sets are compared as one.
    """
    folder = run_dir(sets.sparkSession, "similar_accounts")
    groups = write_snapshot(sets.where(F.size("elements") > 0).groupBy(F.array_sort("elements").alias("elements"))
                            .agg(F.min("id").alias("group"), F.collect_list("id").alias("ids")), f"{folder}/groups")
    members = groups.select("group", F.explode("ids").alias("id"))
    single = groups.select("group", F.explode("elements").alias("element"))
    common = single.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    ranked = write_snapshot(single.join(bounded_broadcast(common), "element").groupBy("group")
                            .agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("ranked"))
                            .select("group", F.col("ranked.element").alias("elements"), *_marks(F.col("ranked.element"))), f"{folder}/ranked")
    smaller, larger = _meeting_keys(ranked, at_least)
    other = larger.select(F.col("group").alias("other"), "key", *[F.col(c).alias(f"other_{c}") for c in ("n", "marks0", "marks1")])
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("marks0", "marks1"))
    may_be_alike = ((F.col("n") >= F.col("other_n") * F.lit(at_least) - 1e-9)
                    & (differing <= (F.col("n") + F.col("other_n")) * F.lit((1 - at_least) / (1 + at_least)) + 1e-9))
    # Spark takes the keys for no larger than their sets and would send them all to every task, through the driver.
    met = (smaller.join(other.hint("merge"), "key")
           .where((F.struct("n", "group") < F.struct("other_n", "other")) & may_be_alike)
           .select("group", "other").distinct())
    shared = F.size(F.array_intersect("elements", "other_elements"))
    alike = (met.join(ranked.select("group", "elements"), "group").join(ranked.select(F.col("group").alias("other"), F.col("elements").alias("other_elements")), "other")
             .select("group", "other", (shared / (F.size("elements") + F.size("other_elements") - shared)).alias("similarity"))
             .where(F.col("similarity") >= at_least))
    same = groups.where(F.size("ids") > 1).select("group", F.col("group").alias("other"), F.lit(1.0).alias("similarity"))
    others = members.select(F.col("group").alias("other"), F.col("id").alias("other_id"))
    pairs = alike.unionByName(same).join(members, "group").join(others, "other")
    return (pairs.where((F.col("group") != F.col("other")) | (F.col("id") < F.col("other_id")))
            .select(F.least("id", "other_id").alias("account_id"), F.greatest("id", "other_id").alias("other_id"), "similarity"))
