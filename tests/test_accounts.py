"""Directory jobs against reference SQL, plus the search rules."""

import random

import pytest

from tests.conftest import assert_same, duck
from turnstile.functions.text import search_terms
from turnstile.operators.likeness import account_text, similar_pairs, triples
from turnstile.plans import accounts as A


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,sql", [
    (A.account_filter_flags, A.FLAG_FILTER_SQL),
    (A.account_search, A.ACCOUNT_SEARCH_SQL),
    (A.admin_user_list_page, A.ADMIN_LIST_PAGE_SQL),
    (A.group_members, A.GROUP_MEMBERS_SQL),
    (A.accounts_without_group, A.ACCOUNTS_WITHOUT_GROUP_SQL),
    (A.account_counts, A.ACCOUNT_COUNTS_SQL),
    (A.accounts_newest, A.ACCOUNTS_NEWEST_SQL),
    (A.account_roles, A.ACCOUNT_ROLES_SQL),
    (A.dormant_accounts, A.DORMANT_ACCOUNTS_SQL),
    (A.duplicate_emails, A.DUPLICATE_EMAILS_SQL),
    (A.username_case_collisions, A.USERNAME_CASE_COLLISIONS_SQL),
    (A.role_drift_audit, A.ROLE_DRIFT_SQL),
    (A.likely_same_person, A.LIKELY_SAME_PERSON_SQL),
])
def test_against_sql(spark, sf, con, job, sql):
    assert_same(job(spark, sf), con, sql)


def test_search_terms():
    assert search_terms('ren "example.org" KA') == ["ren", "example.org", "KA"]
    assert search_terms("") == []
    assert search_terms('  "two words"  x') == ["two words", "x"]


def test_search_ignores_case_of_text(spark, sf):
    lower = A.account_search(spark, sf, 'REN "EXAMPLE.ORG" ka')
    upper = A.account_search(spark, sf)
    assert sorted(lower.collect()) == sorted(upper.collect())


def test_empty_search_matches_all(spark, sf):
    assert A.account_search(spark, sf, "").count() == A.accounts_newest(spark, sf, 10**6).count()


def test_percent_is_literal(spark):
    from turnstile.operators.directory import account_search
    df = spark.createDataFrame([(1, "a%b", "", "", ""), (2, "axb", "", "", "")],
                               "id long, username string, email string, first_name string, last_name string")
    assert [r.id for r in account_search(df, "a%b").collect()] == [1]
    assert [r.id for r in account_search(df, "_").collect()] == []


def test_similar_accounts_equal_a_comparison_of_all(spark):
    """Made-up sets with repeats, single elements and none, against every pair."""
    draw = random.Random(5)
    sets = [(i, sorted(draw.sample("abcdefghijkl", draw.choice([0, 1, 2, 3, 4, 6, 9])))) for i in range(150)]
    large = [f"x{k}" for k in range(70)]
    sets += [(150 + i, sorted(draw.sample(large, draw.choice([20, 29, 31, 45, 59, 62])))) for i in range(60)]
    for at_least in (0.3, 0.5, 0.8):
        got = {(r.account_id, r.other_id): r.similarity for r in
               similar_pairs(spark.createDataFrame(sets, "id long, elements array<string>"), at_least).collect()}
        want = {(i, j): len(set(a) & set(b)) / len(set(a) | set(b)) for i, a in sets for j, b in sets if i < j and (a or b)}
        assert got == {pair: s for pair, s in want.items() if s >= at_least}


def test_text_of_an_account(spark):
    """Case and white space of made-up names don't matter, and a text under three characters has no triples."""
    rows = [("ÉVA  ", "　Li", "eva.li@x@y"), ("éva", "li", " EVA.LI"), ("", "", "@x"), ("a", "", "b")]
    got = spark.createDataFrame(rows, "first_name string, last_name string, email string").select(
        account_text().alias("t"), triples(account_text()).alias("g")).collect()
    assert [r.t for r in got] == ["éva li eva.li", "éva li eva.li", "", "a b"]
    assert got[0].g == ["éva", "va ", "a l", " li", "li ", "i e", " ev", "eva", "va.", "a.l", ".li"]
    assert got[2].g == [] and got[3].g == ["a b"]


def test_keys_of_similar_accounts_are_not_broadcast(spark):
    """A few made-up sets have so many keys that no task may get them all."""
    sets = spark.createDataFrame([(i, [f"{i % 7}{k}" for k in range(20)]) for i in range(20)], "id long, elements array<string>")
    plan = similar_pairs(sets)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan
