"""The account directory: list, filter, search, page, count and audit accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import py_strip, search_terms

LIST_COLUMNS = ["username", "email", "first_name", "last_name", "is_staff", "is_superuser",
                "is_active", "last_login", "date_joined"]
SEARCH_FIELDS = ["username", "email", "first_name", "last_name"]


def account_list(accounts: DataFrame) -> DataFrame:
    """The list view: id and the nine listed columns."""
    return accounts.select("id", *LIST_COLUMNS)


def account_filter_flags(accounts: DataFrame, is_staff: bool | None = None,
                         is_superuser: bool | None = None, is_active: bool | None = None) -> DataFrame:
    """Keep accounts whose flags equal every parameter that is set (AND); unset filters nothing."""
    conds = [F.col(name) == F.lit(value) for name, value in
             (("is_staff", is_staff), ("is_superuser", is_superuser), ("is_active", is_active))
             if value is not None]
    return accounts.where(reduce(lambda a, b: a & b, conds)) if conds else accounts


def group_ids(groups: DataFrame, name: str) -> DataFrame:
    """Ids of the groups named exactly ``name`` (case-sensitive)."""
    return groups.where(F.col("name") == F.lit(name)).select(F.col("id").alias("group_id"))


def account_filter_group(accounts: DataFrame, links: DataFrame, groups: DataFrame | None = None,
                         group_name: str | None = None, group_id: int | None = None) -> DataFrame:
    """Members of a group, each once (semi join); with neither name nor id, accounts in no group."""
    if group_name is None and group_id is None:
        return accounts.join(links.select(F.col("user_id").alias("id")), "id", "left_anti")
    if group_name is not None:
        members = links.join(group_ids(groups, group_name), "group_id", "left_semi")
    else:
        members = links.where(F.col("group_id") == F.lit(group_id))
    return accounts.join(members.select(F.col("user_id").alias("id")), "id", "left_semi")


def search_condition(text: str, fields: list[str] = SEARCH_FIELDS) -> Column:
    """Every term of ``text`` is a case-insensitive substring of at least one field.

    ``%`` and ``_`` are ordinary characters (a plain substring test, not LIKE).
    Empty text matches everything.
    """
    conds = []
    for term in search_terms(text):
        t = F.upper(F.lit(term))
        conds.append(reduce(lambda a, b: a | b,
                            [F.coalesce(F.upper(F.col(f)).contains(t), F.lit(False)) for f in fields]))
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def account_search(accounts: DataFrame, text: str) -> DataFrame:
    return accounts.where(search_condition(text))


def account_page(accounts: DataFrame, page: int, size: int = 100) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows, newest joiners first, ties by id descending."""
    ordered = accounts.orderBy(F.col("date_joined").desc(), F.col("id").desc())
    return ordered.offset((page - 1) * size).limit(size)


def accounts_newest(accounts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest ids."""
    return (accounts.select("id", "username", "is_superuser", "date_joined")
            .orderBy(F.col("id").desc()).limit(k))


def account_counts(accounts: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Counts beside the list filters: all, each flag value (zeros kept) and each group."""
    flags = ["is_staff", "is_superuser", "is_active"]
    aggs = [F.count(F.lit(1)).alias("all")]
    for f in flags:
        aggs += [F.count_if(F.col(f)).alias(f"{f}_true"), F.count_if(~F.col(f)).alias(f"{f}_false")]
    pairs = ["'all', 'all', `all`"] + [f"'{f}', '{v}', `{f}_{v}`" for f in flags for v in ("true", "false")]
    stacked = accounts.agg(*aggs).selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (facet, value, accounts)")
    members = links.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    per_group = (groups.join(members, groups.id == members.group_id, "left")
                 .groupBy(groups.name.alias("value"))
                 .agg(F.count_distinct("user_id").alias("accounts"))
                 .select(F.lit("group").alias("facet"), "value", "accounts"))
    return stacked.select("facet", "value", F.col("accounts").cast("bigint")).unionByName(per_group)


def account_roles(accounts: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Each account with the sorted, distinct names of its groups (empty when none)."""
    named = links.join(groups.select(F.col("id").alias("group_id"), "name"), "group_id")
    roles = named.groupBy(F.col("user_id").alias("id")).agg(F.array_sort(F.collect_set("name")).alias("groups"))
    return (accounts.select("id", "username").join(roles, "id", "left")
            .select("id", "username", F.coalesce("groups", F.array().cast("array<string>")).alias("groups")))


def dormant_accounts(accounts: DataFrame, at: Column, days: int = 90) -> DataFrame:
    """Active accounts with no login in the ``days`` before ``at``, or never."""
    day = 86_400_000_000
    since = F.floor((F.unix_micros(at) - F.unix_micros("last_login")) / F.lit(day)).cast("int")
    stale = F.unix_micros("last_login") < F.unix_micros(at) - F.lit(days * day)
    return (accounts.where(F.col("is_active") & (F.col("last_login").isNull() | stale))
            .select("id", "username", "last_login", since.alias("days_since")))


def duplicate_emails(accounts: DataFrame) -> DataFrame:
    """Emails held by two or more accounts, compared trimmed and lower-cased."""
    key = F.lower(py_strip("email"))
    return (accounts.select(key.alias("email_key"), "id").where(F.col("email_key") != "")
            .groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("accounts") >= 2))


def username_case_collisions(accounts: DataFrame) -> DataFrame:
    """Usernames that differ only in letter case, grouped under their lower-cased form."""
    return (accounts.select(F.lower("username").alias("fold_key"), "username")
            .groupBy("fold_key").agg(F.array_sort(F.collect_set("username")).alias("usernames"))
            .where(F.size("usernames") >= 2))


def role_drift(accounts: DataFrame, links: DataFrame, groups: DataFrame, teams: DataFrame) -> DataFrame:
    """Accounts whose roles disagree with what they do, one row per account and issue."""
    def members(name):
        return links.join(group_ids(groups, name), "group_id", "left_semi").select(
            F.col("user_id").alias("account_id")).distinct()

    managers = teams.where(F.col("manager_id").isNotNull()).select(F.col("manager_id").alias("account_id")).distinct()
    mgr_group = members("Manager")
    not_in_group = managers.join(mgr_group, "account_id", "left_anti").select(
        "account_id", F.lit("manager_not_in_group").alias("issue"))
    without_team = mgr_group.join(managers, "account_id", "left_anti").select(
        "account_id", F.lit("manager_group_without_team").alias("issue"))
    supers = accounts.where(F.col("is_superuser")).select(F.col("id").alias("account_id"))
    not_admin = supers.join(members("Admin"), "account_id", "left_anti").select(
        "account_id", F.lit("superuser_not_admin").alias("issue"))
    return not_in_group.unionByName(without_team).unionByName(not_admin)
