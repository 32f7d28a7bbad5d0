"""Jobs over the account directory: the admin list page, searches, counts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.functions.time import utc_instant
from turnstile.operators import directory, likeness
from turnstile.plans.pipeline import WHITE_SPACE_CLASS
from turnstile.sources import Tables

SEARCH_TEXT = 'ren "example.org" KA'


def account_filter_flags(spark: SparkSession, folder: str, is_staff: bool | None = False,
                         is_superuser: bool | None = None, is_active: bool | None = False) -> DataFrame:
    """Accounts matching chosen flag values; by default inactive accounts that are not staff."""
    t = Tables(spark, folder)
    return (directory.account_filter_flags(t.auth_users, is_staff, is_superuser, is_active)
            .select("id", "username", "is_staff", "is_superuser", "is_active"))


def account_search(spark: SparkSession, folder: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Accounts whose username, email, first or last name contain every term of ``text``."""
    t = Tables(spark, folder)
    return directory.account_search(t.auth_users, text).select("id", "username", "email", "first_name", "last_name")


def admin_user_list_page(spark: SparkSession, folder: str, is_active: bool | None = True,
                         group: str | None = "Employee", text: str = "ren", page: int = 2,
                         size: int = 100) -> DataFrame:
    """One page of the account list: flag and group filters, search, newest joiners first."""
    t = Tables(spark, folder)
    rows = directory.account_filter_flags(t.auth_users, is_active=is_active)
    if group is not None:
        rows = directory.account_filter_group(rows, t.user_group_links, t.auth_groups, group_name=group)
    rows = directory.account_search(rows, text)
    return directory.account_list(directory.account_page(rows, page, size))


def group_members(spark: SparkSession, folder: str, group: str = "Manager") -> DataFrame:
    """Accounts in the group named exactly ``group``, each once."""
    t = Tables(spark, folder)
    return directory.account_filter_group(t.auth_users, t.user_group_links, t.auth_groups,
                                          group_name=group).select("id", "username")


def accounts_without_group(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that belong to no group."""
    t = Tables(spark, folder)
    return directory.account_filter_group(t.auth_users, t.user_group_links).select("id", "username", "is_active")


def account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts shown beside the list filters."""
    t = Tables(spark, folder)
    return directory.account_counts(t.auth_users, t.user_group_links, t.auth_groups)


def accounts_newest(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest ids (the documented database check)."""
    return directory.accounts_newest(Tables(spark, folder).auth_users, k)


def account_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Each account with the sorted list of its group names."""
    t = Tables(spark, folder)
    return directory.account_roles(t.auth_users, t.user_group_links, t.auth_groups)


def dormant_accounts(spark: SparkSession, folder: str, at: str = "2026-04-06 00:00", days: int = 90) -> DataFrame:
    """Active accounts with no login in the ``days`` before ``at``, or never."""
    return directory.dormant_accounts(Tables(spark, folder).auth_users, utc_instant(at), days)


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses shared by several accounts, ignoring case and surrounding spaces."""
    return directory.duplicate_emails(Tables(spark, folder).auth_users)


def username_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames that differ only in letter case."""
    return directory.username_case_collisions(Tables(spark, folder).auth_users)


def role_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose group roles disagree with the teams they manage or their superuser flag."""
    t = Tables(spark, folder)
    return directory.role_drift(t.auth_users, t.user_group_links, t.auth_groups, t.org_teams)


def likely_same_person(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts whose names and emails are nearly alike: maybe one person with two badges."""
    users = Tables(spark, folder).auth_users
    return likeness.similar_pairs(users.select("id", likeness.triples(likeness.account_text()).alias("elements")))


# Reference SQL (DuckDB dialect) for the directory jobs at their default parameters.
_SEARCH_FIELDS_SQL = ["username", "email", "first_name", "last_name"]


def _term_sql(term: str) -> str:
    return "(" + " OR ".join(f"contains(upper({f}), upper('{term}'))" for f in _SEARCH_FIELDS_SQL) + ")"


def _in_group_sql(name: str) -> str:
    return (f"SELECT l.user_id FROM user_group_links l JOIN auth_groups g ON g.id = l.group_id "
            f"WHERE g.name = '{name}'")


FLAG_FILTER_SQL = ("SELECT id, username, is_staff, is_superuser, is_active FROM auth_users "
                   "WHERE is_staff = false AND is_active = false")
ACCOUNT_SEARCH_SQL = ("SELECT id, username, email, first_name, last_name FROM auth_users WHERE "
                      + " AND ".join(_term_sql(t) for t in ["ren", "example.org", "KA"]))
ADMIN_LIST_PAGE_SQL = f"""
SELECT id, username, email, first_name, last_name, is_staff, is_superuser, is_active,
       make_timestamp(epoch_us(last_login)) AS last_login, make_timestamp(epoch_us(date_joined)) AS date_joined
FROM auth_users
WHERE is_active AND id IN ({_in_group_sql('Employee')}) AND {_term_sql('ren')}
ORDER BY date_joined DESC, id DESC LIMIT 100 OFFSET 100
"""
GROUP_MEMBERS_SQL = f"SELECT id, username FROM auth_users WHERE id IN ({_in_group_sql('Manager')})"
ACCOUNTS_WITHOUT_GROUP_SQL = ("SELECT id, username, is_active FROM auth_users "
                              "WHERE id NOT IN (SELECT user_id FROM user_group_links)")
ACCOUNT_COUNTS_SQL = """
SELECT 'all' AS facet, 'all' AS value, CAST(count(*) AS BIGINT) AS accounts FROM auth_users
UNION ALL SELECT 'is_staff', 'true', count(*) FILTER (WHERE is_staff) FROM auth_users
UNION ALL SELECT 'is_staff', 'false', count(*) FILTER (WHERE NOT is_staff) FROM auth_users
UNION ALL SELECT 'is_superuser', 'true', count(*) FILTER (WHERE is_superuser) FROM auth_users
UNION ALL SELECT 'is_superuser', 'false', count(*) FILTER (WHERE NOT is_superuser) FROM auth_users
UNION ALL SELECT 'is_active', 'true', count(*) FILTER (WHERE is_active) FROM auth_users
UNION ALL SELECT 'is_active', 'false', count(*) FILTER (WHERE NOT is_active) FROM auth_users
UNION ALL SELECT 'group', g.name, count(DISTINCT u.id)
  FROM auth_groups g LEFT JOIN user_group_links l ON l.group_id = g.id LEFT JOIN auth_users u ON u.id = l.user_id
  GROUP BY g.name
"""
ACCOUNTS_NEWEST_SQL = ("SELECT id, username, is_superuser, make_timestamp(epoch_us(date_joined)) AS date_joined "
                       "FROM auth_users ORDER BY id DESC LIMIT 20")
ACCOUNT_ROLES_SQL = """
SELECT u.id, u.username,
       coalesce(list_sort(list(DISTINCT g.name) FILTER (WHERE g.name IS NOT NULL)), CAST([] AS VARCHAR[])) AS groups
FROM auth_users u LEFT JOIN user_group_links l ON l.user_id = u.id LEFT JOIN auth_groups g ON g.id = l.group_id
GROUP BY u.id, u.username
"""
DORMANT_ACCOUNTS_SQL = """
SELECT id, username, make_timestamp(epoch_us(last_login)) AS last_login,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-06 00:00:00+00') - epoch_us(last_login)) / 86400000000) AS INTEGER) AS days_since
FROM auth_users
WHERE is_active AND (last_login IS NULL
      OR epoch_us(last_login) < epoch_us(TIMESTAMPTZ '2026-04-06 00:00:00+00') - 90 * CAST(86400000000 AS BIGINT))
"""
DUPLICATE_EMAILS_SQL = f"""
SELECT email_key, CAST(count(*) AS BIGINT) AS accounts, list_sort(list(id)) AS ids
FROM (SELECT lower(regexp_replace(email, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')) AS email_key, id FROM auth_users)
WHERE email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""
USERNAME_CASE_COLLISIONS_SQL = """
SELECT lower(username) AS fold_key, list_sort(list(DISTINCT username)) AS usernames
FROM auth_users GROUP BY lower(username) HAVING count(DISTINCT username) >= 2
"""
ROLE_DRIFT_SQL = f"""
WITH mgr AS ({_in_group_sql('Manager')}), adm AS ({_in_group_sql('Admin')}),
     tm AS (SELECT DISTINCT manager_id FROM org_teams WHERE manager_id IS NOT NULL)
SELECT manager_id AS account_id, 'manager_not_in_group' AS issue FROM tm WHERE manager_id NOT IN (SELECT user_id FROM mgr)
UNION SELECT user_id, 'manager_group_without_team' FROM mgr WHERE user_id NOT IN (SELECT manager_id FROM tm)
UNION SELECT id, 'superuser_not_admin' FROM auth_users WHERE is_superuser AND id NOT IN (SELECT user_id FROM adm)
"""
LIKELY_SAME_PERSON_SQL = f"""
WITH texts AS (
  SELECT id, trim(regexp_replace(lower(concat_ws(' ', first_name, last_name, split_part(email, '@', 1))), '{WHITE_SPACE_CLASS}+', ' ', 'g')) AS t
  FROM auth_users),
sets AS (SELECT id, list_distinct([t[i:i + 2] FOR i IN range(1, len(t) - 1)]) AS g FROM texts WHERE len(t) >= 3)
SELECT a.id AS account_id, b.id AS other_id, len(list_intersect(a.g, b.g)) / len(list_distinct(a.g || b.g)) AS similarity
FROM sets a JOIN sets b ON a.id < b.id WHERE len(list_intersect(a.g, b.g)) * 2 >= len(list_distinct(a.g || b.g))"""
