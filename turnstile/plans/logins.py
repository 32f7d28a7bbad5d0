"""Jobs over the login request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import logins
from turnstile.session import prepare
from turnstile.sources import Tables


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(prepare(spark), folder)
    return logins.login_outcome(logins.login_parse(t.login_attempts), t.auth_users)


def login_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request body decoded into id, whether a password was given and a parse error."""
    t = Tables(prepare(spark), folder)
    return logins.login_parse(t.login_attempts).select("attempt_id", "employee_id", "has_password", "parse_error")


def login_log_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request classified with the endpoint's status, outcome and returned user."""
    return _outcomes(spark, folder).select("attempt_id", "status", "outcome", "user")


def login_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per UTC day, status and outcome."""
    return logins.login_daily_summary(_outcomes(spark, folder))


def login_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with three or more rejected logins in one 15-minute window."""
    return logins.login_failure_bursts(_outcomes(spark, folder))
