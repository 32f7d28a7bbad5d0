"""Classify logged login requests as the login endpoint answers them.

The endpoint decodes the body as JSON, reads ``employeeId`` and ``password``
through Python's ``str()``, trims the id, and authenticates by exact
username. Here a table of logged requests is classified in one pass; the log
carries a ``password_ok`` flag instead of secrets, and no output ever carries
the body or the password.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast
from turnstile.functions.json import field_text, json_kind, strict_json
from turnstile.functions.text import py_strip


def login_parse(attempts: DataFrame) -> DataFrame:
    """Decode each body into ``employee_id``, ``has_password`` and ``parse_error``.

    ``parse_error`` is ``invalid_json`` for bodies that are not UTF-8 or not
    exactly one JSON value, ``not_object`` for other JSON values, else NULL.
    The id is the trimmed text of ``employeeId`` ('' when absent; JSON null
    reads 'None'); a password is given when its text is non-empty, untrimmed.
    """
    text = F.col("body").cast("string")
    utf8 = F.is_valid_utf8(text)
    v = F.when(utf8, strict_json(text))
    parsed = attempts.select("attempt_id", "ts", "password_ok", text.alias("_text"), v.alias("_v"))
    kind = json_kind(F.col("_v"))
    err = F.when(F.col("_v").isNull(), F.lit("invalid_json")).when(kind != "object", F.lit("not_object"))
    emp = field_text(F.col("_text"), F.col("_v"), "employeeId")
    pwd = field_text(F.col("_text"), F.col("_v"), "password")
    return parsed.select(
        "attempt_id", "ts", "password_ok",
        F.when(err.isNull(), F.coalesce(py_strip(emp), F.lit(""))).alias("employee_id"),
        F.when(err.isNull(), F.coalesce(pwd != "", F.lit(False))).alias("has_password"),
        err.alias("parse_error"))


def login_outcome(parsed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``status``, ``outcome`` and, on success, ``user{username, isStaff}``.

    First matching rule: invalid JSON 400; not an object 500; empty id or no
    password 400 missing_field; unknown username (exact, case-sensitive),
    inactive account or wrong password 401 rejected; otherwise 200 ok. The
    account side is broadcast when small, so a hot kiosk id causes no skew.
    """
    acc = bounded_broadcast(accounts.select(F.col("username").alias("_u"), F.col("is_active").alias("_active"),
                                            F.col("is_staff").alias("_staff")))
    j = parsed.join(acc, parsed.employee_id == acc._u, "left")
    status = (F.when(F.col("parse_error") == "invalid_json", F.lit(400))
              .when(F.col("parse_error") == "not_object", F.lit(500))
              .when((F.col("employee_id") == "") | ~F.col("has_password"), F.lit(400))
              .when(F.col("_u").isNull() | ~F.col("_active") | ~F.col("password_ok"), F.lit(401))
              .otherwise(F.lit(200)))
    outcome = (F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
               .when(status == 400, F.lit("missing_field"))
               .when(status == 401, F.lit("rejected"))
               .otherwise(F.lit("ok")))
    user = F.when(status == 200, F.struct(F.col("_u").alias("username"), F.col("_staff").alias("isStaff")))
    return j.select("attempt_id", "ts", "employee_id", status.alias("status"), outcome.alias("outcome"),
                    user.alias("user"))


def login_daily_summary(outcomes: DataFrame) -> DataFrame:
    from turnstile.functions.time import utc_date

    return (outcomes.groupBy(utc_date("ts").alias("day"), "status", "outcome")
            .agg(F.count(F.lit(1)).alias("attempts")))


def login_failure_bursts(outcomes: DataFrame, size: str = "15 minutes", threshold: int = 3) -> DataFrame:
    """Ids with ``threshold`` or more rejected logins in one epoch-aligned window."""
    return (outcomes.where(F.col("status") == 401)
            .groupBy("employee_id", F.window("ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .where(F.col("failures") >= threshold)
            .select("employee_id", F.col("w.start").alias("window_start"), "failures"))
