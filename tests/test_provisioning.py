"""Provisioning jobs against straightforward Python re-implementations of the seed and sync rules."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest


def _reject_constant(name):
    raise ValueError(name)


def load(text):
    if text is None:
        return None, "bad"
    try:
        return json.loads(text, parse_constant=_reject_constant), None
    except ValueError:
        return None, "bad"


def as_text(v):
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def normalize(rec: dict, default: bool):
    user = as_text(rec["username"]).strip() if "username" in rec else ""
    if not user:
        return None
    email = as_text(rec["email"]).strip() if "email" in rec else ""
    flags = tuple(bool(rec[k]) if k in rec else default for k in ("is_staff", "is_superuser"))
    return user, email, flags


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def manifests(folder):
    out = []
    for m in sorted(rows(folder, "setup_manifests"), key=lambda r: r["file_name"]):
        v, err = load(m["content"])
        out.append((m["file_name"], v if not err and isinstance(v, dict) else None))
    return out


def test_seed_source_reads_whole_files(spark, tmp_path):
    from turnstile.sources.manifests import seed_source
    (tmp_path / "a.json").write_text('{\n  "groups": ["Admin"]\n}\n')
    (tmp_path / "b.json").write_text('[1,\n 2]')
    got = {os.path.basename(r.file_name): r.content for r in seed_source(spark, str(tmp_path)).collect()}
    assert got == {"a.json": '{\n  "groups": ["Admin"]\n}\n', "b.json": '[1,\n 2]'}


def test_rights_and_their_use(spark):
    """Made-up accounts: unbroken periods, a change of email inside one, a right given back, and logins at the edges."""
    from datetime import datetime

    from pyspark.sql import functions as F

    from turnstile.operators import rights
    day = lambda d: None if d is None else datetime(2026, 3, d)
    history = [("ann", 1, None, True, False), ("ann", 2, day(3), True, True), ("ann", 3, day(5), True, True), ("ann", 4, day(8), False, True),
               ("ann", 5, day(9), True, False), ("bob", 1, day(4), False, False), ("cy", 1, day(2), True, None)]
    versions = spark.createDataFrame(history, "username string, version int, valid_from timestamp, is_staff boolean, is_superuser boolean")
    periods = rights.rights_periods(versions)
    logins = [("ann", 200, day(1)), ("ann", 200, day(3)), ("ann", 401, day(6)), ("ann", 200, day(8)), ("Ann", 200, day(6)), ("bob", 200, day(5))]
    tried = spark.createDataFrame(logins, "name string, status int, ts timestamp").withColumn(
        "user", F.when(F.col("status") == 200, F.struct(F.col("name").alias("username"), F.lit(True).alias("isStaff"))))
    assert sorted(map(tuple, rights.rights_use(periods, tried).collect())) == [
        ("ann", "staff", 1, None, day(8), 2, day(3)), ("ann", "staff", 5, day(9), None, 0, None),
        ("ann", "superuser", 2, day(3), day(9), 2, day(8)), ("cy", "staff", 1, day(2), None, 0, None)]
