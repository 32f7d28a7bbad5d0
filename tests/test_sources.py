"""Sources and sinks: exact round trips, declared schemas and no overwriting."""

import datetime as dt
import os

import pytest

from turnstile import schemas
from turnstile.sources import Tables, table_sink, table_source, write_snapshot


def test_tables_use_declared_schemas(spark, sf):
    t = Tables(spark, sf)
    for name, schema in schemas.INPUTS.items():
        assert t.read(name).schema == schema


def test_partitioned_round_trip(spark, tmp_path):
    rows = [(1, dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 8), None), (2, dt.date(2026, 3, 3), None, "x"),
            (3, dt.date(2026, 3, 3), dt.datetime(2026, 3, 3, 9, 30), "y")]
    df = spark.createDataFrame(rows, "id long, work_date date, ts timestamp, note string")
    out = write_snapshot(df, str(tmp_path / "snap"), partition_by=["work_date"])
    assert out.schema == df.schema
    assert sorted(out.collect()) == sorted(df.collect())
    visible = sorted(f for f in os.listdir(tmp_path / "snap") if not f.startswith("."))
    assert visible == ["_SUCCESS", "work_date=2026-03-02", "work_date=2026-03-03"]


def test_snapshot_never_overwrites(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id long")
    write_snapshot(df, str(tmp_path / "t"))
    with pytest.raises(Exception):
        write_snapshot(df, str(tmp_path / "t"))


def test_sink_then_source(spark, tmp_path):
    df = spark.createDataFrame([(1, "A"), (2, None)], "id long, name string")
    table_sink(df, str(tmp_path / "groups"), mode="overwrite")
    back = table_source(spark, str(tmp_path / "groups"), schemas.AUTH_GROUPS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_ranks_over_several_ranges(spark):
    from turnstile.functions.ranks import with_rank
    from pyspark.sql import functions as F
    names = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("name")).repartition(7)
    ranked = with_rank(names, F.col("name").cast("binary"), "n").orderBy("n").collect()
    assert [r.n for r in ranked] == list(range(1, 5001))
    assert [r.name for r in ranked] == sorted(r.name for r in ranked)


def test_dimension_joins_agree(spark):
    """A side that is too large in rows or bytes is shuffled, with the same rows as a result."""
    from turnstile.functions import joins
    dim = spark.range(50).selectExpr("id k", "repeat('x', 10) v", "array(id) a")
    fact = spark.range(200).selectExpr("id % 60 k")
    small, large = (joins.join_dim(fact, dim, "k", max_rows=n) for n in (50, 49))
    assert sorted(small.collect()) == sorted(large.collect())
    hinted = [d._jdf.queryExecution().analyzed().toString() for d in (small, large)]
    assert "strategy=broadcast" in hinted[0] and "strategy=broadcast" not in hinted[1]
