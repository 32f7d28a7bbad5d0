"""Inner zones: jobs against reference SQL, their laws and a small worked example."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from turnstile.operators import zones
from turnstile.operators.sequence import bucket_column, busy_keys
from turnstile.plans import zones as Z
from turnstile.plans.pipeline import Pipeline


@pytest.mark.parametrize("job,sql", [(Z.door_dwell_by_zone, Z.DOOR_DWELL_BY_ZONE_SQL), (Z.zone_limit_breaches, Z.ZONE_LIMIT_BREACHES_SQL)])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


def test_dwell_adds_up_to_time_on_site(spark, sf):
    dwell = Z.door_dwell_by_zone(spark, sf).groupBy("employee_id", "work_date").agg(F.sum("dwell_us").alias("onsite_us"))
    daily = Pipeline(spark, sf).daily().select("employee_id", "work_date", "onsite_us")
    assert sorted(dwell.collect()) == sorted(daily.collect())


def test_people_who_change_places_do_not_split_a_breach(spark):
    us = lambda minute: minute * 60_000_000
    times = spark.createDataFrame(
        [(1, 7, us(0), us(30)), (2, 7, us(10), us(20)), (3, 7, us(20), us(40)), (4, 7, us(50), us(60)), (5, None, us(0), us(60))],
        "employee_id long, zone_id long, start_us long, end_us long")
    limits = spark.createDataFrame([(7, 1), (8, None)], "zone_id long, max_people int")
    at = lambda minute: dt.datetime(1970, 1, 1, 0, minute)
    rows = zones.limit_breaches(times, limits).select(
        "zone_id", F.date_format("breach_start", "HH:mm"), F.date_format("breach_end", "HH:mm"), "peak").collect()
    assert [tuple(r) for r in rows] == [(7, f"{at(10):%H:%M}", f"{at(30):%H:%M}", 2)]


def test_a_stuck_reader_is_spread_over_minutes(spark):
    """20,000 swipes of one badge in a day beside a badge with one: only the first is split."""
    start = 1_772_400_000
    df = (spark.range(20_001).withColumn("employee_id", F.when(F.col("id") < 20_000, 1).otherwise(2).cast("long"))
          .withColumn("ts", F.timestamp_seconds(start + F.col("id"))))
    busy = busy_keys(df)
    assert [r.employee_id for r in busy.collect()] == [1]
    spread = bucket_column(df, "employee_id", "ts", 86_400_000_000, busy).groupBy("employee_id").agg(
        F.count_distinct("_seq_bucket").alias("n")).collect()
    assert {r.employee_id: r.n for r in spread}[1] > 300
