"""Spread of an exposure through zones against a simulation that compares all pairs of visits."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from turnstile.functions.time import micros
from turnstile.operators import exposure
from turnstile.plans import zones as Z
from turnstile.plans.pipeline import stages_sql

MINUTE = 60_000_000
DAY = 1440 * MINUTE


def simulated(visits, zone, start, end):
    """Earliest exposures, by trying every pair of visits until nothing changes."""
    known = {}
    for person, z, a, b in visits:
        if z == zone and a < end and b > start:
            known[person] = min(known.get(person, b), max(a, start))
    changed = True
    while changed:
        changed = False
        for p, z, a, b in visits:
            for q, y, c, d in visits:
                if p != q and z == y and q in known:
                    at = max(a, c, known[q]) + 15 * MINUTE
                    if at <= min(b, d) and at < known.get(p, at + 1):
                        known[p], changed = at, True
    return known


@pytest.mark.parametrize("seed", range(3))
def test_equals_simulation(spark, seed):
    draw = random.Random(seed)
    visits = []
    for person in range(40):
        at = draw.randrange(0, 300)
        while at < 3000:
            stay = draw.choice([5, 14, 15, 16, 40, 400])
            visits.append((person, draw.randrange(4), at * MINUTE, (at + stay) * MINUTE))
            at += stay + draw.choice([1, 30, 600])
    df = spark.createDataFrame(visits, "employee_id long, zone_id long, start_us long, end_us long")
    got = exposure.exposure_trace(df, F.col("zone_id") == 0, 60 * MINUTE, 600 * MINUTE).select("employee_id", micros("exposed_at")).collect()
    want = simulated(visits, 0, 60 * MINUTE, 600 * MINUTE)
    assert {tuple(r) for r in got} == set(want.items())
    assert len(want) > 5


def test_adjoining_pieces_are_one_visit(spark):
    pieces = [(1, 7, 0, 10), (1, 7, 10, 16), (1, 8, 16, 20), (1, 7, 20, 22), (1, 7, 23, 24), (2, 7, 5, 6), (1, None, 22, 23)]
    df = spark.createDataFrame(pieces, "employee_id long, zone_id long, start_us long, end_us long")
    assert sorted(map(tuple, exposure.zone_visits(df).collect())) == [(1, 7, 0, 16), (1, 7, 20, 22), (1, 7, 23, 24), (1, 8, 16, 20), (2, 7, 5, 6)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_equals_simulation(spark, name):
    folder = data_dir(name)
    con = duck(folder)
    pieces = con.execute(stages_sql("SELECT employee_id, zone_id, s, e FROM zone_times WHERE e > s AND zone_id IS NOT NULL ORDER BY 1, 3",
                                    Z.ZONE_TIMES_SQL)).fetchall()
    visits = []
    for person, zone, start, end in pieces:
        if visits and visits[-1][:2] == (person, zone) and visits[-1][3] == start:
            start = visits.pop()[2]
        visits.append((person, zone, start, end))
    zone = con.execute("SELECT min(zone_id) FROM zones").fetchone()[0]
    start = con.execute("SELECT epoch_us(TIMESTAMP '2026-03-18')").fetchone()[0]
    got = Z.exposure_trace(spark, folder).select("employee_id", micros("exposed_at")).collect()
    assert {tuple(r) for r in got} == set(simulated(visits, zone, start, start + DAY).items())
    assert got


def test_a_crowded_zone_is_spread_over_slots(spark):
    """2,000 people in one zone for a day: no slot holds more than the people of its hour."""
    visits = spark.range(2000).select(F.col("id").alias("employee_id"), F.lit(1).cast("long").alias("zone_id"),
                                      (F.col("id") * 40 * 1_000_000).alias("start_us"),
                                      (F.col("id") * 40 * 1_000_000 + 20 * MINUTE).alias("end_us"))
    parts = exposure._slots(visits, 15 * MINUTE, 60 * MINUTE).groupBy("slot").count()
    assert parts.agg(F.max("count")).first()[0] < 150
