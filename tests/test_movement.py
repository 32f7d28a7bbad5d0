"""Door paths against all paths of every day, and fast moves against exact ranks."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_dir, duck
from turnstile.operators import movement
from turnstile.plans import access as A
from turnstile.plans.pipeline import stages_sql

MINUTE = 60_000_000


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_paths_against_sql(spark, name):
    assert_same(A.frequent_door_paths(spark, data_dir(name)), duck(data_dir(name)), A.FREQUENT_DOOR_PATHS_SQL)


def test_paths_that_recur_and_end_at_midnight(spark):
    """Two made-up people follow 1>1>2>1; a third repeats it, and a path across local midnight doesn't count."""
    rows, event = [], 0
    for person, days in ((1, [0]), (2, [0]), (3, [0, 1])):
        for day in days:
            for k, door in enumerate([1, 1, 2, 1] if person < 3 else [7, 8]):
                event += 1
                rows.append((event, person, (day * 1440 + k) * MINUTE, door))
    rows += [(90 + p, p, (960 - 1 + p % 2 * 2) * MINUTE, 5) for p in (1, 2)]
    df = spark.createDataFrame(rows, "event_id long, employee_id long, us long, door_id int").withColumn("ts", F.timestamp_micros("us"))
    got = {r.path: (r.doors, r.people) for r in movement.frequent_door_paths(df).collect()}
    assert got == {"1>1": (2, 2), "1>2": (2, 2), "2>1": (2, 2), "1>1>2": (3, 2), "1>2>1": (3, 2), "1>1>2>1": (4, 2)}
    assert movement.frequent_door_paths(df.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_fast_moves_within_allowed_ranks(spark, name):
    """Every move among the fastest 0.5% of its group is reported, none beyond 1.5%."""
    moves = duck(data_dir(name)).execute(stages_sql("""
        SELECT event_id, CASE WHEN count(*) OVER (PARTITION BY least(a, b), greatest(a, b)) >= 1000 THEN least(a, b) || greatest(a, b) END AS pair, us
        FROM (SELECT event_id, building AS b, lag(building) OVER w AS a, epoch_us(ts) - lag(epoch_us(ts)) OVER w AS us
              FROM valid JOIN doors USING (door_id) WINDOW w AS (PARTITION BY employee_id ORDER BY ts, event_id)) WHERE a <> b""")).df()
    groups = moves.groupby("pair", dropna=False)["us"]
    n = groups.transform("size")
    must = set(moves.event_id[groups.rank(method="max") <= 0.005 * n])
    may = set(moves.event_id[groups.rank(method="min") - 1 <= 0.015 * n])
    got = [r.event_id for r in A.impossible_moves(spark, data_dir(name)).collect()]
    assert len(got) == len(set(got)) and must <= set(got) <= may


def test_shared_badge_is_found(spark):
    """Made-up people take 10 minutes or more between buildings; one badge is at both within a minute."""
    draw = random.Random(1)
    moves = [(i, i, "B1", "B2", draw.randrange(600, 3600) * 1_000_000) for i in range(2000)] + [(5000, 7, "B2", "B1", MINUTE)]
    df = spark.createDataFrame(moves, "event_id long, employee_id long, from_building string, to_building string, move_us long")
    got = movement.impossible_moves(df).collect()
    assert min(got, key=lambda r: r.move_us).event_id == 5000
