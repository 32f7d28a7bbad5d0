"""Restated attendance against working out every date anew, and learned shifts against all divisions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_dir, duck
from turnstile.operators import restatements, shifts
from turnstile.operators.attendance import daily_attendance
from turnstile.operators.passback import decide_and_pair
from turnstile.plans import attendance as T
from turnstile.plans.pipeline import Pipeline

HOUR = 3_600_000_000


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_restatements_against_sql(spark, name):
    assert_same(T.attendance_restatements(spark, data_dir(name)), duck(data_dir(name)), T.ATTENDANCE_RESTATEMENTS_SQL)


@pytest.mark.parametrize("seed", range(2))
def test_swipes_landing_days_late_in_any_order(spark, seed):
    """Reports of made-up people, some of whose swipes land up to five days late, a few stamped too late."""
    draw = random.Random(seed)
    swipes = []
    for event_id in range(600):
        made = draw.randrange(0, 240) * HOUR
        landed = max(0, made + draw.choice([0, 0, 1, 8, 30, 55, 120, -3]) * HOUR)
        swipes.append((event_id, draw.randrange(12), made, draw.choice(["IN", "OUT"]), 1, landed))
    df = (spark.createDataFrame(swipes, "event_id long, employee_id long, made long, direction string, door_id int, landed long")
          .withColumns({"ts": F.timestamp_micros("made"), "received_at": F.timestamp_micros("landed")}).drop("made", "landed"))
    daily = lambda rows: {(r.employee_id, r.day): (r.first_in, r.last_out, r.onsite_us) for r in
                          daily_attendance(decide_and_pair(rows)[1]).withColumn("day", F.unix_date("work_date")).collect()}
    final, reported = daily(df), {}
    for day in range(11):
        known = daily(df.where(F.unix_micros("received_at") < (24 * (day + 1) + 6) * HOUR))
        reported |= {key: row for key, row in known.items() if key[1] == day}
    want = {(*key, (reported.get(key) or (None,))[-1], (final.get(key) or (None,))[-1])
            for key in final.keys() | reported.keys() if final.get(key) != reported.get(key)}
    stays = decide_and_pair(df)[1]
    days = restatements.days_to_check(df, stays)
    got = restatements.restatements(restatements.reported_attendance(df, days), daily_attendance(stays), days)
    assert {(r.employee_id, r.day, r.reported_us, r.final_us) for r in got.withColumn("day", F.unix_date("work_date")).collect()} == want
    assert want


def squared_error(parts):
    return sum(((np.array(p) - np.mean(p)) ** 2).sum() for p in parts)


@pytest.mark.parametrize("seed", range(30))
def test_division_is_the_best_of_all(seed):
    draw = random.Random(seed)
    values = sorted(draw.sample(range(100), draw.randrange(1, 9)))
    weights = [draw.randrange(1, 5) for _ in values]
    parts = draw.randrange(1, 5)
    repeated = lambda cuts: [[v for i in range(a, b) for v in [values[i]] * weights[i]] for a, b in itertools.pairwise([0, *cuts])]
    ends = shifts.best_division(np.array(values, float), np.array(weights), parts)
    assert len(ends) == min(parts, len(values)) and ends == sorted(set(ends))
    least = min(squared_error(repeated([*cuts, len(values)])) for cuts in itertools.combinations(range(1, len(values)), len(ends) - 1))
    assert squared_error(repeated(ends)) == pytest.approx(least)


@pytest.mark.parametrize("max_times", [100_000, 2_000])
def test_shifts_of_the_site(spark, sf, max_times):
    """Usual arrivals equal plain SQL; the division is within 1.05 of the best, also with counted steps."""
    p = Pipeline(spark, sf)
    arrivals = shifts.usual_arrivals(p.valid_swipes(), p.tables.team_members)
    rows = shifts.learn_shifts(arrivals, max_times=max_times).toPandas()
    con = duck(sf)
    want = con.execute("""
      SELECT employee_id, median(us) / 1e6 FROM (
        SELECT employee_id, min((epoch_us(ts) + 28800000000) % 86400000000) AS us FROM badge_events
        WHERE upper(trim(direction)) = 'IN' AND event_id IS NOT NULL AND employee_id IN (SELECT employee_id FROM team_members) AND ts IS NOT NULL
        GROUP BY employee_id, (epoch_us(ts) + 28800000000) // 86400000000) GROUP BY 1""").fetchall()
    assert dict(zip(rows.employee_id, rows.usual_in_s)) == pytest.approx(dict(want))
    times = np.sort(rows.usual_in_s.to_numpy())
    x = times - times.mean()
    n, s, q = np.arange(len(x) + 1), np.append(0, x.cumsum()), np.append(0, (x * x).cumsum())
    cost = lambda i, j: q[j] - q[i] - (s[j] - s[i]) ** 2 / (n[j] - n[i])
    least = min(cost(0, i) + (cost(i, j := np.arange(i + 1, len(x))) + cost(j, len(x))).min() for i in range(1, len(x) - 1))
    groups = rows.groupby("shift")
    assert sorted(groups.groups) == [1, 2, 3]
    assert ((rows.usual_in_s - rows.shift_start_s) ** 2).sum() <= 1.05 * least
    assert groups.usual_in_s.mean().to_numpy() == pytest.approx(groups.shift_start_s.first().to_numpy())


def test_fewer_people_than_shifts(spark):
    none = spark.createDataFrame([], "employee_id long, usual_us double")
    assert shifts.learn_shifts(none).collect() == []
    two = spark.createDataFrame([(1, 5e6), (2, 5e6), (3, 8e6)], "employee_id long, usual_us double")
    assert sorted(map(tuple, shifts.learn_shifts(two).collect())) == [(1, 1, 5.0, 5.0), (2, 1, 5.0, 5.0), (3, 2, 8.0, 8.0)]
