"""Traffic jobs against reference SQL; approximate jobs against exact answers."""

import datetime as dt

import pytest

from tests.conftest import assert_same, duck
from turnstile.plans import traffic as T
from turnstile.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,sql", [
    (T.traffic_windows, T.TRAFFIC_WINDOWS_SQL),
    (T.traffic_windows_sliding, T.TRAFFIC_WINDOWS_SLIDING_SQL),
    (T.traffic_peaks, T.TRAFFIC_PEAKS_SQL),
    (T.building_shift_peaks, T.BUILDING_SHIFT_PEAKS_SQL),
    (T.door_daily_usage, T.DOOR_DAILY_USAGE_SQL),
    (T.decision_queue_replay, T.DECISION_QUEUE_SQL),
])
def test_against_sql(spark, sf, con, job, sql):
    assert_same(job(spark, sf), con, sql)


def test_approx_visitors_within_ten_percent(spark, sf, con):
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT door_id, CAST(make_timestamp(epoch_us(ts)) AS DATE), count(DISTINCT employee_id) "
        "FROM (" + T.stages_sql("SELECT * FROM valid") + ") WHERE door_id IS NOT NULL GROUP BY ALL").fetchall()}
    got = {(r.door_id, r.day): r.visitors_est for r in T.approx_door_visitors(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v


def test_lag_quantiles_within_rank_error(spark, sf):
    import numpy as np
    from pyspark.sql import functions as F
    v = Pipeline(spark, sf).valid_swipes()
    lags = {}
    for r in v.select(F.to_date("ts").alias("d"),
                      ((F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6).alias("lag")).collect():
        lags.setdefault(r.d, []).append(r.lag)
    for r in T.ingest_lag_quantiles(spark, sf).collect():
        xs = np.sort(np.array(lags[r.day]))
        assert r.events == len(xs)
        for q, val in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo = xs[max(0, int(np.floor((q - 0.01) * len(xs))) - 1)]
            hi = xs[min(len(xs) - 1, int(np.ceil((q + 0.01) * len(xs))))]
            assert lo <= val <= hi


def test_forecast_beats_flat_baseline_on_held_out_week(spark, sf):
    """Learn from the weeks before 2026-03-30 and score against that week's real traffic."""
    horizon = "2026-03-30 00:00"
    fc = {r.window_start: r.expected_total for r in T.traffic_forecast(spark, sf, horizon).collect()}
    actual = {r.window_start: r.total for r in T.traffic_windows(spark, sf).collect()
              if dt.datetime(2026, 3, 30) <= r.window_start < dt.datetime(2026, 4, 6)}
    slots = [dt.datetime(2026, 3, 30) + dt.timedelta(minutes=15 * i) for i in range(7 * 96)]
    total = sum(actual.values())
    assert abs(sum(fc.values()) - total) < 0.05 * total
    history = [r for r in T.traffic_windows(spark, sf).collect() if r.window_start < dt.datetime(2026, 3, 30)]
    span = max(r.window_start for r in history) - min(r.window_start for r in history)
    flat = sum(r.total for r in history) / (span / dt.timedelta(minutes=15) + 1)
    err_model = sum(abs(fc.get(s, 0.0) - actual.get(s, 0)) for s in slots)
    err_flat = sum(abs(flat - actual.get(s, 0)) for s in slots)
    assert err_model < 0.8 * err_flat


def test_forecast_follows_the_history(spark, sf):
    """The seven days start right after the last swipe; without swipes nothing is forecast."""
    last = max(r.window_start for r in T.traffic_windows(spark, sf).collect())
    starts = [r.window_start for r in T.traffic_forecast(spark, sf).collect()]
    assert last < min(starts) and max(starts) <= last + dt.timedelta(days=7) and len(starts) == len(set(starts))
    from turnstile.operators.traffic import traffic_forecast
    assert traffic_forecast(spark.createDataFrame([], "ts timestamp, direction string")).count() == 0
