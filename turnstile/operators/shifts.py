"""The site's shifts, learned from when people usually arrive."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_DAY, micros
from turnstile.operators.attendance import UTC_PLUS_8_US

# Different arrival times that are told apart; with more, times within about a second count as one.
MAX_TIMES = 100_000


def usual_arrivals(swipes: DataFrame, members: DataFrame, offset_us: int = UTC_PLUS_8_US) -> DataFrame:
    """``employee_id`` and ``usual_us``: the median, over the local days on which a member came in, of the
    time of day of the first IN, in microseconds."""
    local = micros("ts") + F.lit(offset_us)
    first = (swipes.where(F.col("direction") == "IN").groupBy("employee_id", F.floor(local / MICROS_PER_DAY).alias("day"))
             .agg((F.min(local) % MICROS_PER_DAY).alias("at")))
    return (first.join(members.select("employee_id").distinct(), "employee_id", "left_semi")
            .groupBy("employee_id").agg(F.percentile("at", 0.5).alias("usual_us")))


def best_division(values: np.ndarray, weights: np.ndarray, parts: int) -> list[int]:
    """Where to cut the ascending ``values`` into ``parts`` so that the weighted squared distances
    from the parts' means add up to the least: the index after each part's last value.

    Dynamic programming over the number of parts. The best last cut never moves down as more
    values are taken in, so each layer is solved by halves in m log m steps.
    """
    m = len(values)
    parts = min(parts, m)
    x, w = (values - values.mean()).astype(np.longdouble), weights.astype(np.longdouble)
    n, s, q = (np.concatenate([[0], np.cumsum(v)]) for v in (w, w * x, w * x * x))

    def cost(i, j):
        return q[j] - q[i] - (s[j] - s[i]) ** 2 / (n[j] - n[i])

    best = np.full(m + 1, np.inf, np.longdouble)
    best[1:] = cost(0, np.arange(1, m + 1))
    cuts = []
    for part in range(2, parts + 1):
        new, cut = np.full(m + 1, np.inf, np.longdouble), np.zeros(m + 1, int)
        # The last part is asked for all values only.
        halves = [(part, m, part - 1, m - 1)] if part < parts else [(m, m, part - 1, m - 1)]
        while halves:
            low, high, first, last = halves.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(j - 1, last) + 1)
            total = best[i] + cost(i, j)
            at = int(total.argmin())
            new[j], cut[j] = total[at], i[at]
            halves += [(low, j - 1, first, cut[j]), (j + 1, high, cut[j], last)]
        best = new
        cuts.append(cut)
    ends = [m]
    for cut in reversed(cuts):
        ends.append(int(cut[ends[-1]]))
    return ends[::-1]


def learn_shifts(arrivals: DataFrame, shifts: int = 3, max_times: int = MAX_TIMES) -> DataFrame:
    """``employee_id``, ``shift`` from 1 by time of day, ``shift_start_s``, its mean, and ``usual_in_s``.

    The driver gets one row for each different arrival time, ``max_times`` at most, never one for
    each person: with more different times than that, they are counted in as many steps of equal length.
    ``arrivals`` is read several times and should be stored.
    """
    low, high, different = arrivals.agg(F.min("usual_us"), F.max("usual_us"), F.count_distinct("usual_us")).first()
    spark = arrivals.sparkSession
    if not different:
        return spark.createDataFrame([], "employee_id long, shift int, shift_start_s double, usual_in_s double")
    step = F.col("usual_us") if different <= max_times else F.floor((F.col("usual_us") - low) / ((high - low) / (max_times - 1)))
    table = (arrivals.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("usual_us").alias("total"), F.max("usual_us").alias("last"))
             .toPandas().sort_values("step"))
    n, total, last = table["n"].to_numpy(), table["total"].to_numpy(), table["last"].to_numpy()
    ends = best_division(total / n, n, shifts)
    starts = [0, *ends[:-1]]
    known = [(k + 1, float(total[a:b].sum() / n[a:b].sum() / 1e6), float(last[b - 1])) for k, (a, b) in enumerate(zip(starts, ends))]
    shift = lambda value: reduce(lambda later, k: F.when(F.col("usual_us") <= k[2], F.lit(value(k))).otherwise(later),
                                 known[-2::-1], F.lit(value(known[-1])))
    return arrivals.select("employee_id", shift(lambda k: k[0]).alias("shift"), shift(lambda k: k[1]).alias("shift_start_s"),
                           (F.col("usual_us") / 1e6).alias("usual_in_s"))
