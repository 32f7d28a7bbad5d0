"""Live alarms: people who stay on site too long, and logins by people who used no door."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from turnstile.operators import logins as login_ops
from turnstile.streaming.live import validated
from turnstile.streaming.people import after_last, from_state, group_of_people

# Ship this module's state function with the job, so executors run it even
# where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OVERSTAY_HOURS = 16
ALARM_SCHEMA = "employee_id long, entry_event_id long, entry_ts timestamp, alarm_at timestamp"
# For each person of a group the last swipe counted and, if inside, the stay that is open; then the stays that may still raise an alarm.
LAST_SWIPE = {"employee_id": "int64", "us": "int64", "event_id": "int64", "is_in": "bool", "open_us": "int64", "open_id": "int64"}
STAY = {"employee_id": "int64", "us": "int64", "event_id": "int64"}
STATE_SCHEMA = ("last_people array<long>, last_us array<long>, last_ids array<long>, last_in array<boolean>, open_us array<long>, "
                "open_ids array<long>, waiting_people array<long>, waiting_us array<long>, waiting_ids array<long>")


def _follow(rows: pd.DataFrame, last: pd.DataFrame, waiting: pd.DataFrame, limit_us: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The last swipes and waiting stays after ``rows``; copies, and swipes read after a later one, change nothing."""
    rows, _ = after_last(rows.assign(open_us=rows["us"], open_id=rows["event_id"]), last)
    entry = rows["is_in"] & ~rows["was_in"] & ~rows["kept"]
    # A stay starts at the last entry, or is the one that was open before.
    start = np.maximum.accumulate(np.where(entry | rows["kept"], np.arange(len(rows)), 0))
    rows["open_us"], rows["open_id"] = rows["open_us"].to_numpy()[start], rows["open_id"].to_numpy()[start]
    in_time = rows[~rows["is_in"] & rows["was_in"] & (rows["us"] - rows["open_us"] <= limit_us)]
    waiting = pd.concat([waiting, rows.loc[entry, list(STAY)]], ignore_index=True)
    ended = pd.MultiIndex.from_frame(waiting).isin(pd.MultiIndex.from_frame(in_time[["employee_id", "open_us", "open_id"]]))
    return rows.drop_duplicates("employee_id", keep="last")[list(LAST_SWIPE)], waiting[~ended]


def _watch(limit_us: int):
    def watch(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Follow a group of people's swipes of this micro-batch, and raise the alarms that stream time has reached."""
        held = state.get if state.exists else None
        last = from_state(held and held[:len(LAST_SWIPE)], LAST_SWIPE)
        waiting = from_state(held and held[len(LAST_SWIPE):], STAY)
        if not state.hasTimedOut:
            rows = pd.concat(list(chunks), ignore_index=True)
            last, waiting = _follow(rows[["employee_id", "us", "event_id", "is_in"]], last, waiting, limit_us)
        now = state.getCurrentWatermarkMs()
        passed = waiting["us"] + limit_us < now * 1000
        due, waiting = waiting[passed], waiting[~passed]
        state.update(tuple(table[c].tolist() for table, columns in ((last, LAST_SWIPE), (waiting, STAY)) for c in columns))
        if len(waiting):
            state.setTimeoutTimestamp(max(now + 1, -(-(int(waiting["us"].min()) + limit_us) // 1000)))
        if len(due):
            yield pd.DataFrame({"employee_id": due["employee_id"], "entry_event_id": due["event_id"],
                                "entry_ts": pd.to_datetime(due["us"], unit="us"), "alarm_at": pd.to_datetime(due["us"] + limit_us, unit="us")})

    return watch


def overstay_alarms(stream: DataFrame, hours: float = OVERSTAY_HOURS, delay: str = "1 hour") -> DataFrame:
    """One alarm for every stay on site of more than ``hours``, raised as soon as stream time passes that limit.

    Stream time trails the latest swipe by ``delay``. Each person's timer runs on it, so the alarm
    comes while the person is still inside, not when they leave. The state is a few numbers per
    person, kept for groups of people; copies of a swipe need no memory of their own, since they are no later than the last
    swipe counted. Swipes read after stream time, or after a later swipe of the same person, are ignored.
    """
    swipes = (validated(stream.withWatermark("ts", delay)).where(F.col("reject_reason").isNull())
              .select(group_of_people(), "employee_id", "event_id", "ts", F.unix_micros("ts").alias("us"), (F.col("direction_norm") == "IN").alias("is_in")))
    return swipes.groupBy("people").applyInPandasWithState(
        _watch(int(hours * 3_600_000_000)), ALARM_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def logins_without_presence(attempts: DataFrame, swipes: DataFrame, accounts: DataFrame, members: DataFrame,
                            within: str = "12 hours", delay: str = "1 hour") -> DataFrame:
    """Successful logins by team members who used no door ``within`` that time before.

    ``attempts`` and ``swipes`` are streams, ``accounts`` and ``members`` tables. A login is
    returned once no swipe that counts for it can arrive any more. Both sides forget rows
    by then, so the state holds ``within`` and ``delay``, however long the job runs.
    """
    people = (accounts.join(members.select(F.col("employee_id").alias("id")).distinct(), "id", "left_semi")
              .select(F.col("username").alias("_username"), F.col("id").alias("employee_id")))
    parsed = login_ops.login_parse(attempts.withWatermark("ts", delay))
    logins = (login_ops.login_outcome(parsed, accounts).where(F.col("status") == 200)
              .select("attempt_id", "ts", F.col("user.username").alias("_username")).join(people, "_username")
              .select("attempt_id", "employee_id", "ts"))
    seen = (validated(swipes.withWatermark("ts", delay)).where(F.col("reject_reason").isNull())
            .select(F.col("employee_id").alias("seen_id"), F.col("ts").alias("seen_at")))
    before = (F.col("employee_id") == F.col("seen_id")) & (F.col("seen_at") <= F.col("ts")) & (F.col("seen_at") >= F.col("ts") - F.expr(f"interval {within}"))
    return logins.join(seen, before, "left_outer").where(F.col("seen_id").isNull()).select("attempt_id", "employee_id", "ts")
