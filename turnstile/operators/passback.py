"""Anti-passback decisions and everything derived from the decision ledger.

Rule: nobody may enter again before leaving. Each badge holder's valid swipes
are ordered by ``(ts, event_id)``; everyone starts outside, there is one
site-wide zone and no daily reset. Any IN, granted or denied, leaves the
person inside and any OUT leaves them outside, so the state before a swipe is
simply the previous swipe's direction: the sequential state machine reduces
to a ``lag`` and needs no fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.time import MICROS_PER_DAY, diff_micros, micros
from turnstile.operators.sequence import with_neighbors

ORDER = ["ts", "event_id"]
# People swipe a few times a day, so a span of one day would carry about as many summaries as swipes.
SPAN_US = 28 * MICROS_PER_DAY
DECISION_COLUMNS = ["event_id", "employee_id", "ts", "direction", "door_id", "granted", "reason"]


def _decide(direction: Column, prev_direction: Column):
    denied = (direction == "IN") & F.coalesce(prev_direction == "IN", F.lit(False))
    orphan = (direction == "OUT") & (prev_direction.isNull() | (prev_direction == "OUT"))
    reason = F.when(denied, F.lit("passback")).when(orphan, F.lit("orphan_exit")).otherwise(F.lit("ok"))
    return ~denied, reason


def passback_decide(swipes: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Add ``granted`` and ``reason`` (ok, passback or orphan_exit) to valid swipes.

    An IN after an IN is denied (passback); an OUT is always granted, as
    orphan_exit when the person was already outside.
    """
    ctx = with_neighbors(swipes.select("event_id", "employee_id", "ts", "direction", "door_id"),
                         "employee_id", ORDER, ["direction"], prev=True, busy=busy, bucket_us=SPAN_US)
    granted, reason = _decide(F.col("direction"), F.col("prev.direction"))
    return ctx.select("event_id", "employee_id", "ts", "direction", "door_id",
                      granted.alias("granted"), reason.alias("reason"))


def _stays_from(ctx: DataFrame) -> DataFrame:
    ends = F.col("next_match").isNotNull()
    exit_ts = F.col("next_match.ts")
    return ctx.where((F.col("direction") == "IN") & (F.col("reason") == "ok")).select(
        "employee_id",
        F.col("event_id").alias("entry_event_id"),
        F.col("ts").alias("entry_ts"),
        F.when(ends, F.col("next_match.event_id")).alias("exit_event_id"),
        exit_ts.alias("exit_ts"),
        diff_micros(exit_ts, F.col("ts")).alias("duration_us"))


def stay_pairing(decisions: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """One row per stay: each IN with reason ok and the first OUT after it.

    Denied INs in between neither end nor restart a stay. A last IN with no
    later OUT is an open stay (NULL exit and duration).
    """
    ctx = with_neighbors(decisions.select("event_id", "employee_id", "ts", "direction", "reason"),
                         "employee_id", ORDER, [], prev=False, next_match=F.col("direction") == "OUT",
                         busy=busy, bucket_us=SPAN_US)
    return _stays_from(ctx)


def decide_and_pair(swipes: DataFrame, busy: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decisions and stays from one pass over each person's ordered swipes.

    The previous swipe gives the decision and the first later OUT ends the
    stay an ok IN starts, so both come out of the same kind of pass. Stays need no
    door; without it, all parts of their pass read the same columns and share one shuffle.
    Returns ``(decisions, stays)``.
    """
    def decided(*columns: str) -> DataFrame:
        ctx = with_neighbors(swipes.select(*columns), "employee_id", ORDER, ["direction"], prev=True,
                             next_match=F.col("direction") == "OUT", busy=busy, bucket_us=SPAN_US)
        granted, reason = _decide(F.col("direction"), F.col("prev.direction"))
        return ctx.select(*columns, granted.alias("granted"), reason.alias("reason"), "next_match")

    return decided(*DECISION_COLUMNS[:5]).drop("next_match"), _stays_from(decided(*DECISION_COLUMNS[:4]))


def presence_snapshot(decisions: DataFrame, at: Column) -> DataFrame:
    """Who is inside at instant ``at``, since when, and through which door.

    Inside means the last swipe at or before ``at`` is an IN (granted or not);
    ``inside_since`` is the latest ok IN, which started the open stay. One
    partial aggregate per person, so no window and no skew on a busy badge.
    """
    upto = decisions.where(F.col("ts") <= at)
    last = F.max(F.struct("ts", "event_id", "direction")).alias("last")
    entry = F.max(F.when((F.col("direction") == "IN") & (F.col("reason") == "ok"),
                         F.struct("ts", "event_id", "door_id"))).alias("entry")
    return (upto.groupBy("employee_id").agg(last, entry)
            .where(F.col("last.direction") == "IN")
            .select("employee_id", F.col("entry.ts").alias("inside_since"),
                    F.col("entry.event_id").alias("entry_event_id"),
                    F.col("entry.door_id").alias("entry_door_id")))


def audit_trail(swipes: DataFrame, start: Column, end: Column,
                employees: DataFrame | None = None, busy: DataFrame | None = None) -> DataFrame:
    """Each selected person's movements in ``[start, end)`` with their position in
    the whole history (``seq``), the previous door and the gap since the previous swipe.

    Positions and decisions both follow from the previous swipe, so one pass over
    the valid swipes gives them. It covers the full history of the selected people
    before the range filter, so a swipe's values never depend on the range chosen.
    """
    src = swipes.select("event_id", "employee_id", "ts", "direction", "door_id")
    if employees is not None:
        src = src.join(employees.select("employee_id").distinct(), "employee_id", "left_semi")
    ctx = with_neighbors(src, "employee_id", ORDER, ["direction", "door_id"], prev=True, ordinal=True, busy=busy, bucket_us=SPAN_US)
    granted, reason = _decide(F.col("direction"), F.col("prev.direction"))
    return ctx.where((F.col("ts") >= start) & (F.col("ts") < end)).select(
        *DECISION_COLUMNS[:5], granted.alias("granted"), reason.alias("reason"),
        F.col("ordinal").cast("bigint").alias("seq"),
        F.col("prev.door_id").alias("prev_door_id"),
        diff_micros(F.col("ts"), F.col("prev.ts")).alias("gap_us"))


def tailgating_pairs(decisions: DataFrame, within_us: int = 10_000_000) -> DataFrame:
    """Each orphan exit with the nearest granted entry of somebody else at the same door.

    Entries up to ``within_us`` before or after the exit count; of equally near ones the
    earlier, then the smaller event. Doors are cut into slots of that length, so an exit meets
    only the people who passed its door within three slots, which the width of a door bounds,
    and a busy door is spread over its slots. ``decisions`` is read twice and should be stored.
    """
    slot = F.floor(micros("ts") / F.lit(within_us))
    at_door = decisions.where(F.col("door_id").isNotNull())
    exits = (at_door.where(F.col("reason") == "orphan_exit")
             .select(F.col("event_id").alias("exit_event_id"), "employee_id", "door_id", F.col("ts").alias("exit_ts"),
                     F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")))
    entries = (at_door.where((F.col("direction") == "IN") & (F.col("reason") == "ok"))
               .select("door_id", slot.alias("slot"), "ts", "event_id", F.col("employee_id").alias("other")))
    gap = diff_micros(F.col("ts"), F.col("exit_ts"))
    near = (exits.join(entries, ["door_id", "slot"])
            .where((F.col("employee_id") != F.col("other")) & (F.abs(gap) <= within_us)))
    best = F.min(F.struct(F.abs(gap).alias("far"), gap.alias("gap_us"), "event_id", "other")).alias("b")
    return (near.groupBy("exit_event_id", "employee_id", "door_id", "exit_ts").agg(best)
            .select("exit_event_id", "employee_id", "door_id", "exit_ts", F.col("b.event_id").alias("entry_event_id"),
                    F.col("b.other").alias("other_employee_id"), "b.gap_us"))


def audit_summary(decisions: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per person with a swipe in ``[start, end)``: entries, exits, denials, orphan exits."""
    inr = decisions.where((F.col("ts") >= start) & (F.col("ts") < end))
    is_in, is_out = F.col("direction") == "IN", F.col("direction") == "OUT"
    return inr.groupBy("employee_id").agg(
        F.count_if(is_in & (F.col("reason") == "ok")).alias("entries"),
        F.count_if(is_out).alias("exits"),
        F.count_if(F.col("reason") == "passback").alias("denials"),
        F.count_if(F.col("reason") == "orphan_exit").alias("orphan_exits"))


def _last_state(ledger: DataFrame, before: Column | None = None) -> DataFrame:
    """Each person's latest decided swipe (optionally only those before ``before``)."""
    src = ledger if before is None else ledger.where(F.col("ts") < before)
    return (src.groupBy("employee_id")
            .agg(F.max(F.struct("ts", "event_id", "direction", "door_id")).alias("s"))
            .select("employee_id", "s.ts", "s.event_id", "s.direction", "s.door_id"))


def decide_after(ledger: DataFrame, new_swipes: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Decide swipes that come after everything in ``ledger`` without re-deciding history.

    Each person's latest ledger swipe is prepended as context, which is all the
    rule needs; the context rows are dropped from the result.
    """
    cols = ["event_id", "employee_id", "ts", "direction", "door_id"]
    people = new_swipes.select("employee_id").distinct()
    context = _last_state(ledger.join(people, "employee_id", "left_semi"))
    combined = (new_swipes.select(*cols).withColumn("_ctx", F.lit(False))
                .unionByName(context.select(*cols).withColumn("_ctx", F.lit(True))))
    ctx = with_neighbors(combined, "employee_id", ORDER, ["direction"], prev=True, busy=busy, bucket_us=SPAN_US)
    granted, reason = _decide(F.col("direction"), F.col("prev.direction"))
    return ctx.where(~F.col("_ctx")).select(*cols, granted.alias("granted"), reason.alias("reason"))


def backlog_reconcile(ledger: DataFrame, backlog: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Merge swipes that were buffered during an outage into a decided ledger.

    Returns the full ledger with ``reason`` as deciding the union from scratch
    would give it and ``previous_reason`` from the old ledger (NULL for backlog
    events). Backlog events already in the ledger are ignored, so merging the
    same backlog twice changes nothing. Only the affected people are touched,
    and for them only swipes at or after their earliest backlog swipe, with the
    swipe before it as context.
    """
    cols = ["event_id", "employee_id", "ts", "direction", "door_id"]
    fresh = backlog.select(*cols).join(ledger.select("event_id"), "event_id", "left_anti")
    first_new = fresh.groupBy("employee_id").agg(F.min(F.struct("ts", "event_id")).alias("from"))
    old = ledger.select(*cols, F.col("granted").alias("previous_granted"),
                        F.col("reason").alias("previous_reason"))
    tagged = old.join(first_new, "employee_id", "left")
    after = F.struct("ts", "event_id") >= F.col("from")
    untouched = tagged.where(F.col("from").isNull() | ~after)
    redo = tagged.where(F.col("from").isNotNull() & after)
    # The last unaffected swipe of each affected person is the only context needed.
    context = _last_state(untouched.where(F.col("from").isNotNull()).select(*cols))
    combined = (redo.select(*cols, "previous_reason", F.lit(False).alias("_ctx"))
                .unionByName(fresh.select(*cols, F.lit(None).cast("string").alias("previous_reason"),
                                          F.lit(False).alias("_ctx")))
                .unionByName(context.select(*cols, F.lit(None).cast("string").alias("previous_reason"),
                                            F.lit(True).alias("_ctx"))))
    ctx = with_neighbors(combined, "employee_id", ORDER, ["direction"], prev=True, busy=busy, bucket_us=SPAN_US)
    granted, reason = _decide(F.col("direction"), F.col("prev.direction"))
    redone = ctx.where(~F.col("_ctx")).select(*cols, granted.alias("granted"), reason.alias("reason"),
                                             "previous_reason")
    kept = untouched.select(*cols, F.col("previous_granted").alias("granted"),
                            F.col("previous_reason").alias("reason"), "previous_reason")
    return kept.unionByName(redone)
