"""Differences of stored ledgers against a full comparison, and what is read to find them."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_dir, duck
from turnstile.operators.ledger_store import changed_hours, ledger_difference, store_ledger
from turnstile.plans import access as A
from turnstile.plans.pipeline import Pipeline


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_difference_against_sql(spark, name):
    assert_same(A.ledger_difference(spark, data_dir(name)), duck(data_dir(name)), A.LEDGER_DIFFERENCE_SQL)


def test_laws_of_the_difference(spark, tmp_path):
    """Row order and files don't matter; swapped ledgers swap the changes; equal days stay unread."""
    ledger = Pipeline(spark, data_dir("sf0.001")).decisions().persist()
    hit = ledger.where(F.col("door_id").isNotNull()).orderBy("ts").select("event_id").limit(3).collect()
    first, second, third = (r.event_id for r in hit)
    # One event loses its door, one is missing and one moved by two days.
    edited = (ledger.where(F.col("event_id") != second)
              .withColumn("door_id", F.when(F.col("event_id") != first, F.col("door_id")))
              .withColumn("ts", F.when(F.col("event_id") == third, F.col("ts") + F.expr("interval 2 days")).otherwise(F.col("ts"))))
    places = [str(tmp_path / name) for name in ("old", "same", "new")]
    for df, place in zip((ledger, ledger.repartition(7, "employee_id"), edited), places):
        store_ledger(df, place)
    old, same, new = places
    assert ledger_difference(spark, old, same).isEmpty()
    forth, back = ledger_difference(spark, old, new), ledger_difference(spark, new, old)
    assert {(r.event_id, r.change) for r in forth.collect()} == {(first, "changed"), (second, "removed"), (third, "changed")}
    assert {(r.event_id, r.change, r.new_reason, r.old_reason) for r in back.collect()} == {
        (r.event_id, {"removed": "added"}.get(r.change, r.change), r.old_reason, r.new_reason) for r in forth.collect()}
    changed = {r.day for r in changed_hours(spark, old, new).collect()}
    assert len(changed) == 2 or len(changed) == 3
    # Unreadable files in all other days show that those aren't opened.
    for part in (tmp_path / "old" / "rows").glob("day=*/*.parquet"):
        if int(part.parent.name[4:]) not in changed:
            part.write_bytes(b"unreadable")
    assert ledger_difference(spark, old, new).count() == 3
