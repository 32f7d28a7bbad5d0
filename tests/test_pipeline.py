"""The access pipeline against independently written reference SQL."""

import pytest

from tests.conftest import assert_same, duck
from turnstile.plans import access, attendance
from turnstile.plans import pipeline as P


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


def test_clean_swipes(spark, sf, con):
    assert_same(access.swipe_clean_load(spark, sf), con, P.VALID_SWIPES_SQL)


def test_decision_ledger(spark, sf, con):
    assert_same(access.passback_ledger_build(spark, sf), con, P.DECISION_LEDGER_SQL)


def test_stays(spark, sf, con):
    assert_same(access.stay_pairing(spark, sf), con, P.STAYS_SQL)


def test_daily(spark, sf, con):
    assert_same(attendance.attendance_daily_build(spark, sf), con, P.DAILY_ATTENDANCE_SQL)


def test_closure(spark, sf, con):
    assert_same(attendance.team_closure(spark, sf), con, P.TEAM_CLOSURE_SQL)


def test_team_report(spark, sf, con):
    assert_same(attendance.team_attendance_report(spark, sf), con, P.TEAM_ATTENDANCE_REPORT_SQL)
