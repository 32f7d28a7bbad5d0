"""Every job with reference SQL, run over the small tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.conftest import assert_same, data_dir, duck
from turnstile.plans import access as A
from turnstile.plans import accounts as C
from turnstile.plans import attendance as T
from turnstile.plans import pipeline as P
from turnstile.plans import traffic as R
from turnstile.plans import zones as Z

CASES = [
    (A.swipe_clean_load, P.VALID_SWIPES_SQL), (A.passback_ledger_build, P.DECISION_LEDGER_SQL),
    (A.stay_pairing, P.STAYS_SQL), (T.attendance_daily_build, P.DAILY_ATTENDANCE_SQL),
    (T.team_closure, P.TEAM_CLOSURE_SQL), (T.team_attendance_report, P.TEAM_ATTENDANCE_REPORT_SQL),
    (A.presence_snapshot, A.PRESENCE_SNAPSHOT_SQL), (A.emergency_roll_call, A.EMERGENCY_ROLL_CALL_SQL),
    (A.building_occupancy, A.BUILDING_OCCUPANCY_SQL), (T.weekly_overtime, T.WEEKLY_OVERTIME_SQL),
    (A.audit_trail, A.AUDIT_TRAIL_SQL), (A.audit_summary, A.AUDIT_SUMMARY_SQL),
    (A.passback_offenders, A.PASSBACK_OFFENDERS_SQL), (A.orphan_exits_by_door, A.ORPHAN_EXITS_BY_DOOR_SQL),
    (A.inactive_account_swipes, A.INACTIVE_ACCOUNT_SWIPES_SQL), (A.swipe_reject_summary, A.SWIPE_REJECT_SUMMARY_SQL),
    (A.badge_last_seen, A.BADGE_LAST_SEEN_SQL), (A.hourly_occupancy, A.HOURLY_OCCUPANCY_SQL),
    (A.long_stays, A.LONG_STAYS_SQL), (A.incremental_ledger_update, A.INCREMENTAL_LEDGER_SQL),
    (A.outage_backlog_merge, A.OUTAGE_BACKLOG_MERGE_SQL), (A.tailgating_pairs, A.TAILGATING_PAIRS_SQL),
    (Z.door_dwell_by_zone, Z.DOOR_DWELL_BY_ZONE_SQL), (Z.zone_limit_breaches, Z.ZONE_LIMIT_BREACHES_SQL),
    (T.daily_attendance_site_time, T.DAILY_SITE_TIME_SQL), (T.employee_monthly_hours, T.EMPLOYEE_MONTHLY_HOURS_SQL),
    (T.consecutive_workdays, T.CONSECUTIVE_WORKDAYS_SQL), (T.absence_report, T.ABSENCE_REPORT_SQL),
    (T.manager_scope_pairs, T.MANAGER_SCOPE_PAIRS_SQL), (T.manager_dashboard_report, T.MANAGER_DASHBOARD_SQL),
    (T.manager_scoped_audit, T.MANAGER_SCOPED_AUDIT_SQL), (T.team_subtree_headcount, T.TEAM_SUBTREE_HEADCOUNT_SQL),
    (T.employee_manager_chain, T.EMPLOYEE_MANAGER_CHAIN_SQL), (T.span_of_control, T.SPAN_OF_CONTROL_SQL),
    (T.team_presence_snapshot, T.TEAM_PRESENCE_SNAPSHOT_SQL), (T.team_rate_ranking, T.TEAM_RATE_RANKING_SQL),
    (T.team_monthly_rollup, T.TEAM_MONTHLY_ROLLUP_SQL),
    (R.traffic_windows, R.TRAFFIC_WINDOWS_SQL), (R.traffic_windows_sliding, R.TRAFFIC_WINDOWS_SLIDING_SQL),
    (R.traffic_peaks, R.TRAFFIC_PEAKS_SQL), (R.building_shift_peaks, R.BUILDING_SHIFT_PEAKS_SQL),
    (R.door_daily_usage, R.DOOR_DAILY_USAGE_SQL),
    (C.admin_user_list_page, C.ADMIN_LIST_PAGE_SQL), (C.account_search, C.ACCOUNT_SEARCH_SQL),
    (C.account_filter_flags, C.FLAG_FILTER_SQL), (C.group_members, C.GROUP_MEMBERS_SQL),
    (C.accounts_without_group, C.ACCOUNTS_WITHOUT_GROUP_SQL), (C.account_counts, C.ACCOUNT_COUNTS_SQL),
    (C.accounts_newest, C.ACCOUNTS_NEWEST_SQL), (C.account_roles, C.ACCOUNT_ROLES_SQL),
    (C.dormant_accounts, C.DORMANT_ACCOUNTS_SQL), (C.duplicate_emails, C.DUPLICATE_EMAILS_SQL),
    (C.username_case_collisions, C.USERNAME_CASE_COLLISIONS_SQL), (C.role_drift_audit, C.ROLE_DRIFT_SQL),
]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
