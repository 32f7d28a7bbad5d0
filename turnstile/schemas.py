"""Declared schemas of the input tables and of the main derived tables.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

_L, _I, _S, _B, _TS, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BADGE_EVENTS = _struct(("event_id", _L), ("employee_id", _L), ("ts", _TS), ("direction", _S),
                       ("door_id", _I), ("received_at", _TS), ("controller_note", _S))
DOORS = _struct(("door_id", _I), ("door_name", _S), ("building", _S), ("zone", _S), ("kind", _S))
AUTH_USERS = _struct(("id", _L), ("username", _S), ("email", _S), ("first_name", _S), ("last_name", _S),
                     ("is_staff", _B), ("is_superuser", _B), ("is_active", _B), ("last_login", _TS),
                     ("date_joined", _TS))
AUTH_GROUPS = _struct(("id", _L), ("name", _S))
USER_GROUP_LINKS = _struct(("id", _L), ("user_id", _L), ("group_id", _L))
ORG_TEAMS = _struct(("team_id", _L), ("parent_team_id", _L), ("manager_id", _L), ("team_name", _S))
TEAM_MEMBERS = _struct(("employee_id", _L), ("team_id", _L), ("assigned_on", _D))
LOGIN_ATTEMPTS = _struct(("attempt_id", _L), ("ts", _TS), ("body", T.BinaryType()), ("password_ok", _B))
ACCOUNT_CHANGES = _struct(("seq", _L), ("received_at", _TS), ("source", _S), ("record", _S))
SETUP_MANIFESTS = _struct(("file_name", _S), ("modified_at", _TS), ("content", _S))
ZONES = _struct(("zone_id", _L), ("site", _S), ("building", _S), ("zone_name", _S), ("kind", _S), ("max_people", _I))
ZONE_READS = _struct(("read_id", _L), ("employee_id", _L), ("ts", _TS), ("direction", _S), ("zone_id", _L))

INPUTS = {
    "badge_events": BADGE_EVENTS,
    "doors": DOORS,
    "auth_users": AUTH_USERS,
    "auth_groups": AUTH_GROUPS,
    "user_group_links": USER_GROUP_LINKS,
    "org_teams": ORG_TEAMS,
    "team_members": TEAM_MEMBERS,
    "login_attempts": LOGIN_ATTEMPTS,
    "account_changes": ACCOUNT_CHANGES,
    "setup_manifests": SETUP_MANIFESTS,
    "zones": ZONES,
    "zone_reads": ZONE_READS,
}

# Derived tables.
SWIPES = _struct(("event_id", _L), ("employee_id", _L), ("ts", _TS), ("direction", _S),
                 ("door_id", _I), ("received_at", _TS))
DECISIONS = _struct(("event_id", _L), ("employee_id", _L), ("ts", _TS), ("direction", _S),
                    ("door_id", _I), ("granted", _B), ("reason", _S))
STAYS = _struct(("employee_id", _L), ("entry_event_id", _L), ("entry_ts", _TS), ("exit_event_id", _L),
                ("exit_ts", _TS), ("duration_us", _L))
DAILY = _struct(("employee_id", _L), ("work_date", _D), ("first_in", _TS), ("last_out", _TS),
                ("onsite_us", _L))
CLOSURE = _struct(("ancestor_id", _L), ("descendant_id", _L), ("depth", _I))
REPORT = _struct(("team_id", _L), ("work_date", _D), ("headcount", _L), ("present", _L),
                 ("onsite_us", _L), ("attendance_rate", T.DoubleType()))
