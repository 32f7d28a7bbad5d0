"""Login classification against a brute-force Python decoder and golden cases."""

import json
import os

import pyarrow.parquet as pq
import pytest

from turnstile.operators.logins import login_outcome, login_parse
from turnstile.plans import logins as L


def _reject_constant(name):
    raise ValueError(name)


def reference_parse(body: bytes):
    """What the endpoint's Python code makes of one body."""
    try:
        text = body.decode("utf-8")
        value = json.loads(text, parse_constant=_reject_constant, parse_float=str, parse_int=str)
    except (UnicodeDecodeError, ValueError):
        return None, None, "invalid_json"
    if not isinstance(value, dict):
        return None, None, "not_object"

    def as_text(v):
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"))
        return str(v)

    emp = as_text(value["employeeId"]).strip() if "employeeId" in value else ""
    has_pwd = "password" in value and as_text(value["password"]) != ""
    return emp, has_pwd, None


def test_parse_matches_python(spark, sf):
    got = {r.attempt_id: (r.employee_id, r.has_password, r.parse_error) for r in L.login_parse(spark, sf).collect()}
    table = pq.read_table(os.path.join(sf, "login_attempts.parquet")).to_pylist()
    assert len(got) == len(table)
    for row in table:
        assert got[row["attempt_id"]] == reference_parse(row["body"]), row["body"]


def test_review_matches_python(spark, sf):
    users = {r["username"]: r for r in pq.read_table(os.path.join(sf, "auth_users.parquet")).to_pylist()}
    got = {r.attempt_id: r for r in L.login_log_review(spark, sf).collect()}
    for row in pq.read_table(os.path.join(sf, "login_attempts.parquet")).to_pylist():
        emp, has_pwd, err = reference_parse(row["body"])
        acct = users.get(emp)
        if err == "invalid_json":
            want = (400, "invalid_json", None)
        elif err == "not_object":
            want = (500, "not_object", None)
        elif emp == "" or not has_pwd:
            want = (400, "missing_field", None)
        elif acct is None or not acct["is_active"] or not row["password_ok"]:
            want = (401, "rejected", None)
        else:
            want = (200, "ok", (acct["username"], acct["is_staff"]))
        r = got[row["attempt_id"]]
        assert (r.status, r.outcome, tuple(r.user) if r.user else None) == want


# Made-up request bodies for the golden cases; A1 is an invented active account.
GOLDEN = [
    (b'{"employeeId":" A1 ","password":"*"}', True, 200),
    (b'{"employeeId":"A1","password":" "}', False, 401),
    (b'{"employeeId":"a1","password":"*"}', True, 401),
    (b'{"employeeId":null,"password":"*"}', False, 401),
    (b'{}', True, 400),
    (b'{"employeeId":"A1","password":""}', True, 400),
    (b'', True, 400),
    (b'{bad', True, 400),
    (b'\xff', True, 400),
    (b'{"employeeId":"A1"} x', True, 400),
    (b'[]', True, 500),
    (b'null', True, 500),
    (b'"x"', True, 500),
    (b'{"employeeId":"B2","employeeId":"A1","password":"*"}', True, 200),
    (b"{'employeeId':'A1','password':'*'}", True, 400),
    (b'{"employeeId":"A1","password":"*",}', True, 400),
    (b'{"employeeId":"A1","password":NaN}', True, 400),
    (b'{"employeeId":"\\u3000A1\\t","password":"*"}', True, 200),
]


@pytest.mark.parametrize("body,ok,status", GOLDEN)
def test_golden(spark, body, ok, status):
    attempts = spark.createDataFrame([(1, None, bytearray(body), ok)],
                                     "attempt_id long, ts timestamp, body binary, password_ok boolean")
    accounts = spark.createDataFrame([("A1", True, False)], "username string, is_active boolean, is_staff boolean")
    r = login_outcome(login_parse(attempts), accounts).collect()[0]
    assert r.status == status
    assert "body" not in login_outcome(login_parse(attempts), accounts).columns


@pytest.mark.parametrize("number", ["1.0", "1.50", "1e5", "-0", "123456789012345678901234567890123456789012", "7"])
def test_numbers_keep_their_text(spark, number):
    """Ids sent as numbers read as they were written, whatever else the made-up body holds."""
    body = f'{{"a-1":[2,"3\\"4"],"employeeId":9,"employeeId":{number},"password":{number}}}'
    attempts = spark.createDataFrame([(1, None, bytearray(body.encode()), True)],
                                     "attempt_id long, ts timestamp, body binary, password_ok boolean")
    r = login_parse(attempts).first()
    assert (r.employee_id, r.has_password, r.parse_error) == (number, True, None)
