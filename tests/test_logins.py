"""Risk levels of log-ins and the landing of their log. All attempts are made up for the test."""

import datetime as dt

from storeledger.operators.facts import fact_login

BASE = dt.datetime(2023, 5, 1, 10, 50, tzinfo=dt.timezone.utc)


def test_failures_count_across_window_borders_and_not_for_unknown_users(spark):
    minutes = {1: 0, 2: 5, 3: 15, 4: 60, 5: 66}  # the fourth attempt is exactly an hour after the first
    rows = [(i, 7, BASE + dt.timedelta(minutes=m), "failed " if i < 5 else " SUCCESS", None) for i, m in minutes.items()]
    rows += [(i, None, BASE, "failed", None) for i in (10, 11, 12)] + [(20, 8, None, "failed", None)]
    logins = spark.createDataFrame(rows, "log_id long, user_id long, login_time timestamp, login_status string, location string")
    got = {r.log_id: (r.is_success, r.recent_failures, r.risk_level) for r in fact_login(logins).collect()}
    assert got == {1: (False, 1, "low"), 2: (False, 2, "low"), 3: (False, 3, "medium"), 4: (False, 4, "medium"),
                   5: (True, 2, "low"), 10: (False, 1, "low"), 11: (False, 1, "low"), 12: (False, 1, "low"), 20: (False, 1, "low")}
