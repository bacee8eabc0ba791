"""Reports on wall-clock times give the same rows whatever the session time zone is."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vaultline.plans import activity_reports as ar
from vaultline.plans import conversion_reports as cr

CASES = [
    (ar.dialog_sessions, ar.DIALOG_SESSIONS_SQL),
    (ar.early_leavers, ar.EARLY_LEAVERS_SQL),
    (ar.late_message_report, ar.LATE_MESSAGE_REPORT_SQL),
    (ar.daily_membership_changes, ar.DAILY_MEMBERSHIP_CHANGES_SQL),
    (cr.time_to_first_message, cr.TIME_TO_FIRST_MESSAGE_SQL),
    (cr.monthly_group_conversion, cr.MONTHLY_GROUP_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_under_new_york_time(spark, job, sql):
    data_dir = os.path.join(data_root(), "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(job(spark, data_dir), sql, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
