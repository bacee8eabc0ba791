import pytest

from tests.oracle import assert_same_rows
from vaultline.plans import conversion_reports as cr

CASES = [
    (cr.group_conversion, cr.GROUP_CONVERSION_SQL, ["group_conversion"]),
    (cr.group_active_writers, cr.GROUP_ACTIVE_WRITERS_SQL, ["hk_group_id"]),
    (cr.group_added_users, cr.GROUP_ADDED_USERS_SQL, ["cnt_added_users"]),
    (cr.conversion_from_staging, cr.CONVERSION_FROM_STAGING_SQL, None),
    (cr.group_conversion_profile, cr.GROUP_CONVERSION_PROFILE_SQL, None),
    (cr.conversion_by_privacy, cr.CONVERSION_BY_PRIVACY_SQL, None),
    (cr.monthly_group_conversion, cr.MONTHLY_GROUP_CONVERSION_SQL, None),
    (cr.cohort_conversion_by_registration_month, cr.COHORT_CONVERSION_BY_REGISTRATION_MONTH_SQL, None),
    (cr.added_user_write_rate, cr.ADDED_USER_WRITE_RATE_SQL, None),
    (cr.time_to_first_message, cr.TIME_TO_FIRST_MESSAGE_SQL, None),
    (cr.writers_by_country, cr.WRITERS_BY_COUNTRY_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, order, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered_by=order)
