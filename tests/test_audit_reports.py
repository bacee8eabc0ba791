import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vaultline.plans import audit_reports as au

CASES = [
    (au.audit_primary_keys, au.AUDIT_PRIMARY_KEYS_SQL),
    (au.audit_foreign_keys, au.AUDIT_FOREIGN_KEYS_SQL),
    (au.audit_column_rules, au.AUDIT_COLUMN_RULES_SQL),
    (au.duplicate_delivery_report, au.DUPLICATE_DELIVERY_REPORT_SQL),
    (au.user_profile_changes, au.USER_PROFILE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
