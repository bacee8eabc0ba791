import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vaultline.plans import vault_load as vl

CASES = [
    (vl.load_hub_users, vl.LOAD_HUB_USERS_SQL),
    (vl.load_hub_groups, vl.LOAD_HUB_GROUPS_SQL),
    (vl.load_hub_dialogs, vl.LOAD_HUB_DIALOGS_SQL),
    (vl.load_link_admins, vl.LOAD_LINK_ADMINS_SQL),
    (vl.load_link_groups_dialogs, vl.LOAD_LINK_GROUPS_DIALOGS_SQL),
    (vl.load_link_user_message, vl.LOAD_LINK_USER_MESSAGE_SQL),
    (vl.load_link_user_group_activity, vl.LOAD_LINK_USER_GROUP_ACTIVITY_SQL),
    (vl.load_sat_admins, vl.LOAD_SAT_ADMINS_SQL),
    (vl.load_sat_user_socdem, vl.LOAD_SAT_USER_SOCDEM_SQL),
    (vl.load_sat_user_chatinfo, vl.LOAD_SAT_USER_CHATINFO_SQL),
    (vl.load_sat_group_private_status, vl.LOAD_SAT_GROUP_PRIVATE_STATUS_SQL),
    (vl.load_sat_group_name, vl.LOAD_SAT_GROUP_NAME_SQL),
    (vl.load_sat_dialog_info, vl.LOAD_SAT_DIALOG_INFO_SQL),
    (vl.load_sat_auth_history, vl.LOAD_SAT_AUTH_HISTORY_SQL),
    (vl.unresolved_link_rows, vl.UNRESOLVED_LINK_ROWS_SQL),
    (vl.build_core_vault, vl.BUILD_CORE_VAULT_SQL),
    (vl.build_activity_vault, vl.BUILD_ACTIVITY_VAULT_SQL),
    (vl.audit_vault_integrity, vl.AUDIT_VAULT_INTEGRITY_SQL),
    (vl.group_conversion_from_vault, vl.GROUP_CONVERSION_FROM_VAULT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_vault_report_equals_natural_key_report_on_clean_deliveries(spark, sf001):
    from vaultline.plans import conversion_reports
    vault_rows = sorted(tuple(r) for r in vl.group_conversion_from_vault(spark, sf001).collect())
    natural = sorted(tuple(r) for r in conversion_reports.group_conversion(spark, sf001).collect())
    assert vault_rows == natural


def test_multiset_difference_counts_copies_and_splits_hot_rows(spark):
    from collections import Counter

    from vaultline.operators.vault import multiset_difference
    # Rows made up for the test: one row repeated 2500 times, NULLs, and stored copies.
    rows = [(1, None, "add")] * 2500 + [(2, 5, "leave")] * 3 + [(3, None, None)]
    stored = [(1, None, "add")] * 700 + [(2, 5, "leave")] * 5 + [(4, 1, "add")]
    schema = "k BIGINT, f BIGINT, e STRING"
    got = multiset_difference(spark.createDataFrame(rows, schema), spark.createDataFrame(stored, schema), chunk=64)
    assert Counter(tuple(r) for r in got.collect()) == Counter({(1, None, "add"): 1800, (3, None, None): 1})
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_part" in plan


def test_create_vault_tables_makes_empty_typed_tables_once(spark):
    from vaultline.sinks.warehouse import Warehouse, fresh_location
    from vaultline.specs import VAULT_TABLES, vault_columns
    wh = Warehouse(spark, fresh_location(spark, "create"))
    assert sorted(wh.create_vault_tables()) == sorted(VAULT_TABLES)
    assert wh.create_vault_tables() == []
    for t in VAULT_TABLES:
        df = wh.vault(t)
        assert wh.exists(t) and df.count() == 0 and df.columns == vault_columns(t)
