"""Loads against hubs too large to broadcast: rows are not shuffled by user. All rows are made up for the tests."""

import re

import pytest

from vaultline.functions.holding import held
from vaultline.operators import erasure, vault
from vaultline.plans import deliveries, vault_load
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.specs import L_USER_GROUP_ACTIVITY, VAULT_TABLES

LOG = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ"


@pytest.fixture
def large_hub(spark):
    """(log, hubs): 5,000 known users; the log names one more and an unknown group."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    path = fresh_location(spark, "large_hub")
    spark.range(5000).selectExpr("id AS user_id", "hash(id) AS hk_user_id").write.parquet(path)
    log = spark.createDataFrame([(1, n, None, "add", None) for n in range(40)] + [(1, 9999, None, "add", None)] * 2
                                + [(7, 3, None, "add", None), (7, 9999, None, "add", None), (None, 3, None, "add", None)], LOG)
    yield log, {"h_users": spark.read.parquet(path), "h_groups": spark.createDataFrame([(1,)], "group_id BIGINT")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_by_user(rows) -> bool:
    """Whether the rows were sorted by user for a join; the plan also shows how the unknown ids were found, by ``id``."""
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return re.search(r"SortMergeJoin \[(hk_)?user_id", plan) is not None


def test_links_and_history_leave_out_unknown_ids_without_a_shuffle_by_user(large_hub):
    log, hubs = large_hub
    with held(vault.unknown_ids(log, hubs, L_USER_GROUP_ACTIVITY)) as unknown:
        assert {tuple(r) for r in unknown.collect()} == {("group_id", 7), ("user_id", 9999)}
        for rows in (vault.link_rows(log, unknown, L_USER_GROUP_ACTIVITY), vault.auth_history_rows(log, unknown)):
            assert rows.count() == 40 and not shuffled_by_user(rows)


def test_unresolved_pairs_and_waiting_rows_are_found_without_a_shuffle_by_user(large_hub):
    log, hubs = large_hub
    with held(vault.unknown_ids(log, hubs, L_USER_GROUP_ACTIVITY)) as unknown:
        pairs = vault.unresolved_link_rows(log, unknown, L_USER_GROUP_ACTIVITY)
        assert {tuple(r)[1:] for r in pairs.collect()} == {(1, 9999, "right", 2), (7, 3, "left", 1), (7, 9999, "both", 1)}
        waiting = deliveries.rows_to_retry(log, unknown, [L_USER_GROUP_ACTIVITY])
        assert waiting.count() == 4 and waiting.columns == log.columns
        assert not shuffled_by_user(pairs) and not shuffled_by_user(waiting)


def test_a_few_users_are_erased_from_links_without_a_shuffle_by_user(spark, large_hub):
    wh = Warehouse(spark, fresh_location(spark, "erase_few"))
    wh.create_vault_tables()
    tables = {t: wh.vault(t) for t in VAULT_TABLES}
    # Read without buckets or a known size, like a table of many rows.
    tables["l_user_group_activity"] = spark.range(5000).selectExpr(
        "id AS hk_l_user_group_activity", "id AS hk_user_id", "id AS hk_group_id")
    requests = spark.range(5000).where("id % 97 = 0").selectExpr("id AS user_id")
    with held(requests) as ids, held(erasure.sent_messages(tables["s_dialog_info"], ids)) as sent:
        kept, _ = erasure.erase_users(tables, ids, sent)
        assert not shuffled_by_user(kept["l_user_group_activity"])


def test_nulls_of_all_keys_are_counted_in_one_pass_over_each_table(spark):
    wh = Warehouse(spark, fresh_location(spark, "null_keys"))
    wh.create_vault_tables()
    wh.append_vault("l_admins", spark.sql("SELECT 1L AS hk_l_admin_id, CAST(NULL AS BIGINT) AS hk_user_id, 2L AS hk_group_id, "
                                          "TIMESTAMP_NTZ'2025-01-02' AS load_dt, 's3' AS load_src"))
    checks = vault_load.vault_integrity(wh)
    found = {r.check_name: r.violations for r in checks.collect()}
    assert found["null:l_admins.hk_user_id"] == 1 and found["null:l_admins.hk_group_id"] == 0 == found["pk:l_admins"]
    plan = checks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("inline(") == len(VAULT_TABLES)
