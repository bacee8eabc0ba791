from vaultline.functions.keys import hash_key
from vaultline.plans import vault_load, versions
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_extracts
from vaultline.specs import VAULT_TABLES


def test_no_column_names_an_erased_user(spark, odd):
    staging, wh = read_extracts(spark, odd), Warehouse(spark, fresh_location(spark, "erase"))
    vault_load.load_tables(staging, wh, VAULT_TABLES, vault_load.DEFAULT_RUN)
    users = staging["dialogs"].selectExpr("message_from AS user_id").union(staging["dialogs"].select("message_to"))
    users = users.where("user_id % 7 = 0").distinct()
    ids = {r.user_id for r in users.collect()}
    keys = {r.k for r in users.select(hash_key("user_id").alias("k")).collect()}
    first = {r["table"]: r for r in versions.erase_from_vault(wh, users).collect()}
    assert len(first) == 14 and first["h_groups"].rows_before == first["h_groups"].rows_after
    assert first["s_dialog_info"].blanked > 0 and first["h_users"].rows_after < first["h_users"].rows_before
    for table in VAULT_TABLES:
        rows = wh.vault(table)
        for column in {"user_id", "message_from", "message_to", "user_id_from", "hk_user_id"} & set(rows.columns):
            found = {r[0] for r in rows.select(column).distinct().collect()}
            assert not found & (keys if column == "hk_user_id" else ids), (table, column)
    # Nothing hangs on what is gone, and erasing again changes nothing.
    assert all(r.violations == 0 for r in vault_load.vault_integrity(wh).collect())
    for r in versions.erase_from_vault(wh, users).collect():
        assert (r.rows_before, r.blanked) == (r.rows_after, 0)
    assert wh.vault("h_users", 0).count() == first["h_users"].rows_before
