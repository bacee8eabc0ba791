"""Deliveries loaded one by one, and corrected ones. All lines are made up for the tests."""

import datetime as dt

from tests.oracle import assert_same_rows
from vaultline.plans import deliveries
from vaultline.plans.ingest import file_results, load_landing
from vaultline.plans.refresh import refresh_warehouse_at
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.specs import HUBS, LINKS, STAGING, Run

LINES = "file STRING, line_no BIGINT, line STRING"
DAY1, DAY2 = "landing/2025-01-01/s0", "landing/2025-01-02/s0"


def rows(frame, *columns):
    return sorted(map(str, frame.select(*columns).collect()))


def test_refreshes_by_delivery_equal_one_over_everything(spark, odd):
    wh = deliveries.refresh_by_delivery(spark, odd)
    assert_same_rows(wh.batch_table("landing_manifest", deliveries.MANIFEST), deliveries.REFRESH_NEW_FILES_SQL, odd)
    once = Warehouse(spark, fresh_location(spark, "once"))
    refresh_warehouse_at(spark, odd, once.root)
    for spec in (*HUBS, *LINKS):
        assert rows(wh.vault(spec.table), spec.hash_key) == rows(once.vault(spec.table), spec.hash_key), spec.table
    history = ("hk_l_user_group_activity", "user_id_from", "event", "event_dt")
    assert rows(wh.vault("s_auth_history"), *history) == rows(once.vault("s_auth_history"), *history)


def test_rows_wait_for_users_of_later_files(spark, tmp_path):
    log, users = tmp_path / DAY1 / "group_log.csv", tmp_path / DAY2 / "users.csv"
    log.parent.mkdir(parents=True)
    log.write_text("1,5,,add,2025-01-01 10:00:00\n1,5,,add,2025-01-01 10:00:00\n1,6,,add,2025-01-01 10:00:00\n")
    (log.parent / "groups.csv").write_text("1,5,chess,2025-01-01 09:00:00,true\n")
    root, uri = fresh_location(spark, "folder"), str(tmp_path / "landing")
    assert len(deliveries.refresh_from_folder(spark, uri, root, dt.datetime(2025, 1, 1))) == 2
    wh = Warehouse(spark, root)
    assert wh.vault("s_auth_history").count() == wh.vault("l_admins").count() == 0
    users.parent.mkdir(parents=True)
    users.write_text("5,ann,2025-01-01 08:00:00,DE,30\nbad\n")
    log.write_text("not read again")
    for day, found in ((2, [f"{DAY2}/users.csv"]), (3, [])):
        assert deliveries.refresh_from_folder(spark, uri, root, dt.datetime(2025, 1, day)) == found
        wh = Warehouse(spark, root)
        wh.spark.catalog.clearCache()
        assert wh.vault_files("s_auth_history").count() == 2 and wh.vault_files("l_admins").count() == 1
    assert wh.batch_table("group_log_waiting", STAGING["group_log"].ddl).where("user_id = 6").count() == 2


def test_corrected_files_replace_rows_and_rejects(spark):
    a, b = f"{DAY1}/users.csv", f"{DAY2}/users.csv"
    good = "1,ann,2025-01-01 08:00:00,DE,30"
    lines = spark.createDataFrame([(a, 1, good), (a, 2, "bad"), (b, 1, good), (b, 2, good), (b, 3, "bad")], LINES)
    wh = Warehouse(spark, fresh_location(spark, "corrected"))
    load_landing(lines, wh, tuple(STAGING), Run(dt.datetime(2025, 1, 2)).tag)

    def counts():
        return {r.file: (r.loaded, r.rejected) for r in file_results(lines, wh, tuple(STAGING)).collect()}

    assert counts() == {a: (1, 1), b: (2, 1)}
    files = spark.createDataFrame([(b,)], "file STRING")
    for corrected, left in (([(b, 1, good)], (1, 0)), ([(b, 1, good)], (1, 0)), ([], (0, 0))):
        deliveries.replace_files(wh, spark.createDataFrame(corrected, LINES), files, "again")
        assert counts() == {a: (1, 1), b: left}
