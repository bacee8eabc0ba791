"""Table versions and satellite snapshots. All satellite rows are made up for the tests."""

import datetime as dt

from vaultline.operators.vault import changed_snapshots
from vaultline.plans import profile_history, vault_load, versions
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.specs import REJECT_DDL, STAGING, VAULT_TABLES, Run

USERS = STAGING["users"].ddl
LOADS = [Run(dt.datetime(2025, 1, day)) for day in (2, 3, 4)]


def load_countries(spark, wh, *countries):
    for run, country in zip(LOADS, countries, strict=False):
        users = spark.createDataFrame([(1, "ann", None, country, 30), (2, None, None, None, None)], USERS)
        for _ in range(2):  # repeating a load adds nothing
            vault_load.load_step({"users": users}, wh, "s_user_socdem", run)


def test_a_value_that_comes_back_is_the_latest(spark):
    wh = Warehouse(spark, fresh_location(spark, "snapshots"))
    load_countries(spark, wh, "DE", "FR", "DE")
    assert wh.vault("s_user_socdem").count() == 6
    profile = {r.country for r in profile_history.profile_as_of(wh, LOADS[2].load_dt).collect()}
    assert profile == {"DE", None}


def test_compacting_drops_only_repeated_snapshots(spark):
    wh = Warehouse(spark, fresh_location(spark, "compact"))
    load_countries(spark, wh, "DE", "DE", "FR")
    old = sorted(map(str, wh.vault("s_user_socdem").collect()))
    for before, after in ((6, 3), (3, 3)):
        rows = versions.compact_satellites(wh, ["s_user_socdem"]).collect()
        assert [tuple(r) for r in rows] == [("s_user_socdem", before, after)]
    kept = {(r.country, r.load_dt.day) for r in wh.vault("s_user_socdem").collect()}
    assert kept == {("DE", 2), ("FR", 4), (None, 2)}
    # Another session of the warehouse sees the new version, and the first one is as it was.
    again = Warehouse(spark, wh.root)
    assert again.version("s_user_socdem") == 2 and again.vault("s_user_socdem").count() == 3
    assert sorted(map(str, again.vault("s_user_socdem", 0).collect())) == old


def test_states_compare_as_sets_with_nulls_in_place(spark):
    first, second, third = (r.load_dt for r in LOADS)
    rows = [(1, None, "a", first, "s3"), (1, "b", None, first, "s3"), (1, "b", None, second, "s3"), (1, None, "a", second, "s3"),
            (1, "a", None, third, "s3"), (1, "b", None, third, "s3")]
    satellite = spark.createDataFrame(rows, "k BIGINT, x STRING, y STRING, load_dt TIMESTAMP_NTZ, load_src STRING")
    assert sorted({r.load_dt for r in changed_snapshots(satellite).collect()}) == [first, third]


def test_rebuilt_warehouse(spark, odd):
    rows = {r["table"]: (r.rows_before, r.rows_after) for r in versions.rebuild_warehouse(spark, odd).collect()}
    assert set(rows) == {*STAGING, *VAULT_TABLES}
    for table, (before, after) in rows.items():
        assert after < before if table in versions.SNAPSHOT_SATELLITES else after == before


def test_audit_trail_adds_up(spark, odd):
    wh = versions.loaded_twice(spark, odd, "trail")
    trail = versions.load_audit_trail(wh).collect()
    assert len(trail) == 2 * len(VAULT_TABLES)
    for table in VAULT_TABLES:
        assert sum(r.rows for r in trail if r["table"] == table) == wh.vault(table).count()


def test_a_batch_without_rows_clears_what_it_had(spark):
    """Made-up rejects, of which a corrected rerun of one batch has none."""
    wh = Warehouse(spark, fresh_location(spark, "batches"))
    rows = spark.createDataFrame([("a.csv", 1, "x", "field_count")], REJECT_DDL)
    for batch, kept in (("1", rows), ("2", rows), ("1", rows.limit(0))):
        wh.write_batch("users_rej", kept, batch)
    assert wh.batch_rows("users_rej", REJECT_DDL, "1").count() == 0
    assert wh.batch_table("users_rej", REJECT_DDL).collect() == rows.collect()
