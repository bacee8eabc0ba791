"""A hand-sized delivery, parsed from CSV lines, loaded into the vault and reported.

The rows are made up for the test: a repeated add, an unknown sender, a direct message,
groups with writers but no adds and adds but no writers, and a ratio above 1.
"""

import pytest

from vaultline.plans.vault_load import DEFAULT_RUN, conversion_over_vault, load_tables
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources import csv_lines
from vaultline.specs import VAULT_TABLES

FILES = {
    "users": ["1,ann,2020-01-01 00:00:00,Norway,30", "2,bo,2020-01-02 00:00:00,Chile,25",
              "3,Вера,2020-01-03 00:00:00,Chile,", "4,dee,2020-01-04 00:00:00,Kenya,41",
              "5,eli,2020-01-05 00:00:00,,25"],
    "groups": ["10,1,chess,2020-02-01 00:00:00,false", '20,2,"tea, coffee",2020-02-02 00:00:00,true',
               "30,1,quiet,2020-02-03 00:00:00,0", "40,4,closed,2020-02-04 00:00:00,1"],
    "dialogs": ["1,2020-03-01 10:00:00,1,2,hello,10", '2,2020-03-01 10:01:00,1,3,"say ""hi""",10',
                "3,2020-03-01 10:02:00,2,1,hi,10", "4,2020-03-02 10:00:00,2,3,tea,20",
                "5,2020-03-02 10:01:00,3,2,coffee,20", "6,2020-03-03 10:00:00,4,1,anyone,40",
                "7,2020-03-04 10:00:00,5,1,direct,", "8,2020-03-05 10:00:00,99,1,unknown sender,10"],
    "group_log": ["10,1,,add,2020-02-05 00:00:00", "10,2,1,add,2020-02-06 00:00:00",
                  "10,2,,leave,2020-02-07 00:00:00", "10,2,,add,2020-02-08 00:00:00",
                  "10,3,1,add,2020-02-09 00:00:00", "10,4,,add,2020-02-10 00:00:00",
                  "20,2,,create,2020-02-02 00:00:00", "20,3,2,add,2020-02-11 00:00:00",
                  "30,5,,add,2020-02-12 00:00:00", "40,4,,create,2020-02-04 00:00:00"],
}

EXPECTED_ROWS = {"h_users": 5, "h_groups": 4, "h_dialogs": 8, "l_admins": 4, "l_groups_dialogs": 7,
                 "l_user_message": 7, "l_user_group_activity": 8, "s_auth_history": 10}


@pytest.fixture(scope="module")
def golden_vault(spark):
    lines = spark.createDataFrame(
        [(f"landing/2020-03-06/t/{entity}.csv", i + 1, line)
         for entity, rows in FILES.items() for i, line in enumerate(rows)],
        "file STRING, line_no BIGINT, line STRING")
    staging = {name: csv_lines.stage(lines, name) for name in FILES}
    assert {n: df.count() for n, df in staging.items()} == {n: len(r) for n, r in FILES.items()}
    wh = Warehouse(spark, fresh_location(spark, "golden"))
    load_tables(staging, wh, VAULT_TABLES, DEFAULT_RUN)
    return wh


def test_golden_table_sizes(golden_vault):
    assert {t: golden_vault.vault(t).count() for t in EXPECTED_ROWS} == EXPECTED_ROWS


def test_golden_conversion(spark, golden_vault):
    from vaultline.functions.keys import hash_key
    hk = {r.g: r.k for r in spark.createDataFrame([(10,), (20,), (30,), (40,)], "g BIGINT")
          .select("g", hash_key("g").alias("k")).collect()}
    rows = conversion_over_vault(golden_vault).collect()
    got = {r.hk_group_id: (r.cnt_users_in_group_with_messages, r.cnt_added_users, r.group_conversion) for r in rows}
    # Group 10 would show 5 writers if the sender and message keys of the sender link were swapped.
    assert got == {hk[20]: (2, 1, 2.0), hk[10]: (2, 4, 0.5)}
    assert [r.hk_group_id for r in rows] == [hk[20], hk[10]]
