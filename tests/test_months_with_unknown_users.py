"""Small extracts, made up for the test."""

import datetime as dt

from vaultline.plans import conversion_reports
from vaultline.specs import STAGING


def test_a_month_with_only_an_unknown_user_added_has_a_row(spark, tmp_path):
    may, june = dt.datetime(2024, 5, 6), dt.datetime(2024, 6, 6)
    made_up = {"users": [(1, "ann", None, None, None)] * 2, "groups": [(7, 1, "chess", None, True)], "dialogs": [],
               "group_log": [(7, 99, None, "add", may), (7, 1, None, "add", june), (8, 1, None, "add", may)]}
    for name, rows in made_up.items():
        spark.createDataFrame(rows, STAGING[name].ddl).write.parquet(f"{tmp_path}/{STAGING[name].extract}.parquet")
    found = conversion_reports.monthly_group_conversion(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(7, dt.date(2024, 5, 1), 0, 0, None), (7, dt.date(2024, 6, 1), 0, 1, 0.0)]
