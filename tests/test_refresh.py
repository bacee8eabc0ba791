import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows, normalized
from vaultline.plans import refresh
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_landing_lines
from vaultline.specs import STAGING, VAULT_TABLES, vault_columns

CASES = [
    (refresh.refresh_warehouse, refresh.REFRESH_WAREHOUSE_SQL),
    (refresh.rerun_refresh_after_stop, refresh.RERUN_REFRESH_AFTER_STOP_SQL),
    (refresh.incremental_refresh, refresh.INCREMENTAL_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_refresh_matches_sql(spark, job, sql):
    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _contents(wh):
    out = {}
    for t in VAULT_TABLES:
        out[t] = normalized(tuple(r) for r in wh.vault(t).select(*vault_columns(t)).collect())
    for name, spec in STAGING.items():
        out[name] = normalized(tuple(r) for r in wh.batch_table(name, spec.ddl).collect())
    return out


@pytest.mark.parametrize("stopped_after", ["staging", "h_dialogs", "l_user_group_activity", "s_dialog_info"])
def test_restart_equals_uninterrupted_run(spark, stopped_after):
    data_dir = os.path.join(data_root(), "odd")
    lines = read_landing_lines(spark, data_dir)
    whole = Warehouse(spark, fresh_location(spark, "whole"))
    refresh.refresh(spark, data_dir, lines, whole, refresh.REFRESH_RUN)
    resumed = Warehouse(spark, fresh_location(spark, "resumed"))
    with pytest.raises(refresh.StopRequested):
        refresh.refresh(spark, data_dir, lines, resumed, refresh.REFRESH_RUN,
                        after_step=refresh.stop_after(stopped_after))
    refresh.refresh(spark, data_dir, lines, resumed, refresh.REFRESH_RUN)
    assert _contents(resumed) == _contents(whole)


def test_second_run_adds_nothing(spark):
    data_dir = os.path.join(data_root(), "odd")
    lines = read_landing_lines(spark, data_dir)
    wh = Warehouse(spark, fresh_location(spark, "twice"))
    first = {r["table"]: r["rows_added"] for r in refresh.refresh(spark, data_dir, lines, wh, refresh.REFRESH_RUN).collect()}
    # Forget the progress markers so every step really runs again.
    again = Warehouse(spark, wh.root)
    again.done_steps = lambda tag: set()
    second = {r["table"]: r["rows_added"] for r in refresh.refresh(spark, data_dir, lines, again, refresh.REFRESH_RUN).collect()}
    assert first == second
    assert wh.vault("h_users").where(F.col("load_dt").isNull()).count() == 0
