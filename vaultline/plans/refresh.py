"""The whole refresh: landing files into staging beside the extracts, then the whole vault.

One run has one ``load_dt`` and ``load_src``. Its steps, in order: load the landing batch
(preview, staging and reject tables), the three hubs, four links and seven satellites.
Every step is repeatable on its own (batch partitions are replaced, vault steps append only
what is missing), and a completed step leaves a progress marker. A run that stopped
part-way is resumed by starting it again with the same ``load_dt``: steps with a marker are
skipped, the others are redone, and nothing is lost or written twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans import vault_load
from vaultline.plans.ingest import stage_sql, load_landing, parsed_lines_sql, staging_view
from vaultline.plans.steps import run_concurrently, waves_for
from vaultline.plans.vault_load import TABLE_SQL
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_landing_lines
from vaultline.sources.landing import scan_landing_folder
from vaultline.specs import CORE_LINKS, L_USER_GROUP_ACTIVITY, REJECT_DDL, STAGING, VAULT_TABLES, Run

VAULT_STEPS = vault_load.CORE_STEPS[:6] + ("l_user_group_activity",) + vault_load.CORE_STEPS[6:] + ("s_auth_history",)
STEPS = ("staging",) + VAULT_STEPS + ("unresolved",)
REFRESH_RUN = Run(datetime(2025, 1, 2), "s3")


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a refresh part-way."""


def refresh(spark: SparkSession, extracts_dir: str, lines: DataFrame, wh: Warehouse, run: Run,
            after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Run (or resume) a refresh; returns (table, rows_added).

    Staging and reject tables report this run's batch; vault tables the rows they hold.
    """
    done = wh.done_steps(run.tag)

    def marked(step: str, work: Callable[[], object]) -> Callable[[], None]:
        def task() -> None:
            work()
            wh.mark_done(run.tag, step)
        return task

    def waves():
        yield ("staging",)
        yield from waves_for(VAULT_STEPS)
        yield ("unresolved",)

    staging = None
    for wave in waves():
        todo = [s for s in wave if s not in done]
        if todo and todo != ["staging"]:
            # Staging is complete once its step is; read it once for all vault steps.
            staging = staging or staging_view(spark, extracts_dir, wh)
        tasks = {}
        for step in todo:
            if step == "staging":
                work = lambda: load_landing(lines, wh, tuple(STAGING), run.tag)
            elif step == "unresolved":
                work = lambda st=staging: vault_load.write_unresolved(
                    st, wh, run, CORE_LINKS + (L_USER_GROUP_ACTIVITY,))
            else:
                work = lambda st=staging, step=step: vault_load.load_step(st, wh, step, run)
            tasks[step] = marked(step, work)
        run_concurrently(tasks)
        if after_step is not None:
            for step in wave:
                after_step(step)
    return refresh_counts(spark, wh, run)


def refresh_counts(spark: SparkSession, wh: Warehouse, run: Run) -> DataFrame:
    """(table, rows_added), counted in one Spark job over all tables."""
    frames = [(name, wh.batch_rows(name, spec.ddl, run.tag)) for name, spec in STAGING.items()]
    frames += [(f"{name}_rej", wh.batch_rows(f"{name}_rej", REJECT_DDL, run.tag)) for name in STAGING]
    frames += [(t, wh.vault(t)) for t in VAULT_TABLES]
    return vault_load.count_rows(frames, "rows_added")


def run_refresh(spark: SparkSession, extracts_dir: str, landing_uri: str, warehouse_root: str,
                load_dt: datetime, load_src: str = "s3") -> DataFrame:
    """Entry point: refresh the warehouse at ``warehouse_root`` from a landing folder in place."""
    lines = scan_landing_folder(spark, landing_uri)
    return refresh(spark, extracts_dir, lines, Warehouse(spark, warehouse_root), Run(load_dt, load_src))


def load_staging(spark: SparkSession, landing_uri: str, warehouse_root: str, load_dt: datetime,
                 load_src: str = "s3") -> DataFrame:
    """Entry point: load a landing folder into staging and reject tables only; rows per table."""
    wh, run = Warehouse(spark, warehouse_root), Run(load_dt, load_src)
    load_landing(scan_landing_folder(spark, landing_uri), wh, tuple(STAGING), run.tag)
    frames = [(name, wh.batch_rows(name, spec.ddl, run.tag)) for name, spec in STAGING.items()]
    frames += [(f"{name}_rej", wh.batch_rows(f"{name}_rej", REJECT_DDL, run.tag)) for name in STAGING]
    return vault_load.count_rows(frames, "rows_added")


# ---------------------------------------------------------------- jobs

def refresh_warehouse_at(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Whole refresh of the warehouse at ``root``: landing batch, staging, rejects and the whole vault."""
    return refresh(spark, data_dir, read_landing_lines(spark, data_dir), Warehouse(spark, root), REFRESH_RUN)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole refresh into a new warehouse."""
    return refresh_warehouse_at(spark, data_dir, fresh_location(spark, "refresh"))


def stop_after(step_name: str) -> Callable[[str], None]:
    def hook(step: str) -> None:
        if step == step_name:
            raise StopRequested(f"stopped after {step}")
    return hook


def rerun_refresh_after_stop(spark: SparkSession, data_dir: str, stopped_after: str = "l_user_message") -> DataFrame:
    """A refresh stopped part-way, then started again with the same run: rows per table."""
    wh = Warehouse(spark, fresh_location(spark, "rerun"))
    lines = read_landing_lines(spark, data_dir)
    try:
        refresh(spark, data_dir, lines, wh, REFRESH_RUN, after_step=stop_after(stopped_after))
    except StopRequested:
        pass
    return refresh(spark, data_dir, lines, wh, REFRESH_RUN).withColumnRenamed("rows_added", "rows")


INCREMENTAL_TABLES = ("h_users", "h_groups", "h_dialogs", "l_admins", "l_groups_dialogs", "l_user_message",
                      "l_user_group_activity", "s_auth_history")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vault loaded from the extracts, then again after the landing batch: rows after each run."""
    wh = Warehouse(spark, fresh_location(spark, "incremental"))
    first_run, second_run = Run(datetime(2025, 1, 2), "s3"), Run(datetime(2025, 1, 3), "s3")
    vault_load.load_tables(staging_view(spark, data_dir, wh), wh, VAULT_STEPS, first_run)
    after_first = {r["table"]: r["rows"] for r in
                   vault_load.count_rows([(t, wh.vault(t)) for t in INCREMENTAL_TABLES]).collect()}
    load_landing(read_landing_lines(spark, data_dir), wh, tuple(STAGING), second_run.tag)
    vault_load.load_tables(staging_view(spark, data_dir, wh), wh, VAULT_STEPS, second_run)
    after_second = vault_load.count_rows([(t, wh.vault(t)) for t in INCREMENTAL_TABLES], "rows_after_second")
    first = spark.createDataFrame(list(after_first.items()), "table STRING, rows_after_first BIGINT")
    return first.join(after_second, "table").select("table", "rows_after_first", "rows_after_second")


# ---------------------------------------------------------------- the same results in DuckDB

def _over_combined_staging(sql: str) -> str:
    """A vault statement over the extracts, rewritten to read extracts plus accepted landing rows."""
    for table, cte in (("chat_users", "users_all"), ("chat_groups", "groups_all"),
                       ("dialogs", "dialogs_all"), ("group_log", "group_log_all")):
        sql = re.sub(rf"\b{table}\b", cte, sql)
    return sql


def _combined_staging_ctes() -> str:
    parts = []
    for name, spec in STAGING.items():
        cols = ", ".join(spec.columns)
        parts.append(f"{name}_all AS (SELECT {cols} FROM {spec.extract} UNION ALL {stage_sql(name)})")
    return "WITH " + ",\n".join(parts)


REFRESH_WAREHOUSE_SQL = (
    _combined_staging_ctes() + "\n"
    + "\nUNION ALL\n".join(
        [f"SELECT '{n}' AS \"table\", count(*) AS rows_added FROM ({stage_sql(n)}) s" for n in STAGING]
        + [f"SELECT '{n}_rej' AS \"table\", count(*) AS rows_added FROM {parsed_lines_sql(STAGING[n])} r "
           f"WHERE reason IS NOT NULL" for n in STAGING]
        + [f"SELECT '{t}' AS \"table\", count(*) AS rows_added FROM ({_over_combined_staging(TABLE_SQL[t])}) v"
           for t in VAULT_TABLES]))

RERUN_REFRESH_AFTER_STOP_SQL = f'SELECT "table", rows_added AS rows FROM ({REFRESH_WAREHOUSE_SQL}) r'

INCREMENTAL_REFRESH_SQL = (
    _combined_staging_ctes() + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM ({TABLE_SQL[t]}) a) AS rows_after_first, "
        f"(SELECT count(*) FROM ({_over_combined_staging(TABLE_SQL[t])}) b) AS rows_after_second"
        for t in INCREMENTAL_TABLES))
