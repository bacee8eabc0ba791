"""Jobs that give a warehouse's tables new versions: start it over, shrink its satellites,
erase users, take over a vault that has other keys.

Nothing is deleted. New rows go to new folders, all tables of one job become current together,
and the old versions stay readable (see ``sinks.warehouse``).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.concurrent import run_concurrently
from vaultline.functions.holding import held
from vaultline.operators.erasure import erase_users, sent_messages
from vaultline.operators.takeover import translate_keys
from vaultline.operators.vault import changed_snapshots
from vaultline.plans import vault_load
from vaultline.plans.ingest import load_landing
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_extract, read_landing_lines
from vaultline.specs import DESCRIPTIVE_SATELLITES, STAGING, VAULT_TABLES, Run

SNAPSHOT_SATELLITES = ("s_admins", *(s.table for s in DESCRIPTIVE_SATELLITES))
FIRST_RUN, SECOND_RUN, REBUILD_RUN = (Run(datetime(2025, 1, day), "s3") for day in (2, 3, 4))


def stage_extracts(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Store the extracts as a batch of the staging tables."""
    def write(name: str) -> None:
        rows = read_extract(spark, data_dir, name).withColumns(
            {"file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
        wh.write_batch(name, rows, "extracts")

    run_concurrently({name: (lambda name=name: write(name)) for name in STAGING})


def stored_staging(wh: Warehouse, version: int | None = None) -> dict[str, DataFrame]:
    """The staging tables as the warehouse holds them."""
    return {name: wh.batch_table(name, spec.ddl, version) for name, spec in STAGING.items()}


def loaded_twice(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new warehouse loaded from the extracts, and again after the landing delivery."""
    wh = Warehouse(spark, fresh_location(spark, name))
    stage_extracts(spark, data_dir, wh)
    vault_load.load_tables(stored_staging(wh), wh, VAULT_TABLES, FIRST_RUN)
    load_landing(read_landing_lines(spark, data_dir), wh, tuple(STAGING), SECOND_RUN.tag)
    vault_load.load_tables(stored_staging(wh), wh, VAULT_TABLES, SECOND_RUN)
    return wh


def load_audit_trail(wh: Warehouse) -> DataFrame:
    """(load_dt, load_src, table, rows) for every run found in the vault and every vault table."""
    counts = reduce(DataFrame.unionByName, [
        wh.vault(t).groupBy("load_dt", "load_src").agg(F.count("*").alias("rows")).withColumn("table", F.lit(t))
        for t in VAULT_TABLES])
    # Every run gets a zero for each table, so no grid has to be joined.
    zeros = counts.select("load_dt", "load_src", F.lit(0).alias("rows"),
                          F.explode(F.array(*map(F.lit, VAULT_TABLES))).alias("table"))
    return (counts.unionByName(zeros).groupBy("load_dt", "load_src", "table").agg(F.sum("rows").alias("rows")))


def vault_load_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each of two loads appended to each vault table."""
    return load_audit_trail(loaded_twice(spark, data_dir, "audit_trail"))


def count_tables(wh: Warehouse, name: str, versions: dict[str, int] | None = None) -> DataFrame:
    """(table, <name>) for all staging and vault tables, at given versions or as they stand."""
    at = versions or {}
    frames = [(t, wh.batch_table(t, spec.ddl, at.get(t))) for t, spec in STAGING.items()]
    return vault_load.count_rows(frames + [(t, wh.vault(t, at.get(t))) for t in VAULT_TABLES], name)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a loaded warehouse over and load everything again in one run; rows before and after."""
    wh = loaded_twice(spark, data_dir, "rebuild")
    before = {t: wh.version(t) for t in (*STAGING, *VAULT_TABLES)}
    wh.start_over({name: spec.ddl for name, spec in STAGING.items()}, VAULT_TABLES)
    stage_extracts(spark, data_dir, wh)
    load_landing(read_landing_lines(spark, data_dir), wh, tuple(STAGING), REBUILD_RUN.tag)
    vault_load.load_tables(stored_staging(wh), wh, VAULT_TABLES, REBUILD_RUN)
    return count_tables(wh, "rows_before", before).join(count_tables(wh, "rows_after"), "table")


def compact_satellites(wh: Warehouse, tables=SNAPSHOT_SATELLITES) -> DataFrame:
    """Drop snapshots that only repeat the load before, in new versions; rows before and after."""
    before = vault_load.count_rows([(t, wh.vault(t, wh.version(t))) for t in tables], "rows_before")
    wh.replace_vault({t: changed_snapshots(wh.vault(t)) for t in tables})
    return before.join(vault_load.count_rows([(t, wh.vault(t)) for t in tables], "rows_after"), "table")


def erase_from_vault(wh: Warehouse, users: DataFrame) -> DataFrame:
    """New versions of all vault tables without ``users`` (user_id); rows before, after, and with an id made null."""
    tables = {t: wh.vault(t, wh.version(t)) for t in VAULT_TABLES}
    with held(users.where("user_id IS NOT NULL").select("user_id").distinct()) as ids, \
            held(sent_messages(tables["s_dialog_info"], ids)) as sent:
        kept, blanked = erase_users(tables, ids, sent)
        # Counted now: afterwards the ids are forgotten.
        named = {t: rows.count() for t, rows in blanked.items()}
        wh.replace_vault(kept)
    blanks = wh.spark.createDataFrame([(t, named.get(t, 0)) for t in VAULT_TABLES], "table STRING, blanked BIGINT")
    counts = vault_load.count_rows([(t, tables[t]) for t in VAULT_TABLES], "rows_before").join(blanks, "table")
    after = vault_load.count_rows([(t, wh.vault(t)) for t in VAULT_TABLES], "rows_after")
    return counts.join(after, "table").select("table", "rows_before", "rows_after", "blanked")


def take_over_vault(old: Warehouse, wh: Warehouse) -> None:
    """Fill ``wh`` with the vault of ``old`` under this library's keys; ``old`` is only read.

    All tables become current together, and doing it again replaces them.
    """
    wh.replace_vault(translate_keys({t: old.vault(t) for t in VAULT_TABLES}))
