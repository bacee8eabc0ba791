"""Landing deliveries one after another: load only new files, and replace corrected ones.

``refresh_unseen`` keeps a manifest of the files that it has loaded and opens no other file again.
Its vault steps read only the new staging rows. A row may name a user or group that comes with a
later file; such rows wait in a table of their own, which the next refresh reads beside its files.
The manifest is written last, so a refresh that stopped is simply run again.

``replace_files`` loads corrected files in place of what staging and reject tables hold of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.concurrent import run_concurrently
from vaultline.functions.holding import held
from vaultline.operators import vault
from vaultline.plans import vault_load
from vaultline.plans.ingest import file_counts_sql, load_landing
from vaultline.plans.versions import stage_extracts
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources import csv_lines, landing
from vaultline.sources.extracts import read_landing_lines
from vaultline.specs import DESCRIPTIVE_SATELLITES, HUBS, LINKS, REJECT_DDL, STAGING, LinkSpec, Run

MANIFEST = "file STRING, bytes BIGINT, load_dt TIMESTAMP_NTZ, accepted BIGINT, rejected BIGINT"
PREVIEW = "file STRING, line_no BIGINT, line STRING"


# ---------------------------------------------------------------- corrected files

def replace_files(wh: Warehouse, lines: DataFrame, files: DataFrame, batch: str) -> None:
    """Make ``lines`` all that the staging, reject and preview tables hold of ``files`` (file).

    Files without any line left are named in ``files`` too. Rows of other files stay in their
    batches. All tables change together, in new versions; loading the same files again gives the
    same rows. Each table is written anew without a shuffle, so correct many files in one call.
    """
    names = files.select("file").distinct()

    def instead(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        return lambda held: held.join(names, "file", "left_anti").unionByName(rows.withColumn("batch", F.lit(batch)))

    tables = {"landing_preview": (PREVIEW, instead(landing.preview(lines)))}
    for name, spec in STAGING.items():
        parsed = csv_lines.parse_lines(lines, spec)
        accepted = parsed.where("reason IS NULL").select(*spec.columns, "file", "line_no")
        tables[name] = (f"{spec.ddl}, file STRING, line_no BIGINT", instead(accepted))
        tables[f"{name}_rej"] = (REJECT_DDL, instead(csv_lines.rejected_rows(parsed)))
    wh.replace_batches(tables)


# ---------------------------------------------------------------- new files

def rows_to_retry(rows: DataFrame, unknown: DataFrame, links: Iterable[LinkSpec]) -> DataFrame:
    """Rows of a link source with an id that its hub lacks, as ``unknown`` (column, id) names them."""
    checked = list(dict.fromkeys(column for link in links for _, column in vault.checked_sides(link)))
    missing = reduce(Column.__or__, [F.col(f"no_{column}") for column in checked])
    return vault.mark_unknown(rows, unknown, checked).where(missing).select(*rows.columns)


def refresh_unseen(wh: Warehouse, files: DataFrame, lines_of: Callable[[list[str]], DataFrame], run: Run,
                   staged: Iterable[str] = ()) -> list[str]:
    """Load those of ``files`` (file) that no earlier refresh has loaded; returns their names.

    ``lines_of`` gives the lines of the files it is told. ``staged`` names batches that staging
    holds already and the vault does not; they are loaded with the first files. Without new files
    nothing changes.
    """
    manifest = wh.batch_table("landing_manifest", MANIFEST)
    # The names of one delivery's files; Spark's driver lists them as well before it reads them.
    new = sorted(r.file for r in files.select("file").distinct().join(manifest, "file", "left_anti").collect())
    if not new:
        return new
    lines = lines_of(new)
    loaded = load_landing(lines, wh, tuple(STAGING), run.tag)
    fresh = {name: reduce(DataFrame.unionByName, [wh.batch_rows(name, spec.ddl, b) for b in (run.tag, *staged)])
             for name, spec in STAGING.items()}
    last = manifest.agg(F.max("load_dt")).first()[0]
    waiting = {name: fresh[name] if last is None else fresh[name].unionByName(
        wh.batch_rows(f"{name}_waiting", STAGING[name].ddl, Run(last).tag)) for name in {link.source for link in LINKS}}

    run_concurrently({h.table: (lambda h=h: vault_load.load_hub(fresh, wh, h, run)) for h in HUBS})
    hubs = vault_load.hubs_of(wh)

    def load_history() -> None:
        this_load = wh.vault_load("s_auth_history", run.load_dt_text)
        vault_load.append_auth_history(waiting["group_log"], wh, this_load, run)

    def keep_waiting(name: str) -> None:
        links = [link for link in LINKS if link.source == name]
        ids = reduce(DataFrame.unionByName, [vault.unknown_ids(waiting[name], hubs, link) for link in links])
        with held(ids.distinct()) as unknown:
            wh.write_batch(f"{name}_waiting", rows_to_retry(waiting[name], unknown, links), run.tag)

    run_concurrently({link.table: (lambda link=link: vault_load.load_link(waiting, wh, link, run)) for link in LINKS}
                     | {s.table: (lambda s=s: vault_load.load_satellite(fresh, wh, s, run)) for s in DESCRIPTIVE_SATELLITES}
                     | {f"{name}_waiting": (lambda name=name: keep_waiting(name)) for name in waiting}
                     | {"s_auth_history": load_history})
    vault_load.load_admin_satellite(wh, run)
    entries = loaded.join(landing.inventory(lines).select("file", "bytes"), "file").select(
        "file", "bytes", F.lit(run.load_dt_text).cast("timestamp_ntz").alias("load_dt"),
        F.col("loaded").alias("accepted"), "rejected")
    wh.write_batch("landing_manifest", entries, run.tag)
    return new


def refresh_from_folder(spark: SparkSession, landing_uri: str, warehouse_root: str, load_dt: datetime) -> list[str]:
    """Entry point: load the files of a landing folder that the warehouse has not loaded yet."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
              .load(landing_uri).select("path", F.expr("substring(path, instr(path, 'landing/'))").alias("file")))

    def lines_of(names: list[str]) -> DataFrame:
        return landing.scan_landing_folder(spark, [r.path for r in listed.where(F.col("file").isin(names)).collect()])

    return refresh_unseen(Warehouse(spark, warehouse_root), listed, lines_of, Run(load_dt))


# ---------------------------------------------------------------- jobs

def refresh_by_delivery(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse that starts with the extracts in staging and is refreshed once per delivery date."""
    wh, lines = Warehouse(spark, fresh_location(spark, "deliveries")), read_landing_lines(spark, data_dir)
    stage_extracts(spark, data_dir, wh)
    files = lines.select("file").distinct().withColumn("day", F.to_date(F.regexp_extract("file", landing.DATE_PATTERN, 1)))
    staged = ["extracts"]
    for day in sorted(r.day for r in files.where("day IS NOT NULL").select("day").distinct().collect()):
        refresh_unseen(wh, files.where(F.col("day") <= day), lambda names: lines.where(F.col("file").isin(names)),
                       Run(datetime(day.year, day.month, day.day)), staged)
        staged = []
    return wh


def refresh_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest after one refresh per delivery date: each file, when it was loaded and what it gave."""
    return refresh_by_delivery(spark, data_dir).batch_table("landing_manifest", MANIFEST)


REFRESH_NEW_FILES_SQL = rf"""
SELECT file, bytes, CAST(regexp_extract(file, '(?:^|/)landing/(\d{{4}}-\d{{2}}-\d{{2}})/', 1) AS TIMESTAMP) AS load_dt,
       loaded AS accepted, rejected
FROM ({file_counts_sql(tuple(STAGING))}) c
JOIN (SELECT file, sum(strlen(line) + 1)::BIGINT AS bytes FROM landing_lines GROUP BY file) b USING (file)
"""
