"""Landing ingest: preview, inventory, parse, stage and divert bad lines.

Jobs of the form ``job(spark, data_dir)`` read the scanned landing lines
(``landing_lines``: file, line_no, line) from ``data_dir``; ``sources.landing`` scans a
real delivery folder into the same shape. Loads write into a new warehouse under the
shared folder: accepted rows to the staging table of their entity, bad lines with their
reason to ``<entity>_rej``, and the first ten lines of every file to ``landing_preview``.
Each load writes its own batch partition, so running it again replaces that batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.steps import run_concurrently
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources import csv_lines, landing
from vaultline.sources.extracts import read_extract, read_landing_lines
from vaultline.specs import REJECT_DDL, STAGING, StagingTable

INGEST_RUN_TAG = "20250102T000000000000"


# ---------------------------------------------------------------- loading into a warehouse

def load_landing(lines: DataFrame, wh: Warehouse, entities: Sequence[str], batch: str) -> DataFrame:
    """Preview, parse and load the files of ``entities``; per file: target, loaded, rejected.

    Accepted rows keep their source file and line number beside the staging columns.
    """
    mine = lines.where(landing.entity_of().isin(*entities))

    def load(name: str) -> None:
        spec = STAGING[name]
        parsed = csv_lines.parse_lines(mine, spec).persist(StorageLevel.MEMORY_AND_DISK)
        wh.write_batch(name, parsed.where(F.col("reason").isNull()).select(*spec.columns, "file", "line_no"), batch)
        wh.write_batch(f"{name}_rej", csv_lines.rejected_rows(parsed), batch)
        parsed.unpersist()

    tasks = {name: (lambda name=name: load(name)) for name in entities}
    tasks["landing_preview"] = lambda: wh.write_batch("landing_preview", landing.preview(mine), batch)
    run_concurrently(tasks)
    return file_results(mine, wh, entities, batch)


def file_results(lines: DataFrame, wh: Warehouse, entities: Sequence[str], batch: str | None = None) -> DataFrame:
    """(file, target, loaded, rejected) from what a batch wrote, or all of them; every file appears."""
    def rows_of(table: str) -> DataFrame:
        return wh.batch_table(table, "file STRING") if batch is None else wh.batch_rows(table, "file STRING", batch)

    files = lines.select("file", landing.entity_of().alias("target")).distinct()
    counts = []
    for name in entities:
        ok = rows_of(name).groupBy("file").agg(F.count(F.lit(1)).alias("loaded"))
        bad = rows_of(f"{name}_rej").groupBy("file").agg(F.count(F.lit(1)).alias("rejected"))
        counts.append(ok.join(bad, "file", "full"))
    merged = reduce(DataFrame.unionByName, counts)
    return (files.join(merged, "file", "left")
            .select("file", "target", F.coalesce("loaded", F.lit(0)).alias("loaded"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))


def staging_view(spark: SparkSession, data_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Each staging table: its extract plus every batch appended to the warehouse."""
    return {name: read_extract(spark, data_dir, name).unionByName(wh.batch_table(name, spec.ddl))
            for name, spec in STAGING.items()}


# ---------------------------------------------------------------- jobs

def preview_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten lines of every landing file, as delivered."""
    return landing.preview(read_landing_lines(spark, data_dir), 10)


PREVIEW_LANDING_FILES_SQL = "SELECT file, line_no, line FROM landing_lines WHERE line_no <= 10"


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing file with its entity, delivery date, line counts and size."""
    return landing.inventory(read_landing_lines(spark, data_dir))


LANDING_FILE_INVENTORY_SQL = r"""
SELECT file, regexp_extract(file, '([^/]+)\.csv$', 1) AS entity,
       CAST(regexp_extract(file, '(?:^|/)landing/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS delivery_date,
       count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank_lines,
       sum(strlen(line) + 1)::BIGINT AS bytes
FROM landing_lines GROUP BY file
"""


def _stage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return csv_lines.stage(read_landing_lines(spark, data_dir), name)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user rows of the accepted lines of the landing users files."""
    return _stage(spark, data_dir, "users")


def stage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed group rows of the accepted lines of the landing groups files."""
    return _stage(spark, data_dir, "groups")


def stage_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed message rows of the accepted lines of the landing dialogs files."""
    return _stage(spark, data_dir, "dialogs")


def stage_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed membership events of the accepted lines of the landing group_log files."""
    return _stage(spark, data_dir, "group_log")


def capture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line that fails to load, with the first reason; written to <entity>_rej."""
    lines = read_landing_lines(spark, data_dir)
    wh = Warehouse(spark, fresh_location(spark, "rejects"))
    run_concurrently({name: (lambda name=name, spec=spec: wh.write_batch(
        f"{name}_rej", csv_lines.rejected_rows(csv_lines.parse_lines(lines, spec)), INGEST_RUN_TAG))
        for name, spec in STAGING.items()})
    return reduce(DataFrame.unionByName, (wh.batch_table(f"{name}_rej", REJECT_DDL) for name in STAGING))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing lines per entity and reason, and how many files had them."""
    rejects = csv_lines.all_rejects(read_landing_lines(spark, data_dir))
    return (rejects.groupBy(landing.entity_of().alias("entity"), "reason")
            .agg(F.count(F.lit(1)).alias("rejected"), F.count_distinct("file").alias("files")))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: non-blank lines, accepted, rejected, keys new to staging and repeated keys."""
    lines = read_landing_lines(spark, data_dir)
    frames = []
    for name, spec in STAGING.items():
        parsed = csv_lines.parse_lines(lines, spec)
        counts = parsed.agg(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("non_blank_lines"),
                            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
        keys = (parsed.where(F.col("reason").isNull()).groupBy(F.col(spec.key).alias("k"))
                .agg(F.count(F.lit(1)).alias("n")))
        known = (read_extract(spark, data_dir, name).where(F.col(spec.key).isNotNull())
                 .select(F.col(spec.key).alias("k"), F.lit(True).alias("known")).distinct())
        key_stats = (keys.join(known, "k", "left")
                     .agg(F.lit(name).alias("entity"),
                          F.count(F.when(F.col("known").isNull(), 1)).alias("new_keys"),
                          F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys")))
        frames.append(counts.join(key_stats, "entity")
                      .select("entity", "non_blank_lines", "accepted", "rejected", "new_keys", "repeated_keys"))
    return reduce(DataFrame.unionByName, frames)


def load_social_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview and load the users, groups and dialogs files; per file: target, loaded, rejected."""
    wh = Warehouse(spark, fresh_location(spark, "social_staging"))
    return load_landing(read_landing_lines(spark, data_dir), wh, ("users", "groups", "dialogs"), INGEST_RUN_TAG)


def load_group_log_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview and load the group_log files; per file: loaded, rejected."""
    wh = Warehouse(spark, fresh_location(spark, "group_log_staging"))
    return load_landing(read_landing_lines(spark, data_dir), wh, ("group_log",), INGEST_RUN_TAG).drop("target")


# ---------------------------------------------------------------- the same rules in DuckDB

def _duck_field(i: int) -> str:
    tok = f"tokens[{i + 1}]"
    return (f"nullif(CASE WHEN starts_with({tok}, '\"') THEN replace(substr({tok}, 2, length({tok}) - 2), "
            f"'\"\"', '\"') ELSE {tok} END, '')")


def _duck_ok(raw: str, kind: str) -> str:
    if kind == "bigint":
        return f"(regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS BIGINT) IS NOT NULL)"
    if kind == "timestamp":
        return (f"(regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
                f"(\\.[0-9]{{1,9}})?') AND substr({raw}, 12, 2) < '24' "
                f"AND TRY_CAST(substr({raw}, 1, 26) AS TIMESTAMP) IS NOT NULL)")
    if kind == "boolean":
        return f"(lower({raw}) IN ('true', 'false', 't', 'f', '1', '0'))"
    return "true"


def _duck_value(raw: str, kind: str) -> str:
    if kind == "bigint":
        return f"TRY_CAST({raw} AS BIGINT)"
    if kind == "timestamp":
        return f"TRY_CAST(substr({raw}, 1, 26) AS TIMESTAMP)"
    if kind == "boolean":
        return f"(lower({raw}) IN ('true', 't', '1'))"
    return raw


def parsed_lines_sql(spec: StagingTable) -> str:
    """DuckDB: file, line_no, raw_line, reason and typed columns of ``spec``'s non-blank lines."""
    field = '"(?:[^"]|"")*"|[^,"]*'
    raws = ", ".join(f"{_duck_field(i)} AS raw_{i}" for i in range(len(spec.fields)))
    whens = [f"WHEN NOT well_formed OR n_fields <> {len(spec.fields)} THEN 'field_count'"]
    for i, f in enumerate(spec.fields):
        raw = f"raw_{i}"
        if i == 0:
            whens.append(f"WHEN {raw} IS NULL THEN 'null_key:{f.name}'")
        whens.append(f"WHEN {raw} IS NOT NULL AND NOT {_duck_ok(raw, f.kind)} THEN 'bad_type:{f.name}'")
        if f.max_bytes:
            whens.append(f"WHEN strlen({raw}) > {f.max_bytes} THEN 'too_long:{f.name}'")
    typed = ", ".join(f"CASE WHEN {_duck_ok(f'raw_{i}', f.kind)} THEN {_duck_value(f'raw_{i}', f.kind)} END "
                      f"AS {f.name}" for i, f in enumerate(spec.fields))
    return f"""(SELECT file, line_no, raw_line, CASE {' '.join(whens)} END AS reason, {typed}
FROM (SELECT file, line_no, line AS raw_line, regexp_full_match(line, '(?:{field})(?:,(?:{field}))*') AS well_formed,
             len(tokens) AS n_fields, {raws}
      FROM (SELECT *, regexp_extract_all(',' || line, ',({field})', 1) AS tokens FROM landing_lines
            WHERE regexp_extract(file, '([^/]+)\\.csv$', 1) = '{spec.name}'
              AND NOT regexp_full_match(line, '\\s*')) t) f)"""


def stage_sql(name: str) -> str:
    spec = STAGING[name]
    return f"SELECT {', '.join(spec.columns)} FROM {parsed_lines_sql(spec)} p WHERE reason IS NULL"


STAGE_USERS_SQL = stage_sql("users")
STAGE_GROUPS_SQL = stage_sql("groups")
STAGE_DIALOGS_SQL = stage_sql("dialogs")
STAGE_GROUP_LOG_SQL = stage_sql("group_log")

CAPTURE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT file, line_no, raw_line, reason FROM {parsed_lines_sql(s)} p WHERE reason IS NOT NULL"
    for s in STAGING.values())

REJECT_SUMMARY_SQL = f"""
SELECT regexp_extract(file, '([^/]+)\\.csv$', 1) AS entity, reason, count(*) AS rejected,
       count(DISTINCT file) AS files
FROM ({CAPTURE_REJECTS_SQL}) r GROUP BY 1, 2
"""

LOAD_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS entity, count(*) AS non_blank_lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       (SELECT count(DISTINCT {spec.key}) FROM {parsed_lines_sql(spec)} q
        WHERE reason IS NULL AND {spec.key} NOT IN (SELECT {spec.key} FROM {spec.extract})) AS new_keys,
       (SELECT count(*) FROM (SELECT {spec.key} FROM {parsed_lines_sql(spec)} q2 WHERE reason IS NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
FROM {parsed_lines_sql(spec)} p"""
    for name, spec in STAGING.items())


def file_counts_sql(entities: Sequence[str]) -> str:
    parsed = "\nUNION ALL\n".join(f"SELECT file, reason FROM {parsed_lines_sql(STAGING[e])} p" for e in entities)
    ents = ", ".join(f"'{e}'" for e in entities)
    return f"""
WITH files AS (SELECT DISTINCT file, regexp_extract(file, '([^/]+)\\.csv$', 1) AS target FROM landing_lines
               WHERE regexp_extract(file, '([^/]+)\\.csv$', 1) IN ({ents})),
c AS (SELECT file, count(*) FILTER (WHERE reason IS NULL) AS loaded,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM ({parsed}) x GROUP BY 1)
SELECT file, target, coalesce(loaded, 0) AS loaded, coalesce(rejected, 0) AS rejected
FROM files LEFT JOIN c USING (file)"""


LOAD_SOCIAL_STAGING_SQL = file_counts_sql(("users", "groups", "dialogs"))
LOAD_GROUP_LOG_STAGING_SQL = ("SELECT file, loaded, rejected FROM (" + file_counts_sql(("group_log",)) + ") s")
