"""Storage jobs: write the messages and message links in the layouts queries rely on.

Each job writes under a new location in the shared folder and reports what it reads back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.holding import held
from vaultline.operators import vault
from vaultline.plans.vault_load import LOAD_LINK_GROUPS_DIALOGS_SQL, LOAD_LINK_USER_MESSAGE_SQL
from vaultline.sinks import layout
from vaultline.sinks.warehouse import fresh_location
from vaultline.sources.extracts import read_extract, read_extracts
from vaultline.specs import HUBS, L_GROUPS_DIALOGS, L_USER_MESSAGE, STAGING, LinkSpec

TIER_AS_OF = date(2025, 1, 15)


def write_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stored by calendar date, sorted by message id; rows and id range per date."""
    path = fresh_location(spark, "dialogs_by_date")
    layout.write_date_partitioned(read_extract(spark, data_dir, "dialogs"), "message_ts", "message_id",
                                  path, "message_date")
    stored = spark.read.schema(f"{STAGING['dialogs'].ddl}, message_date DATE").parquet(path)
    return (stored.groupBy("message_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("message_id").alias("min_message_id"),
                 F.max("message_id").alias("max_message_id")))


WRITE_DATE_PARTITIONED_SQL = """
SELECT message_ts::DATE AS message_date, count(*) AS rows, min(message_id) AS min_message_id,
       max(message_id) AS max_message_id
FROM dialogs GROUP BY 1
"""


def write_bucketed_links(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Both message links stored bucketed by message key, joined bucket by bucket: each group
    message with its sender."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging = read_extracts(spark, data_dir)
    hubs = {h.table: vault.hub_rows(staging[h.source], h) for h in HUBS}
    root = fresh_location(spark, "bucketed_links")

    def write(spec: LinkSpec) -> str:
        with held(vault.unknown_ids(staging["dialogs"], hubs, spec)) as unknown:
            return layout.write_bucketed(vault.link_rows(staging["dialogs"], unknown, spec), "hk_message_id", n,
                                         f"{root}/{spec.table}", spec.table)

    senders, groups = write(L_USER_MESSAGE), write(L_GROUPS_DIALOGS)
    joined = layout.co_located_join(spark, senders, groups, "hk_message_id")
    return joined.select("hk_message_id", "hk_user_id", "hk_group_id")


WRITE_BUCKETED_LINKS_SQL = f"""
SELECT um.hk_message_id, um.hk_user_id, gd.hk_group_id
FROM ({LOAD_LINK_USER_MESSAGE_SQL}) um JOIN ({LOAD_LINK_GROUPS_DIALOGS_SQL}) gd USING (hk_message_id)
"""


def compact_calendar_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages rewritten into calendar tiers as of 2025-01-15: rows per tier date."""
    path = fresh_location(spark, "dialogs_tiers")
    layout.compact_calendar_tiers(read_extract(spark, data_dir, "dialogs"), "message_ts", TIER_AS_OF, path)
    stored = spark.read.schema(f"{STAGING['dialogs'].ddl}, tier STRING, tier_date DATE").parquet(path)
    return stored.groupBy("tier_date", "tier").agg(F.count(F.lit(1)).alias("rows"))


COMPACT_CALENDAR_TIERS_SQL = """
WITH d AS (SELECT message_ts::DATE AS d FROM dialogs),
t AS (SELECT CASE WHEN d IS NULL THEN NULL
                  WHEN 2025 - year(d) >= 2 THEN 'year'
                  WHEN (2025 * 12 + 1) - (year(d) * 12 + month(d)) >= 3 THEN 'month'
                  ELSE 'day' END AS tier, d FROM d)
SELECT CASE tier WHEN 'year' THEN date_trunc('year', d)::DATE WHEN 'month' THEN date_trunc('month', d)::DATE
                 ELSE d END AS tier_date, tier, count(*) AS rows
FROM t GROUP BY 1, 2
"""
