"""Point-in-time user profile: satellite values current at a given load time.

The user satellites keep a snapshot of each user's attributes per load, with its ``load_dt``. This job loads them twice into a new warehouse: from the users extract
(2025-01-02) and again after the landing users batch is appended to staging (2025-01-03).
It then reads, per user key, the versions of the latest load at or before ``as_of``. When
one load brought several versions of a key (conflicting re-deliveries), the greatest is
reported and ``versions_at_load`` says how many there were.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.operators.vault import changed_snapshots
from vaultline.plans import vault_load
from vaultline.plans.ingest import load_landing, staging_view
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_landing_lines
from vaultline.specs import S_USER_CHATINFO, S_USER_SOCDEM, Run

FIRST_LOAD = Run(datetime(2025, 1, 2), "s3")
SECOND_LOAD = Run(datetime(2025, 1, 3), "s3")


def as_of(satellite: DataFrame, key: str, attributes: list[str], at: datetime, prefix: str) -> DataFrame:
    """Per key: the attribute values of the latest load at or before ``at``."""
    cutoff = F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    visible = satellite.where(F.col("load_dt") <= cutoff)
    latest = visible.groupBy(key).agg(F.max("load_dt").alias("load_dt"))
    current = visible.join(latest, [key, "load_dt"])
    return (current.groupBy(key, "load_dt")
            .agg(F.max(F.struct(*attributes)).alias("v"), F.count(F.lit(1)).alias(f"{prefix}_versions_at_load"))
            .select(key, *[F.col(f"v.{a}").alias(a) for a in attributes],
                    F.col("load_dt").alias(f"{prefix}_load_dt"), f"{prefix}_versions_at_load"))


def profile_as_of(wh: Warehouse, at: datetime) -> DataFrame:
    socdem = as_of(wh.vault("s_user_socdem"), "hk_user_id", ["country", "age"], at, "socdem")
    chatinfo = as_of(wh.vault("s_user_chatinfo"), "hk_user_id", ["chat_name"], at, "chatinfo")
    return socdem.join(chatinfo, "hk_user_id", "full")


def point_in_time_user_profile(spark: SparkSession, data_dir: str, at: datetime = SECOND_LOAD.load_dt) -> DataFrame:
    """Each user key's country, age and display name as the vault knew them at ``at``."""
    wh = Warehouse(spark, fresh_location(spark, "profile_history"))
    for table in ("s_user_socdem", "s_user_chatinfo"):
        vault_load.load_step(staging_view(spark, data_dir, wh), wh, table, FIRST_LOAD)
    load_landing(read_landing_lines(spark, data_dir), wh, ("users",), SECOND_LOAD.tag)
    staging = staging_view(spark, data_dir, wh)
    for spec in (S_USER_SOCDEM, S_USER_CHATINFO):
        vault_load.load_satellite(staging, wh, spec, SECOND_LOAD)
    return profile_as_of(wh, at)


def effective_versions(satellite: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Each stored version with the load it appeared in (valid_from) and the next load that
    brought a version of the same key (valid_to; NULL while current).

    The window runs over one key's distinct load times only, a handful of rows per key.
    """
    loads = satellite.select(key, "load_dt").distinct()
    nxt = loads.withColumn("valid_to", F.lead("load_dt").over(Window.partitionBy(key).orderBy("load_dt")))
    return (satellite.select(key, *attributes, "load_dt").join(nxt, [key, "load_dt"])
            .select(key, *attributes, F.col("load_dt").alias("valid_from"), "valid_to"))


def user_profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and age versions of every user key with their validity, over two loads."""
    wh = Warehouse(spark, fresh_location(spark, "profile_versions"))
    vault_load.load_step(staging_view(spark, data_dir, wh), wh, "s_user_socdem", FIRST_LOAD)
    load_landing(read_landing_lines(spark, data_dir), wh, ("users",), SECOND_LOAD.tag)
    vault_load.load_satellite(staging_view(spark, data_dir, wh), wh, S_USER_SOCDEM, SECOND_LOAD)
    return effective_versions(changed_snapshots(wh.vault("s_user_socdem")), "hk_user_id", ["country", "age"])
