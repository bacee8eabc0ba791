"""The business reports on a warehouse that an earlier refresh stored; nothing is loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.conversion import ADD_EVENT
from vaultline.plans.refresh import refresh_warehouse_at
from vaultline.sinks.warehouse import Warehouse, fresh_location


def stored_counts(wh: Warehouse) -> DataFrame:
    """Per group of the stored hub: registration_dt, writers and added users (0 if none)."""
    groups = wh.vault("h_groups").groupBy("hk_group_id").agg(F.min("registration_dt").alias("registration_dt"))
    senders = wh.vault("l_user_message").select("hk_message_id", "hk_user_id")
    wrote = wh.vault("l_groups_dialogs").select("hk_message_id", "hk_group_id").join(senders, "hk_message_id")
    adds = wh.vault("s_auth_history").where(F.col("event") == ADD_EVENT).select("hk_l_user_group_activity")
    added = wh.vault("l_user_group_activity").join(adds, "hk_l_user_group_activity", "left_semi")

    def users(pairs: DataFrame, name: str) -> DataFrame:
        return (pairs.select("hk_group_id", "hk_user_id").distinct()
                .groupBy("hk_group_id").agg(F.count(F.lit(1)).alias(name)))

    return (groups.join(users(wrote, "writers"), "hk_group_id", "left").join(users(added, "added"), "hk_group_id", "left")
            .fillna(0, ["writers", "added"]))


def business_reports(wh: Warehouse) -> DataFrame:
    """The ten groups with most writers, the ten oldest with added users, and every group's conversion."""
    counts = stored_counts(wh)
    none = F.lit(None)

    def report(name: str, rows: DataFrame, writers, added, conversion) -> DataFrame:
        return rows.select(F.lit(name).alias("report"), "hk_group_id", writers.cast("bigint").alias("writers"),
                           added.cast("bigint").alias("added"), conversion.cast("double").alias("conversion"))

    writers, added = F.col("writers"), F.col("added")
    most = counts.where(writers > 0).orderBy(F.desc("writers"), "hk_group_id").limit(10)
    oldest = counts.where(added > 0).orderBy(F.asc_nulls_last("registration_dt"), "hk_group_id").limit(10)
    return (report("group_active_writers", most, writers, none, none)
            .unionByName(report("group_added_users", oldest, none, added, none))
            .unionByName(report("group_conversion", counts.where((writers > 0) & (added > 0)), writers, added,
                                writers / added)))


def report_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a refreshed warehouse, then open it anew and run the business reports on it."""
    root = fresh_location(spark, "stored_reports")
    refresh_warehouse_at(spark, data_dir, root)
    return business_reports(Warehouse(spark, root))
