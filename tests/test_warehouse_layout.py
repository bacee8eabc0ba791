"""Bucket counts are stored with a warehouse; bucketed tables have one file per bucket."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vaultline.plans import stored_reports
from vaultline.plans.refresh import refresh_warehouse_at
from vaultline.plans.vault_load import conversion_over_vault
from vaultline.sinks.layout import write_bucketed
from vaultline.sinks.warehouse import Warehouse, fresh_location


def test_a_warehouse_keeps_its_bucket_count(spark):
    root = fresh_location(spark, "buckets")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert Warehouse(spark, root).buckets == 13
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert Warehouse(spark, root).buckets == 13
    assert Warehouse(spark, root, buckets=5).buckets == 13


def test_one_file_per_bucket(spark):
    path = fresh_location(spark, "one_file")
    rows = spark.range(0, 5000, 1, 7).select(F.col("id").alias("k"))
    write_bucketed(rows, "k", 6, path, "one_file")
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 6


def test_a_load_writes_one_file_per_bucket(spark):
    wh = Warehouse(spark, fresh_location(spark, "vault_files"), buckets=6)
    rows = spark.range(0, 5000, 1, 7).select(F.col("id").alias("hk_user_id"), F.lit("x").alias("chat_name"),
                                             F.lit("2025-01-02").cast("timestamp_ntz").alias("load_dt"), F.lit("s3").alias("load_src"))
    wh.append_vault("s_user_chatinfo", rows)
    assert len(wh.vault("s_user_chatinfo").inputFiles()) == 6
    assert wh.vault("s_user_chatinfo").count() == 5000


def test_reports_on_a_stored_warehouse(spark, sf0001):
    root = fresh_location(spark, "stored")
    refresh_warehouse_at(spark, sf0001, root)
    rows = stored_reports.business_reports(Warehouse(spark, root)).collect()
    conversion = {r.hk_group_id: (r.writers, r.added) for r in rows if r.report == "group_conversion"}
    assert conversion == {r[0]: (r[1], r[2]) for r in conversion_over_vault(Warehouse(spark, root)).collect()}
    most = [r.writers for r in rows if r.report == "group_active_writers"]
    assert most and len(most) <= 10 and min(most) >= max([0, *(w for w, _ in conversion.values() if w not in most)])
    assert all(r.added > 0 and r.writers is None for r in rows if r.report == "group_added_users")


def test_batches_are_stored_compressed_with_zstd(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write_batch("users", spark.range(10), "first")
    files = list((tmp_path / "wh" / "users" / "batch=first").glob("*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD"
                         for f in files if pq.ParquetFile(f).metadata.num_rows)
