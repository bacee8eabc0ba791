"""Staging extracts: the four typed tables a warehouse load receives.

An extract folder holds ``chat_users``, ``chat_groups``, ``dialogs`` and ``group_log`` as
Parquet. Each is returned under its staging name (users, groups, dialogs, group_log)
with the declared column order. Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.specs import STAGING


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str, staging_name: str) -> DataFrame:
    spec = STAGING[staging_name]
    return read_table(spark, data_dir, spec.extract).select(*spec.columns)


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four extracts keyed by staging name."""
    return {name: read_extract(spark, data_dir, name) for name in STAGING}


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines already scanned to (file, line_no, line)."""
    return read_table(spark, data_dir, "landing_lines").select("file", "line_no", "line")
