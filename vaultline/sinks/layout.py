"""Table layouts: date partitions, co-located buckets and calendar tiers.

* Date partitions: rows go to the partition of their calendar date, each file sorted by a
  key. Rows are range-partitioned on (date, key) first, so a date with many rows is
  written by several tasks (several sorted files) instead of one.
* Buckets: two tables bucketed and sorted by the same key into the same number of
  buckets join bucket by bucket, with no shuffle of either side.
* Calendar tiers: recent dates stay daily, older ones roll up to months and the oldest to
  years, keeping the number of partitions small over long histories.

Each writer expects a new location and refuses to write over an existing one.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.calendar import calendar_tier, calendar_tier_date


def write_date_partitioned(df: DataFrame, ts_col: str, sort_col: str, path: str,
                           date_col: str = "date") -> None:
    """Write ``df`` partitioned by the calendar date of ``ts_col``, sorted by ``sort_col`` in each file."""
    dated = df.withColumn(date_col, F.to_date(ts_col))
    (dated.repartitionByRange(date_col, sort_col)
     .sortWithinPartitions(date_col, sort_col)
     .write.mode("errorifexists").partitionBy(date_col).parquet(path))


def write_bucketed(df: DataFrame, key: str, buckets: int, path: str, name_prefix: str) -> str:
    """Save ``df`` as a catalog table at ``path``, bucketed and sorted by ``key``; returns its name.

    Rows are dealt by bucket first, so each bucket is one file, not one for every task.
    """
    name = f"{name_prefix}_{uuid.uuid4().hex[:10]}"
    (df.repartition(buckets, key).write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(name))
    return name


def co_located_join(spark: SparkSession, left: str, right: str, key: str) -> DataFrame:
    """Inner join of two tables bucketed alike on ``key``: a sort-merge join with no exchange."""
    return spark.table(left).join(spark.table(right).hint("merge"), key)


def compact_calendar_tiers(df: DataFrame, ts_col: str, as_of: date, path: str,
                           months: int = 3, years: int = 2) -> None:
    """Rewrite rows to ``path`` partitioned by their calendar tier date."""
    d = F.to_date(ts_col)
    tiered = df.withColumn("tier", calendar_tier(d, as_of, months, years)) \
               .withColumn("tier_date", calendar_tier_date(d, as_of, months, years))
    # Range-partitioning on (tier_date, time) keeps a year tier from landing in one task.
    (tiered.repartitionByRange("tier_date", ts_col).sortWithinPartitions("tier_date", ts_col)
     .write.mode("errorifexists").partitionBy("tier_date").parquet(path))
