"""Integrity audits: declared keys, references and column rules become jobs.

Parquet tables do not enforce PRIMARY KEY, REFERENCES or NOT NULL, so each declared
constraint is checked by a query that returns the offending values with counts. Every
audit is a grouping or an anti join; no audit collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values on two or more rows: (table_name, key_value, rows, distinct_rows)."""
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "rows", "distinct_rows"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            relation: str) -> DataFrame:
    """Non-null child values missing from the parent column: (relation, child_value, rows)."""
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("child_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_column).alias("child_value"))
    return (values.join(parents, "child_value", "left_anti")
            .select(F.lit(relation).alias("relation"), "child_value", "rows"))


def column_rule_violations(df: DataFrame, table_name: str,
                           checks: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (column, rule) with its violation count, zeros included.

    Rules: ``not_null`` counts NULLs; ``max_bytes:N`` counts non-null values longer than N
    UTF-8 bytes. All checks of a table run in one aggregation over one scan.
    """
    aggs = []
    for i, (column, rule) in enumerate(checks):
        if rule == "not_null":
            bad = F.col(column).isNull()
        elif rule.startswith("max_bytes:"):
            bad = F.octet_length(F.col(column)) > int(rule.split(":", 1)[1])
        else:
            raise ValueError(f"unknown rule {rule}")
        aggs.append(F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias(f"c{i}"))
    counts = df.agg(*aggs)
    stacked = counts.unpivot([], [f"c{i}" for i in range(len(checks))], "check", "violations")
    labels = F.create_map(*[x for i, (column, rule) in enumerate(checks)
                            for x in (F.lit(f"c{i}"), F.array(F.lit(column), F.lit(rule)))])
    label = labels[F.col("check")]
    return stacked.select(F.lit(table_name).alias("table_name"), label[0].alias("column_name"),
                          label[1].alias("rule"), F.coalesce("violations", F.lit(0)).alias("violations"))


def delivery_profile(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, distinct whole rows, distinct keys and keys carried by two or more distinct rows."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = (versions.groupBy(key)
               .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(key).alias("distinct_keys"),
        F.count(F.when(F.col("versions") > 1, F.col(key))).alias("conflicting_keys"))


def profile_changes(users: DataFrame) -> DataFrame:
    """Users whose rows disagree on name, country or age, and how many versions each has."""
    versions = (users.where(F.col("id").isNotNull())
                .select("id", "chat_name", "country", "age").distinct())
    return (versions.groupBy(F.col("id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("chat_name").alias("names"),
                 F.count_distinct("country").alias("countries"),
                 F.count_distinct("age").alias("ages"))
            .where(F.col("versions") > 1))
