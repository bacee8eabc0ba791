"""Audits of the staging extracts: keys, references, column rules and re-deliveries.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; each ``*_SQL`` constant
states the same result in DuckDB over the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import audits
from vaultline.sources.extracts import read_table

EXTRACT_KEYS = (("chat_users", "id"), ("chat_groups", "id"), ("dialogs", "message_id"),
                ("group_log", "group_id"))

# Declared references between the extracts: (child table, column, parent table, column).
REFERENCES = (
    ("chat_groups", "admin_id", "chat_users", "id"),
    ("dialogs", "message_from", "chat_users", "id"),
    ("dialogs", "message_to", "chat_users", "id"),
    ("dialogs", "message_type", "chat_groups", "id"),
    ("group_log", "user_id", "chat_users", "id"),
    ("group_log", "user_id_from", "chat_users", "id"),
    ("group_log", "group_id", "chat_groups", "id"),
)

# Declared NOT NULL and text length rules of the staging tables; the event text must also
# fit the 20 bytes of the membership history satellite.
COLUMN_RULES = {
    "chat_users": (("id", "not_null"), ("chat_name", "max_bytes:200"), ("country", "max_bytes:200")),
    "chat_groups": (("id", "not_null"), ("group_name", "max_bytes:100")),
    "dialogs": (("message_id", "not_null"), ("message", "max_bytes:1000")),
    "group_log": (("group_id", "not_null"), ("user_id", "not_null"), ("event", "max_bytes:100"),
                  ("event", "max_bytes:20")),
}


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key values found on more than one row of an extract."""
    return audits.union_all(audits.repeated_keys(read_table(spark, data_dir, t), k, t)
                            for t, k in EXTRACT_KEYS)


_ALL_COLUMNS = {"chat_users": "id, chat_name, registration_dt, country, age",
                "chat_groups": "id, admin_id, group_name, registration_dt, is_private",
                "dialogs": "message_id, message_ts, message_from, message_to, message, message_type",
                "group_log": "group_id, user_id, user_id_from, event, datetime"}
AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT {_ALL_COLUMNS[t]}, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {_ALL_COLUMNS[t]}) v
GROUP BY {k} HAVING sum(n) > 1""" for t, k in EXTRACT_KEYS)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that refer to a user or group missing from its extract."""
    return audits.union_all(
        audits.orphans(read_table(spark, data_dir, c), cc, read_table(spark, data_dir, p), pc,
                       f"{c}.{cc} -> {p}.{pc}")
        for c, cc, p, pc in REFERENCES)


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc} -> {p}.{pc}' AS relation, {cc} AS child_value, count(*) AS rows FROM {c}
WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY 2"""
    for c, cc, p, pc in REFERENCES)


def audit_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared not-null and text length rules, zero counts included."""
    return audits.union_all(audits.column_rule_violations(read_table(spark, data_dir, t), t, checks)
                            for t, checks in COLUMN_RULES.items())


AUDIT_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, """
    + (f"count(*) FILTER (WHERE {c} IS NULL)" if r == "not_null"
       else f"count(*) FILTER (WHERE octet_length(encode({c})) > {r.split(':')[1]})")
    + f" AS violations FROM {t}"
    for t, checks in COLUMN_RULES.items() for c, r in checks)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct keys and conflicting keys of each extract."""
    return audits.union_all(audits.delivery_profile(read_table(spark, data_dir, t), k, t)
                            for t, k in EXTRACT_KEYS)


DUPLICATE_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows, sum(v)::BIGINT AS distinct_rows,
       count({k}) AS distinct_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT {k}, sum(n) AS n, count(*) AS v
      FROM (SELECT {_ALL_COLUMNS[t]}, count(*) AS n FROM {t} GROUP BY ALL) r GROUP BY {k}) s"""
    for t, k in EXTRACT_KEYS)


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose re-delivered profile rows disagree, with counts of their versions."""
    return audits.profile_changes(read_table(spark, data_dir, "chat_users"))


USER_PROFILE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT id, chat_name, country, age FROM chat_users)
SELECT id AS user_id, count(*) AS versions, count(DISTINCT chat_name) AS names,
       count(DISTINCT country) AS countries, count(DISTINCT age) AS ages
FROM v GROUP BY 1 HAVING count(*) > 1
"""
