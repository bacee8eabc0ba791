"""Reports on who writes in groups, and their statements in DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import participation
from vaultline.plans.activity_reports import MEMBERSHIP_SPELLS_SQL
from vaultline.sources.extracts import read_extract


def messages_by_membership_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, messages and writers by whether the sender was a member at the time."""
    return participation.messages_by_state(read_extract(spark, data_dir, "dialogs"), read_extract(spark, data_dir, "group_log"))


MESSAGES_BY_MEMBERSHIP_STATE_SQL = f"""
WITH spells AS ({MEMBERSHIP_SPELLS_SQL}),
m AS (SELECT d.message_type AS group_id, d.message_id, d.message_from, d.message_ts,
             coalesce(bool_or(s.joined_at <= d.message_ts AND (s.left_at IS NULL OR d.message_ts < s.left_at)), false) AS member,
             coalesce(bool_or(s.joined_at <= d.message_ts), false) AS began, count(s.joined_at) > 0 AS ever
      FROM dialogs d LEFT JOIN spells s ON s.group_id = d.message_type AND s.user_id = d.message_from
      WHERE d.message_type IS NOT NULL AND d.message_from IS NOT NULL AND d.message_ts IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT group_id, CASE WHEN member THEN 'member' WHEN began THEN 'former' WHEN ever THEN 'later' ELSE 'outsider' END AS state,
       count(DISTINCT message_id) AS messages, count(DISTINCT message_from) AS writers
FROM m GROUP BY 1, 2
"""


def writer_retention_by_join_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users added to groups in a month, the share that writes there in each later month."""
    return participation.retention(read_extract(spark, data_dir, "group_log"), read_extract(spark, data_dir, "dialogs"))


WRITER_RETENTION_BY_JOIN_MONTH_SQL = """
WITH j AS (SELECT group_id, user_id, min(datetime) AS first_add FROM group_log
           WHERE event = 'add' AND user_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
a AS (SELECT DISTINCT group_id, user_id, date_trunc('month', first_add)::DATE AS cohort_month,
             datediff('month', first_add, message_ts) AS months_since
      FROM j JOIN dialogs ON message_type = group_id AND message_from = user_id AND message_ts >= first_add),
n AS (SELECT date_trunc('month', first_add)::DATE AS cohort_month, count(*) AS memberships FROM j GROUP BY 1)
SELECT cohort_month, months_since, memberships, count(*) AS active, count(*) / memberships AS retention
FROM a JOIN n USING (cohort_month) GROUP BY cohort_month, months_since, memberships
"""
