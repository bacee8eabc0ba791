"""Membership, messaging and user engagement reports over the staging extracts.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; each ``*_SQL`` constant
states the same result in DuckDB over the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import activity
from vaultline.sources.extracts import read_extract


def _x(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_extract(spark, data_dir, name)


def top_senders_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most active senders of each group, ties included."""
    return activity.top_senders_per_group(_x(spark, data_dir, "dialogs"), 3)


TOP_SENDERS_PER_GROUP_SQL = """
WITH c AS (
  SELECT message_type AS group_id, message_from AS user_id, count(DISTINCT message_id) AS messages
  FROM dialogs WHERE message_type IS NOT NULL AND message_from IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY group_id ORDER BY messages DESC) AS rank FROM c)
SELECT group_id, user_id, messages, rank FROM r WHERE rank <= 3
"""


def admin_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each group's admin writes in the group, against all its messages."""
    return activity.admin_participation(_x(spark, data_dir, "groups"), _x(spark, data_dir, "dialogs"))


ADMIN_PARTICIPATION_SQL = """
WITH a AS (SELECT DISTINCT id AS group_id, admin_id FROM chat_groups WHERE admin_id IS NOT NULL),
t AS (SELECT message_type AS group_id, count(DISTINCT message_id) AS n FROM dialogs
      WHERE message_type IS NOT NULL GROUP BY 1),
s AS (SELECT message_type AS group_id, message_from AS admin_id, count(DISTINCT message_id) AS n
      FROM dialogs WHERE message_type IS NOT NULL AND message_from IS NOT NULL GROUP BY 1, 2)
SELECT a.group_id, a.admin_id, coalesce(t.n, 0) AS group_messages, coalesce(s.n, 0) AS admin_messages,
       CASE WHEN coalesce(t.n, 0) > 0 THEN coalesce(s.n, 0) / t.n END AS admin_share
FROM a LEFT JOIN t ON a.group_id = t.group_id
       LEFT JOIN s ON a.group_id = s.group_id AND a.admin_id = s.admin_id
"""

_EVENTS_SQL = """
ev AS (SELECT group_id, user_id, datetime, event = 'leave' AS is_leave FROM group_log
       WHERE user_id IS NOT NULL AND event IN ('add', 'create', 'leave'))"""


def current_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current member count of every group at the end of the log."""
    return activity.current_members(_x(spark, data_dir, "group_log"))


CURRENT_GROUP_MEMBERS_SQL = f"""
WITH {_EVENTS_SQL},
last AS (SELECT group_id, user_id, arg_max(is_leave, (datetime, is_leave)) AS is_leave
         FROM ev WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT group_id, count(*) AS members FROM last WHERE NOT is_leave GROUP BY 1
"""


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user joined a group and when they left it."""
    return activity.membership_spells(_x(spark, data_dir, "group_log"))


MEMBERSHIP_SPELLS_SQL = f"""
WITH {_EVENTS_SQL},
d AS (SELECT DISTINCT * FROM ev WHERE datetime IS NOT NULL),
m AS (SELECT *,
        lag(is_leave) OVER (PARTITION BY group_id, user_id ORDER BY datetime, is_leave) AS prev_is_leave,
        min(CASE WHEN is_leave THEN datetime END) OVER (PARTITION BY group_id, user_id ORDER BY datetime, is_leave
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_leave
      FROM d)
SELECT group_id, user_id, datetime AS joined_at, next_leave AS left_at FROM m
WHERE NOT is_leave AND (prev_is_leave IS NULL OR prev_is_leave)
"""


def daily_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and day, joins, leaves and net membership change."""
    return activity.daily_membership_changes(_x(spark, data_dir, "group_log"))


DAILY_MEMBERSHIP_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM group_log),
e AS (SELECT group_id, datetime::DATE AS day, event = 'leave' AS is_leave FROM d
      WHERE user_id IS NOT NULL AND event IN ('add', 'create', 'leave'))
SELECT group_id, day, count(*) FILTER (WHERE NOT is_leave) AS joins, count(*) FILTER (WHERE is_leave) AS leaves,
       count(*) FILTER (WHERE NOT is_leave) - count(*) FILTER (WHERE is_leave) AS net
FROM e GROUP BY 1, 2
"""


def early_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, how many added users left within seven days of being added."""
    return activity.early_leavers(_x(spark, data_dir, "group_log"))


EARLY_LEAVERS_SQL = """
WITH a AS (SELECT DISTINCT group_id, user_id, datetime AS added_at FROM group_log
           WHERE event = 'add' AND user_id IS NOT NULL),
l AS (SELECT DISTINCT group_id, user_id, datetime AS left_at FROM group_log
      WHERE event = 'leave' AND user_id IS NOT NULL),
e AS (SELECT DISTINCT a.group_id, a.user_id FROM a JOIN l USING (group_id, user_id)
      WHERE left_at >= added_at AND left_at <= added_at + INTERVAL 7 DAY),
u AS (SELECT DISTINCT group_id, user_id FROM a)
SELECT u.group_id, count(*) AS added_users, count(e.user_id) AS early_leavers,
       count(e.user_id) / count(*) AS early_share
FROM u LEFT JOIN e ON u.group_id = e.group_id AND u.user_id = e.user_id GROUP BY 1
"""


def inviter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inviting user: people added, distinct invitees and groups, and invited pairs that wrote."""
    return activity.inviter_leaderboard(_x(spark, data_dir, "group_log"), _x(spark, data_dir, "dialogs"))


INVITER_LEADERBOARD_SQL = """
WITH i AS (SELECT DISTINCT user_id_from AS inviter_id, group_id, user_id FROM group_log
           WHERE event = 'add' AND user_id IS NOT NULL AND user_id_from IS NOT NULL),
w AS (SELECT DISTINCT message_type AS group_id, message_from AS user_id FROM dialogs
      WHERE message_type IS NOT NULL AND message_from IS NOT NULL)
SELECT inviter_id, count(*) AS invites, count(DISTINCT i.user_id) AS invitees,
       count(DISTINCT i.group_id) AS groups, count(w.user_id) AS invites_written
FROM i LEFT JOIN w ON i.group_id = w.group_id AND i.user_id = w.user_id GROUP BY 1
"""


def direct_message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of users, direct messages exchanged in each direction, and when."""
    return activity.direct_message_pairs(_x(spark, data_dir, "dialogs"))


DIRECT_MESSAGE_PAIRS_SQL = """
WITH dm AS (SELECT least(message_from, message_to) AS user_a, greatest(message_from, message_to) AS user_b,
                   message_id, message_from, message_ts FROM dialogs
            WHERE message_type IS NULL AND message_from IS NOT NULL AND message_to IS NOT NULL
              AND message_from <> message_to)
SELECT user_a, user_b, count(DISTINCT message_id) AS messages,
       count(DISTINCT CASE WHEN message_from = user_a THEN message_id END) AS a_to_b,
       count(DISTINCT CASE WHEN message_from = user_b THEN message_id END) AS b_to_a,
       min(message_ts) AS first_ts, max(message_ts) AS last_ts
FROM dm GROUP BY 1, 2
"""


def group_message_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and day, the number of messages and distinct writers."""
    return activity.group_message_daily_counts(_x(spark, data_dir, "dialogs"))


GROUP_MESSAGE_DAILY_COUNTS_SQL = """
SELECT message_type AS group_id, message_ts::DATE AS day, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_from) AS writers
FROM dialogs WHERE message_type IS NOT NULL AND message_ts IS NOT NULL GROUP BY 1, 2
"""


def dialog_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's messages split into sessions at silences longer than thirty minutes."""
    return activity.dialog_sessions(_x(spark, data_dir, "dialogs"), 30)


DIALOG_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT message_from AS user_id, message_id, message_ts FROM dialogs
           WHERE message_from IS NOT NULL AND message_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(message_ts) OVER w IS NULL
                       OR message_ts - lag(message_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY message_ts, message_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY message_ts, message_id
                               ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(message_ts) AS session_start, max(message_ts) AS session_end, count(*) AS messages
FROM s GROUP BY user_id, session
"""


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages written more than ten minutes before a message that arrived earlier."""
    return activity.late_messages(_x(spark, data_dir, "dialogs"), 10)


LATE_MESSAGE_REPORT_SQL = """
WITH p AS (SELECT DISTINCT message_id, message_ts FROM dialogs WHERE message_ts IS NOT NULL),
m AS (SELECT *, max(message_ts) OVER (ORDER BY message_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior_max_ts FROM p)
SELECT message_id, message_ts, prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us(message_ts)) / 1e6 AS lag_seconds
FROM m WHERE prior_max_ts - message_ts > INTERVAL 10 MINUTE
"""


def age_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band: users, users who wrote any message and users added to any group."""
    return activity.age_band_engagement(_x(spark, data_dir, "users"), _x(spark, data_dir, "dialogs"),
                                        _x(spark, data_dir, "group_log"))


AGE_BAND_ENGAGEMENT_SQL = """
WITH u AS (SELECT id AS user_id, max(age) AS age FROM chat_users GROUP BY 1),
b AS (SELECT user_id, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 13 OR age > 100 THEN 'invalid'
        WHEN age <= 17 THEN '13-17' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
        WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
        ELSE '65-100' END AS age_band FROM u)
SELECT age_band, count(*) AS users,
       count(*) FILTER (WHERE user_id IN (SELECT message_from FROM dialogs WHERE message_from IS NOT NULL)) AS writers,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM group_log WHERE event = 'add' AND user_id IS NOT NULL)) AS joiners
FROM b GROUP BY 1
"""


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: messages sent by kind, groups written in and added to, first and last message."""
    return activity.user_engagement_summary(_x(spark, data_dir, "users"), _x(spark, data_dir, "dialogs"),
                                            _x(spark, data_dir, "group_log"))


USER_ENGAGEMENT_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT id AS user_id FROM chat_users),
m AS (SELECT message_from AS user_id, count(DISTINCT message_id) AS messages_sent,
             count(DISTINCT CASE WHEN message_type IS NOT NULL THEN message_id END) AS group_messages,
             count(DISTINCT CASE WHEN message_type IS NULL THEN message_id END) AS direct_messages,
             count(DISTINCT message_type) AS groups_written,
             min(message_ts) AS first_message_ts, max(message_ts) AS last_message_ts
      FROM dialogs WHERE message_from IS NOT NULL GROUP BY 1),
a AS (SELECT user_id, count(DISTINCT group_id) AS groups_added FROM group_log
      WHERE event = 'add' AND user_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, coalesce(messages_sent, 0) AS messages_sent, coalesce(group_messages, 0) AS group_messages,
       coalesce(direct_messages, 0) AS direct_messages, coalesce(groups_written, 0) AS groups_written,
       coalesce(groups_added, 0) AS groups_added, first_message_ts, last_message_ts
FROM u LEFT JOIN m ON u.user_id = m.user_id LEFT JOIN a ON u.user_id = a.user_id
"""
