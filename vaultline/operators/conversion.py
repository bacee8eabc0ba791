"""Group conversion: how many users write in a group relative to how many were added.

Two equivalent routes:

* over the vault (``*_from_vault``): group hub, group-message link and sender link give the
  writers; activity link and history satellite give the added users. This is the business
  report as the warehouse serves it.
* by natural key (``known_*_pairs``): straight from the staging extracts, used as a
  cross-check and by the other engagement reports.

Both reduce rows to distinct (group, user) pairs before counting. Counting distinct users
per group then runs as partial and final aggregation over pairs, so a group holding a large
share of all messages is spread over many tasks rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADD_EVENT = "add"


# ---------------------------------------------------------------- over the vault

def writers_from_vault(h_groups: DataFrame, l_groups_dialogs: DataFrame,
                       l_user_message: DataFrame) -> DataFrame:
    """(hk_group_id, cnt_users_in_group_with_messages) for groups with at least one known writer."""
    group_messages = (l_groups_dialogs.select("hk_message_id", "hk_group_id")
                      .join(h_groups.select("hk_group_id"), "hk_group_id", "left_semi"))
    pairs = (group_messages.join(l_user_message.select("hk_message_id", "hk_user_id"), "hk_message_id")
             .select("hk_group_id", "hk_user_id").distinct())
    return (pairs.groupBy("hk_group_id")
            .agg(F.count(F.lit(1)).alias("cnt_users_in_group_with_messages")))


def added_from_vault(h_groups: DataFrame, l_user_group_activity: DataFrame,
                     s_auth_history: DataFrame) -> DataFrame:
    """(hk_group_id, registration_dt, cnt_added_users) for groups with at least one 'add' event."""
    added_links = (s_auth_history.where(F.col("event") == ADD_EVENT)
                   .select("hk_l_user_group_activity").distinct())
    pairs = (l_user_group_activity.select("hk_l_user_group_activity", "hk_group_id", "hk_user_id")
             .join(added_links, "hk_l_user_group_activity", "left_semi")
             .select("hk_group_id", "hk_user_id").distinct())
    counts = pairs.groupBy("hk_group_id").agg(F.count(F.lit(1)).alias("cnt_added_users"))
    return counts.join(h_groups.select("hk_group_id", "registration_dt"), "hk_group_id")


def group_conversion(writers: DataFrame, added: DataFrame) -> DataFrame:
    """Writers over added users per group; groups lacking either side are absent."""
    return (writers.join(added.select("hk_group_id", "cnt_added_users"), "hk_group_id")
            .select("hk_group_id",
                    F.col("cnt_users_in_group_with_messages").cast("bigint").alias("cnt_users_in_group_with_messages"),
                    F.col("cnt_added_users").cast("bigint").alias("cnt_added_users"),
                    (F.col("cnt_users_in_group_with_messages") / F.col("cnt_added_users"))
                    .alias("group_conversion"))
            .orderBy(F.desc("group_conversion"), F.asc("hk_group_id")))


def top_groups_by_writers(writers: DataFrame, k: int = 10) -> DataFrame:
    """The k groups with the most writers; ties go to the smaller group key."""
    return (writers.select("hk_group_id",
                           F.col("cnt_users_in_group_with_messages").cast("bigint")
                           .alias("cnt_users_in_group_with_messages"))
            .orderBy(F.desc("cnt_users_in_group_with_messages"), F.asc("hk_group_id"))
            .limit(k))


def oldest_groups_by_added(added: DataFrame, k: int = 10) -> DataFrame:
    """Added-user counts of the k earliest registered groups, listed from fewest to most."""
    oldest = (added.orderBy(F.asc_nulls_last("registration_dt"), F.asc("hk_group_id")).limit(k))
    return (oldest.select("hk_group_id", F.col("cnt_added_users").cast("bigint").alias("cnt_added_users"))
            .orderBy(F.asc("cnt_added_users"), F.asc("hk_group_id")))


# ---------------------------------------------------------------- by natural key

def known_ids(staging: DataFrame, column: str = "id") -> DataFrame:
    """Distinct non-null ids of an extract, named ``id``."""
    return staging.where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()


def id_keys(staging: DataFrame, column: str = "id") -> DataFrame:
    """Non-null ids of an extract, named ``id``, repeats kept: the build side of an existence
    check (a semi join), which ignores repeats, so no shuffle is spent removing them."""
    return staging.where(F.col(column).isNotNull()).select(F.col(column).alias("id"))


def known_writer_pairs(dialogs: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (group_id, user_id): a known user sent a message in a known group."""
    pairs = (dialogs.where(F.col("message_type").isNotNull() & F.col("message_from").isNotNull())
             .select(F.col("message_type").alias("group_id"), F.col("message_from").alias("user_id"))
             .distinct())
    return (pairs.join(id_keys(users).withColumnRenamed("id", "user_id"), "user_id", "left_semi")
            .join(id_keys(groups).withColumnRenamed("id", "group_id"), "group_id", "left_semi"))


def known_added_pairs(group_log: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (group_id, user_id): a known user has an exact 'add' event in a known group."""
    pairs = (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull())
             .select("group_id", "user_id").distinct())
    return (pairs.join(id_keys(users).withColumnRenamed("id", "user_id"), "user_id", "left_semi")
            .join(id_keys(groups).withColumnRenamed("id", "group_id"), "group_id", "left_semi"))


def count_per_group(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias(name))


def conversion_by_group(writer_pairs: DataFrame, added_pairs: DataFrame) -> DataFrame:
    """(group_id, writers, added, conversion) for groups with writers and added users."""
    return (count_per_group(writer_pairs, "writers")
            .join(count_per_group(added_pairs, "added"), "group_id")
            .select("group_id", F.col("writers").cast("bigint").alias("writers"),
                    F.col("added").cast("bigint").alias("added"),
                    (F.col("writers") / F.col("added")).alias("conversion")))
