"""Take users out of a vault: their keys, messages and memberships, and every mention of their id.

A deletion is followed from the user hub to links and satellites, and through the messages that a
user sent to everything that hangs on them. Every step is an anti join by key, so tables keep
their size in memory bounded whatever the number of users to erase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key

# Columns of rows that stay in which an erased user's id becomes null.
MENTIONS = {"s_dialog_info": "message_to", "s_auth_history": "user_id_from"}


def sent_messages(dialog_info: DataFrame, ids: DataFrame) -> DataFrame:
    """The keys (hk_message_id) of all messages sent by users ``ids`` (user_id)."""
    return (dialog_info.join(ids.withColumnRenamed("user_id", "message_from"), "message_from", "left_semi")
            .select("hk_message_id").distinct())


def erase_users(vault: dict[str, DataFrame], ids: DataFrame, sent: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The fourteen tables of ``vault`` without the users ``ids``, and the rows in which an id became null.

    ``ids`` (user_id) has each id once and no null; ``sent`` is what ``sent_messages`` gives for them. Both
    are used many times, so they are best computed before: Spark then knows whether they are few.
    """
    user_keys = ids.select(hash_key("user_id").alias("hk_user_id"))
    gone = {"hk_user_id": user_keys, "hk_message_id": sent}

    def left_of(table: str) -> DataFrame:
        rows = vault[table]
        for key, keys in gone.items():
            if key in rows.columns:
                rows = rows.join(keys, key, "left_anti")
        return rows.select(*vault[table].columns)

    kept = {table: left_of(table) for table in vault}
    for satellite, link in (("s_admins", "l_admins"), ("s_auth_history", "l_user_group_activity")):
        parent, child = vault[link].columns[0], vault[satellite].columns[0]
        dropped = vault[link].join(user_keys, "hk_user_id", "left_semi").select(F.col(parent).alias(child))
        kept[satellite] = vault[satellite].join(dropped, child, "left_anti").select(*vault[satellite].columns)

    blanked = {}
    for table, column in MENTIONS.items():
        named = ids.select(F.col("user_id").alias(column), F.lit(True).alias("erased"))
        marked = kept[table].join(named, column, "left")
        blanked[table] = marked.where("erased")
        kept[table] = marked.withColumn(column, F.when(F.col("erased").isNull(), F.col(column))).select(*vault[table].columns)
    return kept, blanked
