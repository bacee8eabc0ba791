"""Who writes in a group: members, former members or outsiders, and for how long after joining.

Both explain group conversion, whose writers need not be members. Neither joins each message with
each event: messages are sorted between the spells of their sender, in monthly parts, so a user
with very many spells or messages in one group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.activity import membership_spells
from vaultline.operators.conversion import ADD_EVENT

PAIR = ["group_id", "user_id"]


def messages_in_groups(dialogs: DataFrame) -> DataFrame:
    """(group_id, user_id, at, message_id) of group messages with a sender and a time."""
    return dialogs.select(F.col("message_type").alias("group_id"), F.col("message_from").alias("user_id"),
                          F.col("message_ts").alias("at"), "message_id").dropna(subset=[*PAIR, "at"])


def with_membership_state(messages: DataFrame, group_log: DataFrame) -> DataFrame:
    """``messages`` with the sender's ``state`` in the group at that time.

    member: in a spell; former: a spell has ended; later: every spell begins afterwards; outsider: none ever.
    """
    spells = membership_spells(group_log).select(
        *PAIR, F.col("joined_at").alias("at"), F.struct("joined_at", "left_at").alias("spell"))
    events = (messages.withColumn("spell", F.lit(None).cast("struct<joined_at:timestamp_ntz,left_at:timestamp_ntz>"))
              .unionByName(spells, allowMissingColumns=True).withColumn("month", F.trunc("at", "month")))
    # The latest spell before each month, and whether there is any.
    months = events.groupBy(*PAIR, "month").agg(F.max("spell").alias("last"))
    pair = Window.partitionBy(*PAIR)
    earlier = months.select(
        *PAIR, "month", F.max("last").over(pair.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.max("last").over(pair).isNotNull().alias("ever"))
    # A spell that begins with a message comes before it.
    so_far = (Window.partitionBy(*PAIR, "month").orderBy("at", F.col("spell").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (events.withColumn("own", F.last("spell", ignorenulls=True).over(so_far)).where("spell IS NULL")
              .join(earlier, [*PAIR, "month"]).withColumn("latest", F.coalesce("own", "earlier")))
    left = F.col("latest.left_at")
    state = (F.when(F.col("latest").isNotNull(), F.when(left.isNull() | (F.col("at") < left), "member").otherwise("former"))
             .when(F.col("ever"), "later").otherwise("outsider"))
    return placed.select(*messages.columns, state.alias("state"))


def messages_by_state(dialogs: DataFrame, group_log: DataFrame) -> DataFrame:
    """(group_id, state, messages, writers), each counted once per group and state."""
    placed = with_membership_state(messages_in_groups(dialogs), group_log)
    return placed.groupBy("group_id", "state").agg(F.count_distinct("message_id").alias("messages"),
                                                   F.count_distinct("user_id").alias("writers"))


def retention(group_log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Per month of joining and months since: memberships, and those whose user wrote in that month.

    Messages are reduced to one row per user, group and month before they meet the memberships. The
    last message of a month tells whether any of it followed the first add.
    """
    joined = (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
              .groupBy(*PAIR).agg(F.min("datetime").alias("first_add"))
              .withColumn("cohort_month", F.trunc("first_add", "month")))
    wrote = (messages_in_groups(dialogs).groupBy(*PAIR, F.trunc("at", "month").alias("month")).agg(F.max("at").alias("last")))
    since = F.months_between("month", "cohort_month").cast("bigint")
    active = (joined.join(wrote, PAIR).where(F.col("last") >= F.col("first_add"))
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active")))
    sizes = joined.groupBy("cohort_month").agg(F.count("*").alias("memberships"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "memberships", "active",
                                                     (F.col("active") / F.col("memberships")).alias("retention"))
