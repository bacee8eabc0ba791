"""Membership and messaging transforms over the staging extracts.

Membership events: a join is an exact 'add' or 'create', a leave an exact 'leave'; other
spellings are not events. Messages: a group message has a ``message_type`` (the group id),
a direct message has none.

Skew: a single group or sender may carry a large share of all rows. Counts therefore
run as partial aggregations over deduplicated keys; top-k per group uses a rank filter that
Spark limits per partition before the shuffle; sessionization and arrival-order checks
split every ordered sequence into bounded blocks and stitch the blocks through a small
per-block summary instead of sorting one key's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.timing import micros_between

JOIN_EVENTS = ("add", "create")
LEAVE_EVENT = "leave"
ADD_EVENT = "add"


def _micros_between(start: Column, end: Column) -> Column:
    return micros_between(start, end)


# ---------------------------------------------------------------- membership

def membership_events(group_log: DataFrame) -> DataFrame:
    """(group_id, user_id, datetime, is_leave) for exact join and leave events of known users."""
    event = F.col("event")
    return (group_log.where(F.col("user_id").isNotNull()
                            & (event.isin(*JOIN_EVENTS) | (event == LEAVE_EVENT)))
            .select("group_id", "user_id", "datetime", (event == LEAVE_EVENT).alias("is_leave")))


def member_pairs(group_log: DataFrame) -> DataFrame:
    """(group_id, user_id) pairs whose latest event is a join; at equal times a leave wins.

    Events without a time cannot be placed and are ignored.
    """
    latest = (membership_events(group_log).where(F.col("datetime").isNotNull())
              .groupBy("group_id", "user_id")
              .agg(F.max(F.struct("datetime", "is_leave")).alias("last")))
    return latest.where(~F.col("last.is_leave")).select("group_id", "user_id")


def current_members(group_log: DataFrame) -> DataFrame:
    """Member count per group at the end of the log."""
    return member_pairs(group_log).groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))


def with_neighbours(events: DataFrame) -> DataFrame:
    """Pair events (group_id, user_id, datetime, is_leave) with ``prev_is_leave``, the kind of
    the pair's previous event, and ``next_leave``, the time of its next leave, in the order
    (datetime, joins before leaves).

    Each pair's events are ordered within a day; a per-(pair, day) summary carries the kind
    of the previous day's last event and the first later day with a leave, so no task sorts
    a pair's whole history.
    """
    events = events.withColumn("day", F.to_date("datetime"))
    pair_day = ["group_id", "user_id", "day"]
    in_day = Window.partitionBy(*pair_day).orderBy("datetime", "is_leave")
    local = events.select(
        "*", F.lag("is_leave").over(in_day).alias("prev_in_day"),
        F.first(F.when(F.col("is_leave"), F.col("datetime")), ignorenulls=True)
        .over(in_day.rowsBetween(1, Window.unboundedFollowing)).alias("leave_in_day"))
    days = (events.groupBy(*pair_day)
            .agg(F.max(F.struct("datetime", "is_leave")).getField("is_leave").alias("last_is_leave"),
                 F.min(F.when(F.col("is_leave"), F.col("datetime"))).alias("first_leave")))
    by_day = Window.partitionBy("group_id", "user_id").orderBy("day")
    days = days.select(
        *pair_day, F.lag("last_is_leave").over(by_day).alias("prev_day_last"),
        F.first("first_leave", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
        .alias("leave_later"))
    return (local.join(days, pair_day)
            .select("group_id", "user_id", "datetime", "is_leave",
                    F.coalesce("prev_in_day", "prev_day_last").alias("prev_is_leave"),
                    F.coalesce("leave_in_day", "leave_later").alias("next_leave")))


def membership_spells(group_log: DataFrame) -> DataFrame:
    """(group_id, user_id, joined_at, left_at): a spell opens at a join while not a member and
    closes at the next leave; repeated joins and stray leaves are ignored."""
    events = membership_events(group_log).where(F.col("datetime").isNotNull()).distinct()
    marked = with_neighbours(events)
    starts = marked.where(~F.col("is_leave") & (F.col("prev_is_leave").isNull() | F.col("prev_is_leave")))
    return starts.select("group_id", "user_id", F.col("datetime").alias("joined_at"),
                         F.col("next_leave").alias("left_at"))


def daily_membership_changes(group_log: DataFrame) -> DataFrame:
    """Joins, leaves and net change per group and day; exact repeated rows count once."""
    events = membership_events(group_log.distinct())
    leave = F.col("is_leave").cast("int")
    return (events.groupBy("group_id", F.to_date("datetime").alias("day"))
            .agg(F.sum(1 - leave).alias("joins"), F.sum(leave).alias("leaves"))
            .select("group_id", "day", F.col("joins").cast("bigint").alias("joins"),
                    F.col("leaves").cast("bigint").alias("leaves"),
                    (F.col("joins") - F.col("leaves")).cast("bigint").alias("net")))


def early_leavers(group_log: DataFrame, within_hours: int = 7 * 24) -> DataFrame:
    """Per group: added users, those who left within ``within_hours`` of an add, and the share.

    Each add is matched only with the first leave at or after it (an add and a leave at the
    same time count), never with every leave of the user.
    """
    rows = group_log.where(F.col("user_id").isNotNull())
    adds = rows.where(F.col("event") == ADD_EVENT)
    events = (rows.where(F.col("datetime").isNotNull() & F.col("event").isin(ADD_EVENT, LEAVE_EVENT))
              .select("group_id", "user_id", "datetime", (F.col("event") == LEAVE_EVENT).alias("is_leave"))
              .distinct())
    limit = F.lit(within_hours * 3600 * 1_000_000)
    early = (with_neighbours(events)
             .where(~F.col("is_leave") & (_micros_between(F.col("datetime"), F.col("next_leave")) <= limit))
             .select("group_id", "user_id").distinct().withColumn("early", F.lit(1)))
    per_user = adds.select("group_id", "user_id").distinct().join(early, ["group_id", "user_id"], "left")
    return (per_user.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("added_users"), F.count("early").alias("early_leavers"))
            .select("group_id", "added_users", "early_leavers",
                    (F.col("early_leavers") / F.col("added_users")).alias("early_share")))


def inviter_leaderboard(group_log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Per inviter: pairs invited, distinct invitees and groups, and invited pairs that wrote."""
    invites = (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull()
                               & F.col("user_id_from").isNotNull())
               .select(F.col("user_id_from").alias("inviter_id"), "group_id", "user_id").distinct())
    wrote = (dialogs.where(F.col("message_type").isNotNull() & F.col("message_from").isNotNull())
             .select(F.col("message_type").alias("group_id"), F.col("message_from").alias("user_id"))
             .distinct().withColumn("wrote", F.lit(1)))
    flagged = invites.join(wrote, ["group_id", "user_id"], "left")
    return (flagged.groupBy("inviter_id")
            .agg(F.count(F.lit(1)).alias("invites"), F.count_distinct("user_id").alias("invitees"),
                 F.count_distinct("group_id").alias("groups"), F.count("wrote").alias("invites_written")))


# ---------------------------------------------------------------- messages

def group_messages(dialogs: DataFrame) -> DataFrame:
    return dialogs.where(F.col("message_type").isNotNull()).withColumnRenamed("message_type", "group_id")


def top_senders_per_group(dialogs: DataFrame, k: int = 3) -> DataFrame:
    """Senders of rank k or better per group by distinct messages; ties share a rank."""
    counts = (group_messages(dialogs).where(F.col("message_from").isNotNull())
              .select("group_id", F.col("message_from").alias("user_id"), "message_id").distinct()
              .groupBy("group_id", "user_id").agg(F.count(F.lit(1)).alias("messages")))
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("group_id").orderBy(F.desc("messages"))))
    return ranked.where(F.col("rank") <= k).select("group_id", "user_id", "messages",
                                                    F.col("rank").cast("bigint").alias("rank"))


def admin_participation(groups: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Per (group, admin): group messages, those the admin sent, and the admin's share."""
    admins = (groups.where(F.col("id").isNotNull() & F.col("admin_id").isNotNull())
              .select(F.col("id").alias("group_id"), "admin_id").distinct())
    msgs = group_messages(dialogs)
    totals = (msgs.select("group_id", "message_id").distinct()
              .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_messages")))
    by_sender = (msgs.where(F.col("message_from").isNotNull())
                 .select("group_id", F.col("message_from").alias("admin_id"), "message_id").distinct()
                 .groupBy("group_id", "admin_id").agg(F.count(F.lit(1)).alias("admin_messages")))
    joined = (admins.join(totals, "group_id", "left").join(by_sender, ["group_id", "admin_id"], "left"))
    total = F.coalesce(F.col("group_messages"), F.lit(0)).cast("bigint")
    mine = F.coalesce(F.col("admin_messages"), F.lit(0)).cast("bigint")
    return joined.select("group_id", "admin_id", total.alias("group_messages"), mine.alias("admin_messages"),
                         F.when(total > 0, mine / total).alias("admin_share"))


def direct_messages(dialogs: DataFrame) -> DataFrame:
    return dialogs.where(F.col("message_type").isNull() & F.col("message_from").isNotNull()
                         & F.col("message_to").isNotNull() & (F.col("message_from") != F.col("message_to")))


def direct_message_pairs(dialogs: DataFrame) -> DataFrame:
    """Per unordered user pair: distinct messages, per direction, and first and last times."""
    dm = direct_messages(dialogs).select(
        F.least("message_from", "message_to").alias("user_a"),
        F.greatest("message_from", "message_to").alias("user_b"),
        "message_id", (F.col("message_from") < F.col("message_to")).cast("int").alias("from_a"),
        "message_ts")
    per_message = (dm.groupBy("user_a", "user_b", "message_id")
                   .agg(F.max("from_a").alias("a_sent"), F.max(1 - F.col("from_a")).alias("b_sent"),
                        F.min("message_ts").alias("first_ts"), F.max("message_ts").alias("last_ts")))
    return (per_message.groupBy("user_a", "user_b")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("a_sent").cast("bigint").alias("a_to_b"),
                 F.sum("b_sent").cast("bigint").alias("b_to_a"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def group_message_daily_counts(dialogs: DataFrame) -> DataFrame:
    msgs = group_messages(dialogs).where(F.col("message_ts").isNotNull())
    return (msgs.groupBy("group_id", F.to_date("message_ts").alias("day"))
            .agg(F.count_distinct("message_id").alias("messages"),
                 F.count_distinct("message_from").alias("writers")))


def dialog_sessions(dialogs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each sender: a silence longer than ``gap_minutes`` starts a new one.

    Each sender's timeline is cut into days. Gaps are found inside a day with a window
    over (sender, day); a small per-(sender, day) summary carries the last time of the
    previous active day and the number of session starts before it, so a sender with a
    large share of all messages is spread over as many tasks as it has active days.
    """
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    msgs = (dialogs.where(F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
            .select(F.col("message_from").alias("user_id"), "message_id", "message_ts").distinct()
            .withColumn("day", F.to_date("message_ts")))
    in_day = Window.partitionBy("user_id", "day").orderBy("message_ts", "message_id")
    prev_ts = F.lag("message_ts").over(in_day)
    local = msgs.select("*", prev_ts.alias("prev_ts"))
    local = local.withColumn(
        "local_break", (F.col("prev_ts").isNotNull()
                        & (_micros_between(F.col("prev_ts"), F.col("message_ts")) > gap)).cast("int"))
    local = local.withColumn("local_starts", F.sum("local_break").over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = (local.groupBy("user_id", "day")
            .agg(F.min("message_ts").alias("day_first"), F.max("message_ts").alias("day_last"),
                 F.sum("local_break").alias("day_breaks")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("prev_last", F.lag("day_last").over(by_day))
    days = days.withColumn("opens", (F.col("prev_last").isNull()
                                     | (_micros_between(F.col("prev_last"), F.col("day_first")) > gap))
                           .cast("int"))
    days = days.withColumn("starts_before", F.coalesce(F.sum(F.col("opens") + F.col("day_breaks")).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (local.join(days.select("user_id", "day", "opens", "starts_before"), ["user_id", "day"])
                .withColumn("session", F.col("starts_before") + F.col("opens") + F.col("local_starts")))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("message_ts").alias("session_start"), F.max("message_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("messages"))
            .select("user_id", "session_start", "session_end", "messages"))


def exclusive_prefix_max(df: DataFrame, key: str, value: str, block_bits: int = 20, levels: int = 3) -> DataFrame:
    """``df`` with ``prior``: the largest ``value`` among rows with a smaller ``key``.

    Keys are cut into fixed blocks of 2**block_bits keys; inside a block a window gives the
    running maximum. The maximum of all earlier blocks comes from a summary with one row per
    block, which is treated the same way, ``levels`` times in all. With the defaults no task
    orders more than 2**20 keys, or 2**24 for keys that span all 64 bits.
    """
    if levels == 1:
        before_row = Window.orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn("prior", F.max(value).over(before_row))
    blocked = df.withColumn("_block", F.shiftright(F.col(key), block_bits))
    in_block = Window.partitionBy("_block").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value).over(in_block))
    blocks = blocked.groupBy(F.col("_block").alias("_key")).agg(F.max(value).alias("_value"))
    before = (exclusive_prefix_max(blocks, "_key", "_value", block_bits, levels - 1)
              .select(F.col("_key").alias("_block"), F.col("prior").alias("_before")))
    return (local.join(before, "_block")
            .withColumn("prior", F.greatest("_local", "_before"))
            .drop("_block", "_local", "_before"))


def late_messages(dialogs: DataFrame, tolerance_minutes: int = 10, block_bits: int = 20) -> DataFrame:
    """Messages written more than ``tolerance_minutes`` before a message that arrived earlier.

    Arrival order is message id; the latest earlier time comes from a blocked prefix maximum
    (see :func:`exclusive_prefix_max`), so no task sorts the whole table.
    """
    pairs = (dialogs.where(F.col("message_ts").isNotNull())
             .select("message_id", "message_ts").distinct())
    prior = exclusive_prefix_max(pairs, "message_id", "message_ts", block_bits)
    lag_us = _micros_between(F.col("message_ts"), F.col("prior_max_ts"))
    return (prior.select("message_id", "message_ts", F.col("prior").alias("prior_max_ts"))
            .where(lag_us > F.lit(tolerance_minutes * 60 * 1_000_000))
            .select("message_id", "message_ts", "prior_max_ts", (lag_us / F.lit(1e6)).alias("lag_seconds")))


# ---------------------------------------------------------------- users

AGE_BANDS = ((13, 17, "13-17"), (18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"),
             (45, 54, "45-54"), (55, 64, "55-64"), (65, 100, "65-100"))


def age_band(age: Column) -> Column:
    band = F.when(age.isNull(), F.lit("unknown")).when((age < 13) | (age > 100), F.lit("invalid"))
    for lo, hi, name in AGE_BANDS:
        band = band.when(age.between(lo, hi), F.lit(name))
    return band


def age_band_engagement(users: DataFrame, dialogs: DataFrame, group_log: DataFrame) -> DataFrame:
    people = (users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id"))
              .agg(F.max("age").alias("age")))
    writers = (dialogs.where(F.col("message_from").isNotNull())
               .select(F.col("message_from").alias("user_id")).distinct().withColumn("wrote", F.lit(1)))
    joiners = (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull())
               .select("user_id").distinct().withColumn("joined", F.lit(1)))
    flagged = people.join(writers, "user_id", "left").join(joiners, "user_id", "left")
    return (flagged.groupBy(age_band(F.col("age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("users"), F.count("wrote").alias("writers"),
                 F.count("joined").alias("joiners")))


def user_engagement_summary(users: DataFrame, dialogs: DataFrame, group_log: DataFrame) -> DataFrame:
    people = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    sent = dialogs.where(F.col("message_from").isNotNull()).withColumnRenamed("message_from", "user_id")
    per_message = (sent.groupBy("user_id", "message_id")
                   .agg(F.max(F.col("message_type").isNotNull().cast("int")).alias("is_group"),
                        F.max(F.col("message_type").isNull().cast("int")).alias("is_direct"),
                        F.min("message_ts").alias("first_ts"), F.max("message_ts").alias("last_ts")))
    messages = (per_message.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("messages_sent"), F.sum("is_group").alias("group_messages"),
                     F.sum("is_direct").alias("direct_messages"),
                     F.min("first_ts").alias("first_message_ts"), F.max("last_ts").alias("last_message_ts")))
    written = (sent.where(F.col("message_type").isNotNull()).select("user_id", "message_type").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("groups_written")))
    added = (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull())
             .select("user_id", "group_id").distinct()
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("groups_added")))
    joined = people.join(messages, "user_id", "left").join(written, "user_id", "left").join(added, "user_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select("user_id", zero("messages_sent"), zero("group_messages"), zero("direct_messages"),
                         zero("groups_written"), zero("groups_added"), "first_message_ts", "last_message_ts")
