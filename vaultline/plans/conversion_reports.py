"""Conversion reports: the business question of the warehouse and its variants.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the staging extracts as
Parquet, and returns a lazy DataFrame. All count per staging row by natural key; the
reports keyed by group hash key map the group id through the hub key. (A traversal of a
stored vault, ``operators.conversion.writers_from_vault``, agrees with them as long as no
re-delivered message changes its group or sender.) Each ``*_SQL`` constant states the
same result in DuckDB over the extracts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import conversion as conv
from vaultline.plans.sql import hk
from vaultline.functions.keys import hash_key
from vaultline.functions.timing import micros_between
from vaultline.sources.extracts import read_extracts
from vaultline.specs import Run

REPORT_RUN = Run(datetime(2025, 1, 2), "s3")

# Known writers and known added users per group, by natural key, in DuckDB.
_KNOWN_PAIRS_SQL = """
writer_pairs AS (
  SELECT DISTINCT message_type AS group_id, message_from AS user_id FROM dialogs
  WHERE message_type IN (SELECT id FROM chat_groups) AND message_from IN (SELECT id FROM chat_users)),
added_pairs AS (
  SELECT DISTINCT group_id, user_id FROM group_log
  WHERE event = 'add' AND group_id IN (SELECT id FROM chat_groups) AND user_id IN (SELECT id FROM chat_users)),
w AS (SELECT group_id, count(*) AS writers FROM writer_pairs GROUP BY 1),
a AS (SELECT group_id, count(*) AS added FROM added_pairs GROUP BY 1)"""


def _writers_and_added(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per group key: distinct known writers, and distinct known added users with the group's
    registration time. Counted per staging row, so a re-delivered message that changes its
    group or sender is never paired across rows. Group keys are hashed from the few result
    rows, not from the extract."""
    s = read_extracts(spark, data_dir)
    writers = (conv.count_per_group(conv.known_writer_pairs(s["dialogs"], s["users"], s["groups"]),
                                    "cnt_users_in_group_with_messages")
               .select(hash_key("group_id").alias("hk_group_id"), "cnt_users_in_group_with_messages"))
    registered = (s["groups"].where(F.col("id").isNotNull()).groupBy(F.col("id").alias("group_id"))
                  .agg(F.min("registration_dt").alias("registration_dt")))
    added = (conv.count_per_group(conv.known_added_pairs(s["group_log"], s["users"], s["groups"]),
                                  "cnt_added_users")
             .join(registered, "group_id")
             .select(hash_key("group_id").alias("hk_group_id"), "registration_dt", "cnt_added_users"))
    return writers, added


def group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: distinct writers, distinct added users and their ratio, best converting first."""
    writers, added = _writers_and_added(spark, data_dir)
    return conv.group_conversion(writers, added)


GROUP_CONVERSION_SQL = f"""
WITH {_KNOWN_PAIRS_SQL}
SELECT {hk('group_id')} AS hk_group_id, writers AS cnt_users_in_group_with_messages,
       added AS cnt_added_users, writers / added AS group_conversion
FROM w JOIN a USING (group_id)
ORDER BY group_conversion DESC
"""


def group_active_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten groups with the most distinct writers."""
    writers, _ = _writers_and_added(spark, data_dir)
    return conv.top_groups_by_writers(writers, 10)


GROUP_ACTIVE_WRITERS_SQL = f"""
WITH {_KNOWN_PAIRS_SQL}
SELECT {hk('group_id')} AS hk_group_id, writers AS cnt_users_in_group_with_messages
FROM w ORDER BY 2 DESC, 1 ASC LIMIT 10
"""


def group_added_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added-user counts of the ten oldest groups having an add event, fewest first."""
    _, added = _writers_and_added(spark, data_dir)
    return conv.oldest_groups_by_added(added, 10)


GROUP_ADDED_USERS_SQL = f"""
WITH {_KNOWN_PAIRS_SQL},
reg AS (SELECT id AS group_id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY 1),
oldest AS (
  SELECT {hk('group_id')} AS hk_group_id, added AS cnt_added_users
  FROM a JOIN reg USING (group_id)
  ORDER BY registration_dt ASC NULLS LAST, hk_group_id ASC LIMIT 10)
SELECT * FROM oldest ORDER BY cnt_added_users
"""


def conversion_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conversion by natural key, straight from the extracts: a cross-check of the vault."""
    s = read_extracts(spark, data_dir)
    writers = conv.known_writer_pairs(s["dialogs"], s["users"], s["groups"])
    added = conv.known_added_pairs(s["group_log"], s["users"], s["groups"])
    return conv.conversion_by_group(writers, added)


CONVERSION_FROM_STAGING_SQL = f"""
WITH {_KNOWN_PAIRS_SQL}
SELECT group_id, writers, added, writers / added AS conversion FROM w JOIN a USING (group_id)
"""


def _group_attributes(groups: DataFrame) -> DataFrame:
    """One row per group id: a name, privacy flag, admin and earliest registration time.

    When re-delivered rows disagree, the greatest non-null value is reported.
    """
    return (groups.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("group_id"))
            .agg(F.max("group_name").alias("group_name"),
                 F.max("is_private").alias("is_private"),
                 F.max("admin_id").alias("admin_id"),
                 F.min("registration_dt").alias("registration_dt")))


def group_conversion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion with each group's name, privacy flag and admin, for business readers."""
    s = read_extracts(spark, data_dir)
    rates = conversion_from_staging(spark, data_dir)
    return (rates.join(_group_attributes(s["groups"]), "group_id")
            .select("group_id", "group_name", "is_private", "admin_id", "writers", "added", "conversion"))


GROUP_CONVERSION_PROFILE_SQL = f"""
WITH {_KNOWN_PAIRS_SQL},
g AS (SELECT id AS group_id, max(group_name) AS group_name, max(is_private) AS is_private,
             max(admin_id) AS admin_id FROM chat_groups GROUP BY 1)
SELECT group_id, group_name, is_private, admin_id, writers, added, writers / added AS conversion
FROM w JOIN a USING (group_id) JOIN g USING (group_id)
"""


def conversion_by_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed conversion of private, public and undecided groups."""
    s = read_extracts(spark, data_dir)
    flag = F.col("is_private").cast("int")
    privacy = (s["groups"].where(F.col("id").isNotNull()).groupBy(F.col("id").alias("group_id"))
               .agg(F.min(flag).alias("lo"), F.max(flag).alias("hi"))
               .select("group_id",
                       F.when(F.col("lo") == 1, F.lit(True))
                       .when(F.col("hi") == 0, F.lit(False)).alias("is_private")))
    rates = conversion_from_staging(spark, data_dir).join(privacy, "group_id")
    return (rates.groupBy("is_private")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("writers").alias("writers"),
                 F.sum("added").alias("added"))
            .select("is_private", "groups", "writers", "added",
                    (F.col("writers") / F.col("added")).alias("conversion")))


CONVERSION_BY_PRIVACY_SQL = f"""
WITH {_KNOWN_PAIRS_SQL},
p AS (SELECT id AS group_id,
             CASE WHEN bool_and(is_private) THEN true WHEN NOT bool_or(is_private) THEN false END AS is_private
      FROM chat_groups GROUP BY 1)
SELECT is_private, count(*) AS groups, sum(writers) AS writers, sum(added) AS added,
       sum(writers) / sum(added) AS conversion
FROM w JOIN a USING (group_id) JOIN p USING (group_id) GROUP BY 1
"""


def monthly_group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and calendar month: distinct writers and added users that month, and their ratio.

    A month with any add has a row; only known users count as added.
    """
    s = read_extracts(spark, data_dir)
    users = conv.id_keys(s["users"]).withColumnRenamed("id", "user_id")
    groups = conv.id_keys(s["groups"]).withColumnRenamed("id", "group_id")
    msgs = (s["dialogs"].where(F.col("message_type").isNotNull() & F.col("message_from").isNotNull())
            .select(F.col("message_type").alias("group_id"), F.col("message_from").alias("user_id"),
                    F.trunc("message_ts", "month").alias("month")).distinct()
            .join(users, "user_id", "left_semi").join(groups, "group_id", "left_semi")
            .groupBy("group_id", "month").agg(F.count(F.lit(1)).alias("writers")))
    adds = (s["group_log"].where(F.col("event") == conv.ADD_EVENT)
            .select("group_id", "user_id", F.trunc("datetime", "month").alias("month")).distinct()
            .join(users.distinct().withColumn("known", F.lit(1)), "user_id", "left").join(groups, "group_id", "left_semi")
            .groupBy("group_id", "month").agg(F.count("known").alias("added")))
    joined = msgs.alias("m").join(
        adds.alias("a"),
        (F.col("m.group_id") == F.col("a.group_id")) & F.col("m.month").eqNullSafe(F.col("a.month")),
        "full")
    writers = F.coalesce(F.col("m.writers"), F.lit(0)).cast("bigint")
    added = F.coalesce(F.col("a.added"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("m.group_id"), F.col("a.group_id")).alias("group_id"),
        F.when(F.col("m.group_id").isNotNull(), F.col("m.month")).otherwise(F.col("a.month")).alias("month"),
        writers.alias("writers"), added.alias("added"),
        F.when(added > 0, writers / added).alias("conversion"))


MONTHLY_GROUP_CONVERSION_SQL = """
WITH m AS (
  SELECT message_type AS group_id, date_trunc('month', message_ts)::DATE AS month,
         count(DISTINCT message_from) AS writers
  FROM dialogs
  WHERE message_type IN (SELECT id FROM chat_groups) AND message_from IN (SELECT id FROM chat_users)
  GROUP BY 1, 2),
a AS (
  SELECT group_id, date_trunc('month', datetime)::DATE AS month,
         count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT id FROM chat_users)) AS added
  FROM group_log
  WHERE event = 'add' AND group_id IN (SELECT id FROM chat_groups)
  GROUP BY 1, 2)
SELECT coalesce(m.group_id, a.group_id) AS group_id,
       CASE WHEN m.group_id IS NOT NULL THEN m.month ELSE a.month END AS month,
       coalesce(writers, 0) AS writers, coalesce(added, 0) AS added,
       CASE WHEN coalesce(added, 0) > 0 THEN coalesce(writers, 0) / added END AS conversion
FROM m FULL JOIN a ON m.group_id = a.group_id AND m.month IS NOT DISTINCT FROM a.month
"""


def cohort_conversion_by_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of groups by the month they were registered."""
    s = read_extracts(spark, data_dir)
    cohorts = _group_attributes(s["groups"]).select(
        "group_id", F.trunc("registration_dt", "month").alias("cohort_month"))
    rates = conversion_from_staging(spark, data_dir).join(cohorts, "group_id")
    return (rates.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("writers").alias("writers"),
                 F.sum("added").alias("added"), F.avg("conversion").alias("mean_group_conversion"))
            .select("cohort_month", "groups", "writers", "added",
                    (F.col("writers") / F.col("added")).alias("conversion"), "mean_group_conversion"))


COHORT_CONVERSION_BY_REGISTRATION_MONTH_SQL = f"""
WITH {_KNOWN_PAIRS_SQL},
c AS (SELECT id AS group_id, date_trunc('month', min(registration_dt))::DATE AS cohort_month
      FROM chat_groups GROUP BY 1)
SELECT cohort_month, count(*) AS groups, sum(writers) AS writers, sum(added) AS added,
       sum(writers) / sum(added) AS conversion, avg(writers / added) AS mean_group_conversion
FROM w JOIN a USING (group_id) JOIN c USING (group_id) GROUP BY 1
"""


def added_user_write_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the share of added users who wrote there at least once."""
    s = read_extracts(spark, data_dir)
    writers = conv.known_writer_pairs(s["dialogs"], s["users"], s["groups"]).withColumn("wrote", F.lit(1))
    added = conv.known_added_pairs(s["group_log"], s["users"], s["groups"])
    both = added.join(writers, ["group_id", "user_id"], "left")
    return (both.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("added"), F.count("wrote").alias("added_writers"))
            .select("group_id", "added", "added_writers",
                    (F.col("added_writers") / F.col("added")).alias("write_rate")))


ADDED_USER_WRITE_RATE_SQL = f"""
WITH {_KNOWN_PAIRS_SQL}
SELECT ap.group_id, count(*) AS added, count(wp.user_id) AS added_writers,
       count(wp.user_id) / count(*) AS write_rate
FROM added_pairs ap LEFT JOIN writer_pairs wp ON ap.group_id = wp.group_id AND ap.user_id = wp.user_id
GROUP BY 1
"""


def time_to_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: added users, how many wrote after their first add, and the mean delay in hours."""
    s = read_extracts(spark, data_dir)
    users = conv.id_keys(s["users"]).withColumnRenamed("id", "user_id")
    groups = conv.id_keys(s["groups"]).withColumnRenamed("id", "group_id")
    first_add = (s["group_log"].where((F.col("event") == conv.ADD_EVENT) & F.col("user_id").isNotNull())
                 .join(users, "user_id", "left_semi").join(groups, "group_id", "left_semi")
                 .groupBy("group_id", "user_id").agg(F.min("datetime").alias("first_add")))
    messages = (s["dialogs"].where(F.col("message_type").isNotNull() & F.col("message_from").isNotNull()
                                   & F.col("message_ts").isNotNull())
                .select(F.col("message_type").alias("group_id"), F.col("message_from").alias("user_id"),
                        "message_ts").distinct())
    firsts = (first_add.join(messages, ["group_id", "user_id"])
              .where(F.col("message_ts") >= F.col("first_add"))
              .groupBy("group_id", "user_id", "first_add")
              .agg(F.min("message_ts").alias("first_message")))
    hours = micros_between("first_add", "first_message") / F.lit(3.6e9)
    delays = firsts.select("group_id", "user_id", hours.alias("hours"))
    return (first_add.join(delays, ["group_id", "user_id"], "left")
            .groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("added"), F.count("hours").alias("converted"),
                 F.avg("hours").alias("mean_hours")))


TIME_TO_FIRST_MESSAGE_SQL = """
WITH fa AS (
  SELECT group_id, user_id, min(datetime) AS first_add FROM group_log
  WHERE event = 'add' AND group_id IN (SELECT id FROM chat_groups) AND user_id IN (SELECT id FROM chat_users)
  GROUP BY 1, 2),
fm AS (
  SELECT fa.group_id, fa.user_id, min(d.message_ts) AS first_message
  FROM fa JOIN dialogs d ON d.message_type = fa.group_id AND d.message_from = fa.user_id
  WHERE d.message_ts >= fa.first_add GROUP BY 1, 2)
SELECT group_id, count(*) AS added, count(first_message) AS converted,
       avg(epoch_us(first_message) - epoch_us(first_add)) / 3.6e9 AS mean_hours
FROM fa LEFT JOIN fm USING (group_id, user_id) GROUP BY 1
"""


def normalized_country(col: str = "country") -> F.Column:
    """Country trimmed of surrounding white space and lower-cased; blank becomes NULL."""
    trimmed = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def writers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and normalized country, the number of distinct writers."""
    s = read_extracts(spark, data_dir)
    writers = conv.known_writer_pairs(s["dialogs"], s["users"], s["groups"])
    countries = (s["users"].where(F.col("id").isNotNull())
                 .select(F.col("id").alias("user_id"), normalized_country().alias("country")).distinct())
    return (writers.join(countries, "user_id")
            .groupBy("group_id", "country").agg(F.count(F.lit(1)).alias("writers")))


WRITERS_BY_COUNTRY_SQL = f"""
WITH {_KNOWN_PAIRS_SQL},
c AS (SELECT DISTINCT id AS user_id,
             nullif(lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country
      FROM chat_users)
SELECT group_id, country, count(*) AS writers FROM writer_pairs JOIN c USING (user_id) GROUP BY 1, 2
"""
