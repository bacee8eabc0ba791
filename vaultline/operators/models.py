"""Predictive jobs: which added users will write, and how groups will grow.

* Writer propensity: a logistic regression (Spark ML) over per-(group, user) features known
  at the user's first add. It is trained on earlier adds, judged on later ones (area under
  the ROC curve on the held-out period), and scores the current members.
* Growth forecast: per group, a least-squares line through the weekly series of adds and of
  distinct writers over a trailing window, extended a few weeks ahead. The fit uses the
  built-in ``regr_slope`` and ``regr_intercept`` aggregates, so it runs as one grouping.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.timing import epoch_micros, micros_between
from vaultline.operators.activity import member_pairs
from vaultline.operators.conversion import ADD_EVENT, known_ids

# prior_messages counts the user's messages on days before the add; wrote_before tells
# whether the user had already written in that group before being added.
FEATURES = ("age", "age_known", "account_days", "invited", "is_private", "group_days",
            "prior_messages", "group_adds", "wrote_before")


def _days(start: str, end: str) -> F.Column:
    return micros_between(start, end) / F.lit(86_400_000_000.0)


def added_pairs_with_features(users: DataFrame, groups: DataFrame, dialogs: DataFrame,
                              group_log: DataFrame) -> DataFrame:
    """One row per known (group, user) add: features at the first add and whether the user wrote after it."""
    uids = known_ids(users).withColumnRenamed("id", "user_id")
    gids = known_ids(groups).withColumnRenamed("id", "group_id")
    adds = (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull()
                            & F.col("datetime").isNotNull())
            .join(uids, "user_id", "left_semi").join(gids, "group_id", "left_semi")
            .groupBy("group_id", "user_id")
            .agg(F.min("datetime").alias("added_at"),
                 F.max(F.col("user_id_from").isNotNull().cast("double")).alias("invited")))
    people = (users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id"))
              .agg(F.max("age").alias("raw_age"), F.min("registration_dt").alias("user_registered")))
    places = (groups.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("group_id"))
              .agg(F.max(F.col("is_private").cast("double")).alias("is_private"),
                   F.min("registration_dt").alias("group_registered")))
    group_adds = adds.groupBy("group_id").agg(F.log1p(F.count(F.lit(1))).alias("group_adds"))
    sent = dialogs.where(F.col("message_from").isNotNull() & F.col("message_ts").isNotNull())
    # Messages per user and day: an add meets at most one row per active day of its user.
    per_day = (sent.groupBy(F.col("message_from").alias("user_id"), F.to_date("message_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    before = (adds.select("group_id", "user_id", "added_at").join(per_day, "user_id")
              .where(F.col("day") < F.to_date("added_at"))
              .groupBy("group_id", "user_id").agg(F.sum("n").alias("before")))
    # The latest message of each user in each group: one row per pair.
    last_in_group = (sent.where(F.col("message_type").isNotNull())
                     .groupBy(F.col("message_type").alias("group_id"), F.col("message_from").alias("user_id"))
                     .agg(F.min("message_ts").alias("first_ts"), F.max("message_ts").alias("last_ts")))
    wrote = (adds.select("group_id", "user_id", "added_at").join(last_in_group, ["group_id", "user_id"])
             .select("group_id", "user_id", (F.col("last_ts") >= F.col("added_at")).cast("int").alias("wrote"),
                     (F.col("first_ts") < F.col("added_at")).cast("double").alias("wrote_before")))
    history = before.join(wrote, ["group_id", "user_id"], "full")
    age_ok = F.coalesce(F.col("raw_age").between(13, 100), F.lit(False))
    return (adds.join(people, "user_id", "left").join(places, "group_id", "left")
            .join(group_adds, "group_id", "left").join(history, ["group_id", "user_id"], "left")
            .select("group_id", "user_id", "added_at",
                    F.when(age_ok, F.col("raw_age")).otherwise(0).cast("double").alias("age"),
                    age_ok.cast("double").alias("age_known"),
                    F.coalesce(_days("user_registered", "added_at"), F.lit(0.0)).alias("account_days"),
                    "invited", F.coalesce("is_private", F.lit(0.0)).alias("is_private"),
                    F.coalesce(_days("group_registered", "added_at"), F.lit(0.0)).alias("group_days"),
                    F.log1p(F.coalesce("before", F.lit(0))).alias("prior_messages"),
                    F.coalesce("group_adds", F.lit(0.0)).alias("group_adds"),
                    F.coalesce("wrote_before", F.lit(0.0)).alias("wrote_before"),
                    F.coalesce("wrote", F.lit(0)).cast("double").alias("label")))


@dataclass
class PropensityFit:
    model: PipelineModel
    held_out_auc: float
    cutoff: object


def fit_writer_propensity(pairs: DataFrame, train_share: float = 0.8) -> PropensityFit:
    """Train on adds before the ``train_share`` time quantile; report AUC on the later adds."""
    cutoff_micros = pairs.select(epoch_micros("added_at").alias("t")).approxQuantile("t", [train_share], 0.001)[0]
    t = epoch_micros("added_at")
    train, test = pairs.where(t < cutoff_micros), pairs.where(t >= cutoff_micros)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(model.transform(test))
    return PropensityFit(model, auc, cutoff_micros)


def score_current_members(fit: PropensityFit, pairs: DataFrame, group_log: DataFrame) -> DataFrame:
    """(group_id, user_id, wrote, probability) for added users who are members now."""
    members = member_pairs(group_log)
    scored = fit.model.transform(pairs.join(members, ["group_id", "user_id"], "left_semi"))
    return scored.select("group_id", "user_id", F.col("label").cast("boolean").alias("wrote"),
                         vector_to_array("probability")[1].alias("probability"))


def weekly_series(events: DataFrame, ts: str, value: F.Column, name: str) -> DataFrame:
    """(group_id, week, <name>) with the weekly aggregate ``value`` of each group."""
    return (events.groupBy("group_id", F.trunc(F.to_date(ts), "week").alias("week"))
            .agg(value.alias(name)))


def last_full_week(weekly: DataFrame) -> date | None:
    """The week before the one in which activity ends.

    The end is the last week with at least a tenth of a usual week's activity, so a few rows
    dated far ahead do not move it.
    """
    activity = F.coalesce("adds", F.lit(0)) + F.coalesce("writers", F.lit(0))
    weeks = weekly.groupBy("week").agg(F.sum(activity).alias("activity"))
    usual = weeks.agg(F.median("activity")).first()[0]
    if usual is None:
        return None
    return weeks.where(F.col("activity") >= usual / 10).agg(F.max("week")).first()[0] - timedelta(days=7)


def growth_forecast(group_log: DataFrame, dialogs: DataFrame, half_life_weeks: float = 8.0,
                    horizon_weeks: int = 4) -> DataFrame:
    """Per group and coming week: forecast adds and distinct writers from the weekly trend.

    A line is fitted to every full week since the group's first activity; a week counts half as
    much as one ``half_life_weeks`` later.
    """
    adds = weekly_series(group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull()
                                         & F.col("datetime").isNotNull()),
                         "datetime", F.count_distinct("user_id"), "adds")
    writes = weekly_series(dialogs.where(F.col("message_type").isNotNull() & F.col("message_from").isNotNull()
                                         & F.col("message_ts").isNotNull())
                           .withColumnRenamed("message_type", "group_id"),
                           "message_ts", F.count_distinct("message_from"), "writers")
    weekly = adds.join(writes, ["group_id", "week"], "full")
    last = last_full_week(weekly)
    if last is None:
        return weekly.sparkSession.createDataFrame(
            [], "group_id BIGINT, week_start DATE, forecast_adds DOUBLE, forecast_writers DOUBLE")
    # Weeks without activity count as zero; x is 0 in the last full week and negative before it.
    weeks = (weekly.groupBy("group_id").agg(F.least(F.min("week"), F.lit(last)).alias("first"))
             .select("group_id", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week")))
    series = (weeks.join(weekly, ["group_id", "week"], "left")
              .select("group_id", (F.datediff("week", F.lit(last)) / 7).alias("x"),
                      F.coalesce("adds", F.lit(0)).alias("adds"), F.coalesce("writers", F.lit(0)).alias("writers"))
              .withColumn("w", F.pow(F.lit(0.5), -F.col("x") / half_life_weeks)))
    sums = series.groupBy("group_id").agg(
        F.sum("w").alias("w"), F.sum(F.col("w") * F.col("x")).alias("x"), F.sum(F.col("w") * F.col("x") ** 2).alias("xx"),
        *[F.sum(F.col("w") * F.col(y)).alias(y) for y in ("adds", "writers")],
        *[F.sum(F.col("w") * F.col("x") * F.col(y)).alias(f"x_{y}") for y in ("adds", "writers")])
    spread = F.col("w") * F.col("xx") - F.col("x") ** 2

    def at(y: str) -> F.Column:
        slope = F.when(spread > 1e-9, (F.col("w") * F.col(f"x_{y}") - F.col("x") * F.col(y)) / spread).otherwise(0.0)
        return F.greatest(F.lit(0.0), (F.col(y) - slope * F.col("x")) / F.col("w") + slope * F.col("ahead"))

    ahead = sums.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))))
    return ahead.select("group_id", F.date_add(F.lit(last), F.col("ahead") * 7).alias("week_start"),
                        at("adds").alias("forecast_adds"), at("writers").alias("forecast_writers"))
