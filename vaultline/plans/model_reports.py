"""Predictive reports: writer propensity of current members and weekly growth forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import models
from vaultline.sources.extracts import read_extracts


def writer_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members scored by the probability that an added user writes in the group.

    The model learns from adds before the 80% time quantile and is judged on the later
    ones; ``held_out_auc`` carries that area under the ROC curve on every row.
    """
    s = read_extracts(spark, data_dir)
    pairs = models.added_pairs_with_features(s["users"], s["groups"], s["dialogs"], s["group_log"]).cache()
    fit = models.fit_writer_propensity(pairs)
    scored = models.score_current_members(fit, pairs, s["group_log"])
    return scored.withColumn("held_out_auc", F.lit(float(fit.held_out_auc)))


def group_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, forecast adds and distinct writers for each of the next four weeks."""
    s = read_extracts(spark, data_dir)
    return models.growth_forecast(s["group_log"], s["dialogs"], horizon_weeks=4)
