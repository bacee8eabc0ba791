"""Forecast of a known trend, the propensity model on held-out adds, and
point-in-time profiles against a hand-built satellite history."""

import datetime as dt
import os

from tests.conftest import data_root
from vaultline.operators import models
from vaultline.plans import model_reports, profile_history
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.specs import Run


def test_forecast_is_the_weighted_trend_and_survives_a_far_date(spark):
    """Made-up activity: two more adds every week, one writer a week, and one row dated 2099."""
    start = dt.datetime(2024, 1, 1)
    adds = [(1, 100 * week + i, None, "add", start + dt.timedelta(weeks=week)) for week in range(40)
            for i in range(2 * week + 1)]
    adds += [(g, 1, None, "add", start + dt.timedelta(weeks=39)) for g in range(2, 60)]
    log = spark.createDataFrame([*adds, (1, 7, None, "add", dt.datetime(2099, 1, 1))],
                                "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ")
    said = spark.createDataFrame([(i, start + dt.timedelta(weeks=i), 5, None, "x", 1) for i in range(40)],
                                 "message_id BIGINT, message_ts TIMESTAMP_NTZ, message_from BIGINT, message_to BIGINT, "
                                 "message STRING, message_type BIGINT")
    rows = models.growth_forecast(log, said).where("group_id = 1").orderBy("week_start").collect()
    # The week in which activity ends is not full, so the forecast starts with it.
    assert [r.week_start for r in rows] == [(start + dt.timedelta(weeks=39 + i)).date() for i in range(4)]
    assert [round(r.forecast_adds, 6) for r in rows] == [79, 81, 83, 85]
    assert [round(r.forecast_writers, 6) for r in rows] == [1, 1, 1, 1]


def test_propensity_scores_members_and_beats_chance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    scored = model_reports.writer_propensity_model(spark, data_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert rows[0].held_out_auc > 0.5


def test_point_in_time_profile(spark):
    wh = Warehouse(spark, fresh_location(spark, "pit"))
    first, second = Run(dt.datetime(2025, 1, 2)), Run(dt.datetime(2025, 1, 3))
    socdem = spark.createDataFrame(
        [(1, "chile", 30, first.load_dt, "s3"), (1, "peru", 31, second.load_dt, "s3"),
         (2, "kenya", 40, first.load_dt, "s3"), (2, "KENYA", 40, first.load_dt, "s3")],
        "hk_user_id BIGINT, country STRING, age BIGINT, load_dt TIMESTAMP_NTZ, load_src STRING")
    chat = spark.createDataFrame([(1, "ann", first.load_dt, "s3")],
                                 "hk_user_id BIGINT, chat_name STRING, load_dt TIMESTAMP_NTZ, load_src STRING")
    wh.append_vault("s_user_socdem", socdem)
    wh.append_vault("s_user_chatinfo", chat)
    early = {r.hk_user_id: r for r in profile_history.profile_as_of(wh, first.load_dt).collect()}
    late = {r.hk_user_id: r for r in profile_history.profile_as_of(wh, second.load_dt).collect()}
    assert (early[1].country, early[1].chat_name) == ("chile", "ann")
    assert (late[1].country, late[1].age, late[1].chat_name) == ("peru", 31, "ann")
    assert late[2].socdem_versions_at_load == 2 and late[2].chat_name is None


def test_point_in_time_job_runs_over_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    df = profile_history.point_in_time_user_profile(spark, data_dir)
    assert df.count() > 0
    assert df.groupBy("hk_user_id").count().where("count > 1").count() == 0


def test_effective_versions(spark):
    first, second, third = (dt.datetime(2025, 1, d) for d in (2, 3, 4))
    # Satellite rows made up for the test: key 1 changes twice, key 2 has two versions in one load.
    sat = spark.createDataFrame(
        [(1, "chile", 30, first), (1, "peru", 31, second), (1, "peru", 32, third),
         (2, "kenya", 40, first), (2, "KENYA", 40, first)],
        "hk_user_id BIGINT, country STRING, age BIGINT, load_dt TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in profile_history.effective_versions(sat, "hk_user_id", ["country", "age"]).collect())
    assert got == sorted([(1, "chile", 30, first, second), (1, "peru", 31, second, third), (1, "peru", 32, third, None),
                          (2, "kenya", 40, first, None), (2, "KENYA", 40, first, None)])


def test_user_profile_versions_job(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    df = profile_history.user_profile_versions(spark, data_dir)
    rows = df.collect()
    assert rows and all(r.valid_to is None or r.valid_to > r.valid_from for r in rows)
    assert df.where("valid_to IS NULL").select("hk_user_id").distinct().count() == df.select("hk_user_id").distinct().count()
