"""Streaming jobs: drained results equal the batch results, also across a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows, normalized
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.streaming import jobs
from vaultline.streaming.sources import table_stream

CASES = [
    (jobs.stream_landing_ingest, jobs.STREAM_LANDING_INGEST_SQL),
    (jobs.stream_auth_history, jobs.STREAM_AUTH_HISTORY_SQL),
    (jobs.stream_group_conversion, jobs.STREAM_GROUP_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_matches_batch_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _first_rows_by_position(path):
    table = pq.ParquetFile(path).read().to_pylist()
    first = {}
    for row in table:
        first.setdefault(row["message_id"], tuple(row.values()))
    return normalized(first.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_keeps_first_delivery(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = normalized(tuple(r) for r in jobs.stream_dedup_dialogs(spark, data_dir).collect())
    assert got == _first_rows_by_position(os.path.join(data_dir, "dialogs.parquet"))


def test_dedup_resumes_across_files_and_restarts(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    rows = pq.ParquetFile(os.path.join(data_dir, "dialogs.parquet")).read()
    half = rows.num_rows // 2
    feed = tmp_path / "feed"
    feed.mkdir()
    pq.write_table(rows.slice(0, half), feed / "dialogs-0001.parquet")
    wh = Warehouse(spark, fresh_location(spark, "dedup_restart"))
    checkpoint = f"{wh.root}/_checkpoints/dedup"
    jobs.dedup_stream(spark, table_stream(spark, str(feed), "dialogs", with_position=True), wh, checkpoint)
    import time
    time.sleep(1.1)
    pq.write_table(rows.slice(half), feed / "dialogs-0002.parquet")
    jobs.dedup_stream(spark, table_stream(spark, str(feed), "dialogs", with_position=True), wh, checkpoint)
    got = normalized(tuple(r) for r in wh.keyed_table("dialogs_first", jobs.DIALOG_DDL, "message_id").collect())
    assert got == _first_rows_by_position(os.path.join(data_dir, "dialogs.parquet"))


def test_landing_ingest_restart_processes_each_file_once(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")
    lines = pq.ParquetFile(os.path.join(data_dir, "landing_lines.parquet")).read()
    files = sorted(set(lines.column("file").to_pylist()))
    feed = tmp_path / "feed"
    feed.mkdir()
    import pyarrow.compute as pc
    wh = Warehouse(spark, fresh_location(spark, "ingest_restart"))
    checkpoint = f"{wh.root}/_checkpoints/ingest"
    for i, f in enumerate(files):
        pq.write_table(lines.filter(pc.equal(lines.column("file"), f)), feed / f"landing_lines-{i:04d}.parquet")
        if i in (2, len(files) - 1):
            jobs.ingest_landing_stream(spark, table_stream(spark, str(feed), "landing_lines", 1), wh, checkpoint)
    # Running again with nothing new changes nothing.
    jobs.ingest_landing_stream(spark, table_stream(spark, str(feed), "landing_lines", 1), wh, checkpoint)
    assert_same_rows(jobs.ingested_files(spark, wh), jobs.STREAM_LANDING_INGEST_SQL, data_dir)


def test_hourly_counts_close_hours(spark):
    import duckdb
    data_dir = os.path.join(data_root(), "sf0.01")
    hourly = jobs.stream_hourly_group_messages(spark, data_dir)
    got = {(r.group_id, r.hour_start): (r.messages, r.writers) for r in hourly.collect()}
    exact = {(g, h): (m, w) for g, h, m, w in duckdb.sql(
        f"SELECT message_type, date_trunc('hour', message_ts), count(DISTINCT message_id), "
        f"count(DISTINCT message_from) FROM '{data_dir}/dialogs.parquet' "
        f"WHERE message_type IS NOT NULL AND message_ts IS NOT NULL GROUP BY 1, 2").fetchall()}
    assert got, "no hour was closed"
    last_closed = max(h for _, h in got)
    for key, (messages, writers) in got.items():
        assert messages == exact[key][0]
        assert abs(writers - exact[key][1]) <= max(1, 0.05 * exact[key][1])
    # Every hour well before the last closed one is reported.
    import datetime as dt
    early = {k for k in exact if k[1] < last_closed - dt.timedelta(days=4)}
    assert early <= got.keys()


def test_hourly_writers_are_counted_exactly(spark, tmp_path):
    # Made-up messages: 3000 writers and some without one in an hour, then one that closes it.
    rows = [(i, "2024-01-01 10:30:00", i % 3000 if i < 6000 else None, 7) for i in range(6010)] + [(9999, "2024-02-01 00:00:00", 1, 7)]
    frame = spark.createDataFrame(rows, "message_id BIGINT, ts STRING, message_from BIGINT, message_type BIGINT")
    frame.withColumn("message_ts", F.col("ts").cast("timestamp_ntz")).write.parquet(str(tmp_path / "dialogs.parquet"))
    assert [(r.messages, r.writers) for r in jobs.stream_hourly_group_messages(spark, str(tmp_path)).collect()] == [(6010, 3000)]


def test_tables_stored_as_folders_and_small_micro_batches(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    for name in ("chat_users", "chat_groups", "dialogs", "group_log", "landing_lines"):
        spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    for job, sql in CASES:
        assert_same_rows(job(spark, str(tmp_path), max_files=2), sql, data_dir)


def test_history_stream_appends_to_a_loaded_satellite_once(spark):
    from vaultline.plans import vault_load
    from vaultline.sources.extracts import read_extracts
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = Warehouse(spark, fresh_location(spark, "live_history"))
    vault_load.load_tables(read_extracts(spark, data_dir), wh, vault_load.VAULT_TABLES, vault_load.DEFAULT_RUN)
    loaded = wh.vault("s_auth_history").count()
    log = table_stream(spark, data_dir, "group_log")
    jobs.history_stream(spark, log, wh, f"{wh.root}/_checkpoints/history")
    assert wh.vault("s_auth_history").count() == 2 * loaded
    assert Warehouse(spark, wh.root).vault("s_auth_history").count() == 2 * loaded


def test_an_interrupted_version_is_not_read(spark):
    wh = Warehouse(spark, fresh_location(spark, "versions"))
    jobs.publish_version(wh, "report", spark.range(3), 0)
    spark.range(1).write.parquet(f"{wh.path('report')}/000000000001-interrupted")
    assert jobs.latest_version(wh, "report", "id BIGINT").count() == 3
    jobs.publish_version(wh, "report", spark.range(5), 1)
    assert jobs.latest_version(wh, "report", "id BIGINT").count() == 5
