"""Streaming jobs: ingest, vault history, live conversion, deduplication and hourly counts.

Exactly-once results rest on two things: the checkpoint of each query records which input
files were taken and which micro-batches committed, and every write is keyed by its
micro-batch (a replayed batch replaces its own partition; vault appends add only what is
missing). Jobs take at most ``max_files`` files per micro-batch, if given. A query stopped at any point and started again with the same checkpoint
therefore neither loses nor repeats rows.

Each job of the form ``job(spark, data_dir)`` streams the named tables of ``data_dir`` into a
new warehouse under the shared folder, drains the available input and returns the result.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.holding import held
from vaultline.operators import vault
from vaultline.operators.conversion import ADD_EVENT
from vaultline.plans import vault_load
from vaultline.plans.conversion_reports import CONVERSION_FROM_STAGING_SQL
from vaultline.plans.ingest import file_counts_sql, load_landing
from vaultline.plans.vault_load import LOAD_SAT_AUTH_HISTORY_SQL
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_extract
from vaultline.specs import H_GROUPS, H_USERS, L_USER_GROUP_ACTIVITY, REJECT_DDL, STAGING, Run
from vaultline.streaming.sources import batch_name, event_time, run_each_batch, table_stream, wall_clock


# ---------------------------------------------------------------- landing ingest

def ingest_landing_stream(spark: SparkSession, lines: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Load every micro-batch of landing lines into staging and reject tables."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        load_landing(batch, wh, tuple(STAGING), batch_name(epoch_id))
    run_each_batch(lines, each, checkpoint).awaitTermination()


def ingested_files(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(file, accepted, rejected) over everything the ingest stream has loaded."""
    files = wh.batch_table("landing_preview", "file STRING").distinct()
    counts = []
    for name in STAGING:
        ok = wh.batch_table(name, "file STRING").groupBy("file").agg(F.count(F.lit(1)).alias("accepted"))
        bad = wh.batch_table(f"{name}_rej", REJECT_DDL).groupBy("file").agg(F.count(F.lit(1)).alias("rejected"))
        counts.append(ok.join(bad, "file", "full"))
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c)
    return (files.join(merged, "file", "left")
            .select("file", F.coalesce("accepted", F.lit(0)).alias("accepted"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))


def stream_landing_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Landing lines ingested as a stream; accepted and rejected lines per file once drained."""
    wh = Warehouse(spark, fresh_location(spark, "landing_stream"))
    ingest_landing_stream(spark, table_stream(spark, data_dir, "landing_lines", max_files), wh, f"{wh.root}/_checkpoints/ingest")
    return ingested_files(spark, wh)


# ---------------------------------------------------------------- membership history

def history_stream(spark: SparkSession, log: DataFrame, wh: Warehouse, checkpoint: str, load_src: str = "s3") -> None:
    """Append the activity link and history rows of every micro-batch of the membership log.

    Rows carry their stream and micro-batch in ``load_src``. A micro-batch whose rows are there
    was committed before a restart and is not appended again.
    """
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]

    def each(batch: DataFrame, epoch_id: int) -> None:
        run = Run(datetime.now(), f"{load_src}:{stream}:{epoch_id}")
        rows = batch.select(*STAGING["group_log"].columns)
        link = L_USER_GROUP_ACTIVITY
        with held(vault.unknown_ids(rows, vault_load.hubs_of(wh), link)) as unknown:
            wh.append_vault(link.table, vault.new_link_rows(rows, unknown, wh.vault(link.table), link, run))
            if wh.vault_files("s_auth_history").where(F.col("load_src") == run.load_src).isEmpty():
                history = vault.auth_history_rows(rows, unknown)
                wh.append_vault("s_auth_history", vault.stamp_audit_columns(history, run))
    run_each_batch(log, each, checkpoint).awaitTermination()


def stream_auth_history(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Membership events streamed into the activity link and history satellite."""
    wh = Warehouse(spark, fresh_location(spark, "history_stream"))
    staging = {"users": read_extract(spark, data_dir, "users"), "groups": read_extract(spark, data_dir, "groups")}
    first = Run(datetime.now(), "s3")
    vault_load.load_hub(staging, wh, H_USERS, first)
    vault_load.load_hub(staging, wh, H_GROUPS, first)
    history_stream(spark, table_stream(spark, data_dir, "group_log", max_files), wh, f"{wh.root}/_checkpoints/history")
    return wh.vault("s_auth_history").select("hk_l_user_group_activity", "user_id_from", "event", "event_dt")


# ---------------------------------------------------------------- live conversion

def known_pair_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """(kind, group_id, user_id): 'w' for a known user writing in a known group, 'a' for an add."""
    users = read_extract(spark, data_dir, "users").select(F.col("id").alias("user_id")).distinct()
    groups = read_extract(spark, data_dir, "groups").select(F.col("id").alias("group_id")).distinct()
    writes = (table_stream(spark, data_dir, "dialogs", max_files)
              .where(F.col("message_type").isNotNull() & F.col("message_from").isNotNull())
              .select(F.lit("w").alias("kind"), F.col("message_type").alias("group_id"),
                      F.col("message_from").alias("user_id")))
    adds = (table_stream(spark, data_dir, "group_log", max_files)
            .where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull())
            .select(F.lit("a").alias("kind"), "group_id", "user_id"))
    return (writes.unionByName(adds).join(users, "user_id", "left_semi").join(groups, "group_id", "left_semi"))


def conversion_from_counts(counts: DataFrame) -> DataFrame:
    """Per group: writers, added and conversion from (kind, group_id, users) counts."""
    pivot = (counts.groupBy("group_id")
             .agg(F.sum(F.when(F.col("kind") == "w", F.col("users"))).alias("writers"),
                  F.sum(F.when(F.col("kind") == "a", F.col("users"))).alias("added")))
    return (pivot.where((F.col("writers") > 0) & (F.col("added") > 0))
            .select("group_id", F.col("writers").cast("bigint").alias("writers"),
                    F.col("added").cast("bigint").alias("added"),
                    (F.col("writers") / F.col("added")).alias("conversion")))


CONVERSION = "group_id BIGINT, writers BIGINT, added BIGINT, conversion DOUBLE"


def conversion_stream(spark: SparkSession, data_dir: str, wh: Warehouse, max_files: int | None = None,
                      published: Callable[[int], None] | None = None) -> StreamingQuery:
    """Group conversion kept current while messages and membership events stream in.

    Distinct (kind, group, user) pairs are kept in the streaming state store and counted per
    group; after every micro-batch the complete counts are turned into the report and
    published as a new version; readers take the latest complete one. ``published`` is told of
    every such micro-batch.
    """
    counts = (known_pair_stream(spark, data_dir, max_files).dropDuplicates(["kind", "group_id", "user_id"])
              .groupBy("kind", "group_id").agg(F.count(F.lit(1)).alias("users")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        publish_version(wh, "group_conversion", conversion_from_counts(batch), epoch_id)
        if published:
            published(epoch_id)

    query = run_each_batch(counts, publish, f"{wh.root}/_checkpoints/conversion", "complete")
    query.awaitTermination()
    return query


def stream_group_conversion(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Group conversion once the streams of messages and membership events are drained."""
    wh = Warehouse(spark, fresh_location(spark, "conversion_stream"))
    conversion_stream(spark, data_dir, wh, max_files)
    return latest_version(wh, "group_conversion", CONVERSION)


CHANGES = "micro_batch BIGINT, changed_groups BIGINT"
PROGRESS = "micro_batch BIGINT, input_rows BIGINT, processing_ms BIGINT"


def conversion_latency(spark: SparkSession, data_dir: str, wh: Warehouse, max_files: int | None = None) -> DataFrame:
    """Drain the conversion stream of ``wh`` and report all its micro-batches, also those of earlier runs.

    Changed groups are those whose report row is new or differs from the version before. They are
    stored with each micro-batch, Spark's own progress records at the end of a run: micro-batches of a
    run that was killed have no rows and time.
    """
    def count_changes(epoch_id: int) -> None:
        now = latest_version(wh, "group_conversion", CONVERSION)
        before = latest_version(wh, "group_conversion", CONVERSION, batch_name(epoch_id))
        changed = now.join(before, now.columns, "left_anti").agg(F.lit(epoch_id).cast("bigint").alias("micro_batch"),
                                                                 F.count("*").alias("changed_groups"))
        wh.write_batch("conversion_changes", changed, batch_name(epoch_id))

    query = conversion_stream(spark, data_dir, wh, max_files, count_changes)
    records = {p.batchId: (p.batchId, p.numInputRows, p.durationMs["triggerExecution"]) for p in query.recentProgress}
    if records:
        wh.write_batch("conversion_progress", spark.createDataFrame(list(records.values()), PROGRESS), batch_name(min(records)))
    progress = wh.batch_table("conversion_progress", PROGRESS).groupBy("micro_batch").agg(
        F.max("input_rows").alias("input_rows"), F.max("processing_ms").alias("processing_ms"))
    return (wh.batch_table("conversion_changes", CHANGES).join(progress, "micro_batch", "left")
            .select("micro_batch", "input_rows", "changed_groups", "processing_ms"))


def stream_conversion_latency(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per micro-batch of the conversion stream: input rows, changed groups and processing time."""
    return conversion_latency(spark, data_dir, Warehouse(spark, fresh_location(spark, "conversion_latency")), max_files)


def publish_version(wh: Warehouse, name: str, rows: DataFrame, epoch_id: int) -> None:
    """Write a complete version of a result to a folder of its own, then mark it as published.

    A version that was interrupted has no mark; its micro-batch is replayed into a new folder.
    """
    version = f"{batch_name(epoch_id)}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{wh.path(name)}/{version}")
    wh.mark_done(name, version)


def latest_version(wh: Warehouse, name: str, ddl: str, before: str | None = None) -> DataFrame:
    """The rows of the newest published version of a result, or of the newest from before a micro-batch."""
    published = {v for v in wh.done_steps(name) if before is None or v < before}
    if not published:
        return wh.spark.createDataFrame([], ddl)
    return wh.spark.read.schema(ddl).parquet(f"{wh.path(name)}/{max(published)}")


# ---------------------------------------------------------------- first delivery of each message

DIALOG_DDL = STAGING["dialogs"].ddl


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The earliest-arriving row of each message id in a micro-batch."""
    columns = STAGING["dialogs"].columns
    arrival = F.struct("file_time", "file_path", "row_index")
    first = batch.groupBy("message_id").agg(F.min_by(F.struct(*columns), arrival).alias("row"))
    return first.select("row.*")


def dedup_stream(spark: SparkSession, messages: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Keep the first delivery of every message id; ids seen in earlier batches are dropped.

    Kept rows live in a table bucketed by message id, one partition per micro-batch, so
    checking a batch against every id kept so far reads the store bucket by bucket and
    shuffles only the batch; a replayed micro-batch replaces its own partition.
    """
    def each(batch: DataFrame, epoch_id: int) -> None:
        name = batch_name(epoch_id)
        seen = wh.keyed_batches_before("dialogs_first", DIALOG_DDL, "message_id", name).select("message_id")
        # Materialized first: Spark does not overwrite a table that the same plan reads.
        fresh = first_deliveries(batch).join(seen, "message_id", "left_anti").checkpoint()
        wh.write_keyed_batch("dialogs_first", DIALOG_DDL, "message_id", fresh, name)
    run_each_batch(messages, each, checkpoint).awaitTermination()


def stream_dedup_dialogs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The message stream without re-deliveries: the first row of each message id."""
    wh = Warehouse(spark, fresh_location(spark, "dedup_stream"))
    dedup_stream(spark, table_stream(spark, data_dir, "dialogs", max_files, with_position=True), wh,
                 f"{wh.root}/_checkpoints/dedup")
    return wh.keyed_table("dialogs_first", DIALOG_DDL, "message_id")


# ---------------------------------------------------------------- hourly counts

def hourly_group_messages(messages: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per group and hour: messages and distinct writers, emitted once the hour closes.

    Messages are counted per writer first, so an open hour holds one small row for each writer.

    An hour closes when the watermark, the latest message time seen minus ``lateness``,
    passes its end; re-delivered message ids within the lateness are counted once.
    """
    timed = (messages.where(F.col("message_type").isNotNull() & F.col("message_ts").isNotNull())
             .withColumn("event_time", event_time("message_ts"))
             .withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(["message_id"]))
    by_writer = (timed.groupBy(F.window("event_time", "1 hour"), F.col("message_type").alias("group_id"), "message_from")
                 .agg(F.count(F.lit(1)).alias("sent")))
    hourly = by_writer.groupBy("window", "group_id").agg(F.sum("sent").alias("messages"),
                                                         F.count("message_from").alias("writers"))
    return hourly.select("group_id", wall_clock(F.col("window.start")).alias("hour_start"),
                         wall_clock(F.col("window.end")).alias("hour_end"), "messages", "writers")


def stream_hourly_group_messages(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly message and writer counts per group from the message stream, for closed hours."""
    wh = Warehouse(spark, fresh_location(spark, "hourly_stream"))
    out = wh.path("hourly_group_messages")
    query = (hourly_group_messages(table_stream(spark, data_dir, "dialogs", max_files)).writeStream
             .outputMode("append").format("parquet").option("path", out)
             .option("checkpointLocation", f"{wh.root}/_checkpoints/hourly").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("group_id BIGINT, hour_start TIMESTAMP_NTZ, hour_end TIMESTAMP_NTZ, "
                             "messages BIGINT, writers BIGINT").parquet(out)


# ---------------------------------------------------------------- the drained results in DuckDB

STREAM_LANDING_INGEST_SQL = ("SELECT file, loaded AS accepted, rejected FROM ("
                             + file_counts_sql(tuple(STAGING)) + ") s")
STREAM_AUTH_HISTORY_SQL = ("SELECT hk_l_user_group_activity, user_id_from, event, event_dt FROM ("
                           + LOAD_SAT_AUTH_HISTORY_SQL + ") h")
STREAM_GROUP_CONVERSION_SQL = CONVERSION_FROM_STAGING_SQL
