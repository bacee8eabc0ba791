"""A training corpus from raw documents: known language, one of each near-duplicate group, no
secrets, sources mixed by weight, packed into sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` are the documents the stage before it
kept, and returns a DataFrame with the columns of ``docs``. The mix of sources returns a document
once for each time it is taken and adds its ``slot`` in the schedule; the last stage returns packed
pieces, with that slot as their ``copy``.

Each stage sets how many bytes of text the session sends to Python at once. Executors hold these
batches outside their heap, several at a time, and keep that memory for later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import language_id, near_dedup, packing, secrets, source_mix
from vaultline.llm.common import read_ranks, stored
from vaultline.sources.extracts import read_table

BATCH_BYTES = "2m"


def send_small_batches(spark: SparkSession) -> None:
    """Bound the batches of the session's later queries, as a stage's result is only computed when it is read."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not read like any language that the labelled ones have."""
    send_small_batches(spark)
    return docs.join(language_id.in_known_language(docs), "doc_id", "left_semi").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    send_small_batches(spark)
    kept = near_dedup.group_near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    send_small_batches(spark)
    clean = secrets.redact(docs, secrets.find_secrets(docs, secrets.new_ledger(spark)))
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, each time with its slot in the schedule."""
    send_small_batches(spark)
    _, scheduled = source_mix.mix(docs)
    taken = source_mix.scheduled_texts(docs, scheduled)
    return taken.withColumn("n_chars", F.char_length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents with their tokens."""
    send_small_batches(spark)
    return packing.pack(docs.withColumnRenamed("slot", "copy"), read_ranks())


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
