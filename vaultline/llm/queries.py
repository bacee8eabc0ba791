"""The corpus operators applied to whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (chat_tree, exact_dedup, host_rules, language_id, near_dedup, packing, phrases, secrets,
                           sharding, source_mix, url_filter)
from vaultline.llm.common import read_ranks
from vaultline.sources.extracts import read_table

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: which piece of which document lies where."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), read_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, equal texts side by side."""
    sharded = sharding.shard(read_table(spark, data_dir, "documents"))
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _joined(spans):
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: how many of each basic kind, and where all of them are."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"), secrets.new_ledger(spark))
    kinds = ("assign", "access", "hex")

    def of(*wanted: str):
        return F.filter("found", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(of(*kinds)), 256).alias("base_sha256"), _joined("found").alias("spans"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it and its host pass."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("source").alias("host"))
    return host_rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("fails_base").alias("base_failed"), "kept", "host", "host_rate")


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each page, by rule or by how its URL reads."""
    judged = url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from labelled documents of which a third is held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    classifier = language_id.learn(docs.where(~F.col("held_out")))
    found = language_id.identify(docs, classifier)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of what the prefix trees of ``conversations`` say, read back from their tokens."""
    ranks = read_ranks()
    read = chat_tree.read_back(chat_tree.build_trees(conversations, ranks), ranks)
    turns = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n"))), "")
    return read.select("conv_id", F.size("roles").cast("bigint").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("bigint").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and the one document of it to keep."""
    return near_dedup.group_near_duplicates(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    taken = source_mix.times_taken(*source_mix.mix(read_table(spark, data_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among those whose texts are equal but for blanks, and the one to keep."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = phrases.mine_phrases(read_table(spark, data_dir, "documents"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
