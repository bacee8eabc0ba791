"""Find documents whose texts are the same but for blanks, and name the one to keep of each.

Texts are compared without blanks, tabs and line breaks, and grouped by a 128-bit hash of what is
left. Equal hashes alone don't make texts equal: the distinct texts under each hash are counted
by their bytes, and where there are several, each of them is a group of its own.

Of equal texts the longest original stays, of equally long ones the one with the smallest id.
Copies are counted where they lie before anything moves, so a text that fills a third of the
corpus is a few rows by the time it is shuffled.

A null text is an empty one. A null id comes before all others. Of rows that repeat both id and
text, one stays. An empty table gives no rows. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import stored

BLANKS = " \t\n\v\f\r"


def md5_bits(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def without_blanks(text: Column) -> Column:
    bare = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    return bare


def find_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = md5_bits) -> DataFrame:
    """``docs`` (doc_id, text) with keep_id, group_size, kept and text_sha256, one row per document.

    ``keep_id`` is the document that stays for it, ``text_sha256`` the digest of its text without blanks.
    """
    bare = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       without_blanks(F.col("text")).alias("bare"))
    hashed = bare.withColumn("hash", content_hash(F.col("bare")))
    clashing = stored(hashed.select("hash", "bare").distinct().groupBy("hash").agg(F.count("*").alias("texts"))
                      .where("texts > 1"), "clashing-hashes")
    # Only texts that share a hash with another text are carried along, as part of their group's key.
    rows = stored(hashed.join(clashing, "hash", "left").select(
        "doc_id", "n_chars", "hash", F.when(F.col("texts").isNull(), "").otherwise(F.col("bare")).alias("clash"),
        F.sha2("bare", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")), "content-hashes")
    groups = rows.groupBy("hash", "clash").agg(
        F.count("*").alias("group_size"), F.min(F.struct(-F.col("n_chars"), "doc_id", "row")).alias("best"))
    return rows.join(groups, ["hash", "clash"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that stay, with all their columns."""
    kept = find_copies(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("stays"))
    own = F.struct("doc_id", F.sha2(without_blanks(F.col("text")), 256).alias("text_sha256"))
    # Rows that repeat the id and text of one that stays are told apart by nothing but their place.
    tagged = docs.select(F.struct("*").alias("row"), own.alias("own"))
    once = tagged.join(kept, F.col("own").eqNullSafe(F.col("stays")), "left_semi").dropDuplicates(["own"])
    return once.select("row.*")
