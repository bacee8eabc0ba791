"""Mix sources to target weights by a low-discrepancy schedule of equal-sized blocks.

Each source's documents are put into a shuffled order and cut into blocks of equally many words.
The schedule has one slot per block to take. Slot i belongs to the source in whose part of the
cumulative weights the fractional part of i times the golden ratio falls, so every stretch of
the schedule holds the sources near their weights. A source's slots are ranked and joined with
its blocks in order. A source with fewer words than its target starts over with its first block.

Targets are shares of the total by weight. No source is taken more than ``most_repeats`` times;
what it cannot give goes to the others by weight. Each source's words taken equal its target
rounded down, and no document is taken more often than ``most_repeats`` times.

The sources' names and sizes, one row each, are read by the driver; documents are not. Null
texts have no words and are never taken. Documents without a source form one source, the last.
Rows that repeat an id are one document with their words together. An empty table gives an empty
schedule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from vaultline.llm.common import WORD, stored

GOLDEN = (5 ** 0.5 - 1) / 2
STRIDE = 1 << 20  # slots are numbered in strides, so that the fraction keeps its precision
GOLDEN_STRIDE = 0.6077874097403510  # the fractional part of STRIDE * GOLDEN
PARTS = 1 << 12


@F.pandas_udf(LongType())
def count_words(text: pd.Series) -> pd.Series:
    return text.map(lambda t: len(t.encode().split()) if t else 0).astype("int64")


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most_repeats: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most_repeats`` times its size."""
    full = np.zeros(len(sizes), bool)
    while True:
        rest = max(total - (most_repeats * sizes[full]).sum(), 0)
        share = np.where(full, most_repeats * sizes, rest * weights / max(weights[~full].sum(), 1e-300))
        above = ~full & (share > most_repeats * sizes)
        if not above.any():
            return share
        full |= above


def plan_sources(sized: DataFrame, weights: Sequence[float], share: float, most_repeats: int) -> pd.DataFrame:
    """Per source in order: its number, name, size, weight's target, and words to take."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source")).collect()
    plan = pd.DataFrame({"number": range(len(rows)), "source": pd.Series([r.source for r in rows], dtype=object),
                         "source_size": np.array([r.source_size for r in rows], np.int64)})
    sizes = plan["source_size"].to_numpy(float)
    plan["target"] = targets(sizes, np.resize(np.array(weights, float), len(rows)), share * sizes.sum(), most_repeats)
    plan["take"] = np.floor(plan["target"] + 1e-6).astype("int64")
    return plan


def schedule(plan: DataFrame, take: np.ndarray, block: int) -> DataFrame:
    """Slots (slot, number, rank): the source of each slot, and its how manieth slot that is."""
    spark = plan.sparkSession
    quota = -(-take // block)
    slots = int(quota.sum())
    edges = np.cumsum(quota)[:-1] / max(slots, 1)

    @F.pandas_udf("int")
    def source_at(point: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, point.to_numpy(), side="right").astype(np.int32))

    stride = F.floor(F.col("id") / STRIDE)
    point = F.pmod(stride * F.lit(GOLDEN_STRIDE) + F.col("id") % STRIDE * F.lit(GOLDEN), F.lit(1.0))
    drawn = spark.range(slots).select(F.col("id").alias("slot"), F.floor(F.col("id") / 65536).alias("part"),
                                      source_at(point).alias("number"))
    counts = drawn.groupBy("number", "part").agg(F.count("*").alias("n"))
    before = counts.select("number", "part", (F.sum("n").over(Window.partitionBy("number").orderBy("part")) - F.col("n"))
                           .alias("before"))
    row = F.row_number().over(Window.partitionBy("number", "part").orderBy("slot"))
    ranked = (drawn.withColumn("row", row).join(before, ["number", "part"])
              .select("slot", "number", (F.col("before") + F.col("row") - 1).alias("rank")))
    # The points miss a source's quota by a few slots: surplus ones are dropped, missing ones follow at the end.
    drawn_of = counts.groupBy("number").agg(F.sum("n").alias("drawn"))
    quotas = plan.select("number", F.ceil(F.col("take") / block).alias("quota"))
    missing = (quotas.join(drawn_of, "number", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
               .where("drawn < quota")
               .select("number", F.explode(F.sequence("drawn", F.col("quota") - 1)).alias("rank"))
               .select((F.col("rank") + slots).alias("slot"), "number", "rank"))
    return ranked.join(quotas, "number").where("rank < quota").select("slot", "number", "rank").unionByName(missing)


def in_shuffled_order(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, number, size) with ``start``: the words before it in its source's order.

    The order is that of a hash. Sums are taken over parts of the hash's range first, so no task
    orders a whole source.
    """
    hashed = docs.withColumn("hash", F.xxhash64("doc_id")).withColumn("part", F.pmod("hash", F.lit(PARTS)))
    parts = hashed.groupBy("number", "part").agg(F.sum("size").alias("words"))
    before = parts.select("number", "part", (F.sum("words").over(Window.partitionBy("number").orderBy("part"))
                                             - F.col("words")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("number", "part").orderBy("hash", "doc_id")) - F.col("size")
    return (hashed.withColumn("inside", inside).join(before, ["number", "part"])
            .select("doc_id", "number", "size", (F.col("before") + F.col("inside")).alias("start")))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
        block: int = 512) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, text, source) and return (documents, schedule).

    Sources in order of their names weigh as ``weights`` repeats, and share ``share`` times all
    words. The documents have their size, source_size and target; the schedule has one row per
    stretch of a document to take: its slot, doc_id, how manieth time it is taken (``round``, from
    0), first word and number of words.
    """
    spark = docs.sparkSession
    counted = docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words("text").alias("size"))
    sized = stored(counted.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "sizes")
    plan = plan_sources(sized, weights, share, most_repeats)
    rows = [tuple(r) for r in plan.astype(object).itertuples(index=False)]
    sources = spark.createDataFrame(rows, "number INT, source STRING, source_size BIGINT, target DOUBLE, take BIGINT")
    documents = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.doc_id", "d.source", "number", "size", "source_size", "target", "take")

    placed = in_shuffled_order(documents.where("size > 0").select("doc_id", "number", "size"))
    rounds = (placed.join(sources.select("number", "source_size", "take"), "number")
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "take")).where("begin < end"))
    stretches = (rounds.withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block),
                                                                F.floor((F.col("end") - 1) / block))))
                 .withColumn("from", F.greatest("begin", F.col("rank") * block))
                 .withColumn("to", F.least("end", (F.col("rank") + 1) * block)))
    scheduled = (schedule(sources, plan["take"].to_numpy(), block).join(stretches, ["number", "rank"])
                 .select("slot", "doc_id", "round", (F.col("from") - F.col("begin")).alias("start"),
                         (F.col("to") - F.col("from")).alias("words")))
    return documents.select("doc_id", "source", "size", "source_size", "target"), scheduled


def _stretches_of(text: str | None, before: int, stretches) -> list[dict]:
    """The scheduled stretches inside a text that begins with its document's word ``before``."""
    words = [(m.start(), m.end()) for m in re.finditer(WORD, text or "")]
    found = []
    for s in stretches:
        first, end = max(s["start"] - before, 0), min(s["start"] + s["words"] - before, len(words))
        if first < end:
            # What stands around a text's first and last word belongs to them, and each blank to the word before it.
            begin = words[first][0] if first else 0
            found.append({"slot": s["slot"], "text": text[begin:words[end][0] if end < len(words) else len(text)]})
    return found


@F.pandas_udf(ArrayType(StructType().add("slot", LongType()).add("text", StringType())))
def _cut(text: pd.Series, before: pd.Series, stretches: pd.Series) -> pd.Series:
    return pd.Series([_stretches_of(*x) for x in zip(text, before, stretches, strict=True)], dtype=object)


def scheduled_texts(docs: DataFrame, scheduled: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) as the schedule takes them: a row each time a document is taken.

    All its stretches of one round are one text again, whole but for the last document of a source.
    ``slot`` is that of the first of them.
    """
    once = scheduled.groupBy("doc_id", "round").agg(F.min("slot").alias("slot"), F.min("start").alias("start"),
                                                    F.sum("words").alias("words"))
    wanted = once.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("slot", "start", "words"))).alias("wanted"))
    own = Window.partitionBy("doc_id").orderBy("text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "text", count_words("text").alias("size"))
    placed = sized.withColumn("before", F.sum("size").over(own) - F.col("size"))
    cut = placed.join(wanted, "doc_id").withColumn("piece", F.explode(_cut("text", "before", "wanted")))
    return cut.select(*[F.col("piece.text").alias("text") if c == "text" else F.col(f"row.`{c}`")
                        for c in docs.columns if c != "slot"], F.col("piece.slot").alias("slot"))


def times_taken(documents: DataFrame, scheduled: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: how many of its words the schedule takes, repeats counted."""
    taken = scheduled.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
