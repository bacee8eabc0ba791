"""The prefix tree of all conversations, and what sharing their beginnings saves.

A node is a sequence of first turns that some conversation has; conversations that begin with it
are its members. Turns are placed in positional columns, ``width`` to a row, and one ROLLUP over
these columns counts the prefixes of every length at once. A longer conversation continues in
further rows, which are grouped under the node where the row before them ended, so conversations
of any length take one pass.

Every turn has an id made of its role, text and position, and a node is known by the XOR of the
ids on its path. So its parent is that without its last turn's id, and no path is ever spelled
out. Ids and nodes have 128 bits.

What lies below a node is added up over its members: each counts the part of its own path below
the node, once for itself, and once less where it is the smallest member and so stands for the
node. That takes a second ROLLUP, and no walk through the tree.

Turns are ordered by number, those without one first, and equal numbers by a hash of role and
text. Null roles and texts are empty; rows without a conversation are left out. Repeated rows are
turns of their own. No conversations give no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import stored

STRETCH = 1 << 12  # turn numbers are ordered in stretches, so no task orders a whole conversation
IDS_A_ROW = 1 << 10
NOTHING = hashlib.sha256().hexdigest()


def numbered(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` (conv_id, turn, ...) with ``position``: their place in their conversation, from 1."""
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 60))
    placed = turns.withColumn("stretch", stretch)
    counts = placed.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    before = counts.select("conv_id", "stretch", (F.sum("n").over(
        Window.partitionBy("conv_id").orderBy("stretch")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), *ties))
    return (placed.withColumn("inside", inside).join(before, ["conv_id", "stretch"])
            .withColumn("position", F.col("before") + F.col("inside")).drop("stretch", "before", "inside"))


def turn_ids(turns: DataFrame) -> DataFrame:
    """(conv_id, position, a, b, chars): each turn's 128-bit id in two halves, and its length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"),
        F.char_length(text).cast("bigint").alias("chars"))
    return numbered(said, "a", "b").select(
        "conv_id", "position", *[F.xxhash64("position", half).alias(half) for half in "ab"], "chars")


def in_rows(ids: DataFrame, width: int) -> DataFrame:
    """One row per conversation and ``width`` of its turns.

    ``t1`` and so on are the turns, ``after1`` and so on the characters from that turn to the
    conversation's end, ``a`` and ``b`` the node before the first of them.
    """
    slots = ids.withColumn("block", F.floor((F.col("position") - 1) / width))
    rows = slots.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("position", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(total: Column) -> Column:
        return F.coalesce(total.over(before), F.lit(0))

    placed = rows.select("conv_id", "block", "turns", so_far(F.bit_xor("a")).alias("a"), so_far(F.bit_xor("b")).alias("b"),
                         (F.sum("chars").over(whole) - so_far(F.sum("chars"))).alias("left"))
    turn = [F.try_element_at("turns", F.lit(i + 1)) for i in range(width)]
    said = [F.coalesce(t["chars"], F.lit(0)) for t in turn]
    return placed.select(
        "conv_id", "block", "a", "b",
        *[F.when(t.isNotNull(), F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars"))).alias(f"t{i + 1}")
          for i, t in enumerate(turn)],
        *[(F.col("left") - sum(said[:i], F.lit(0))).alias(f"after{i + 1}") for i in range(width)])


def rolled_up(rows: DataFrame, width: int, totals: str) -> DataFrame:
    """``totals`` for every node below the root, with its depth, its key (a, b), and ``last``, its last turn.

    ``{level}`` in ``totals`` stands for the number of the node's last column.
    """
    turns = [f"t{i + 1}" for i in range(width)]
    level = f"{width} - bit_count(grouping_id())"
    last = f"element_at(array({', '.join(turns)}), greatest({level}, 1))"
    key = [" ^ ".join([half, *[f"coalesce({t}.{half}, 0)" for t in turns]]) + f" AS {half}" for half in "ab"]
    nodes = rows.sparkSession.sql(
        f"SELECT block * {width} + {level} AS depth, {level} AS level, {last} AS last, {', '.join(key)}, {totals} "
        f"FROM {{rows}} GROUP BY block, a, b, ROLLUP ({', '.join(turns)})", rows=rows)
    # A conversation that ends inside its row also counts under the empty columns after its end.
    return nodes.where("level > 0 AND last IS NOT NULL")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids; its rows follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_batch(done)
    yield _digest_batch([(*node, digest.hexdigest())] if node else [])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["a", "b", "ends_sha256"])


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """Per node (a, b), the SHA-256 of the ids, joined by commas, of the conversations that end there.

    Ids are joined in short rows first; a node's rows then pass through one task one at a time,
    as a digest has to be taken in order.
    """
    rows = ends.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_A_ROW).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (rows.repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInArrow(_digests, "a BIGINT, b BIGINT, ends_sha256 STRING"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (conv_id, turn, role, text), the root included.

    A node is named by its smallest member ``conv_id`` and its ``depth``; ``parent_conv_id``
    names its parent. ``n_convs`` are its members, ``n_children`` its children, ``n_leaves`` the
    childless nodes from it down. ``saved_tokens`` counts, from it down, the characters that each
    turn has beyond the one time it needs to be written. ``ends_sha256`` is the digest of the ids
    of those members that end with it. ``conversations`` (conv_id) adds those without any turn.
    """
    ids = stored(turn_ids(turns), "turn-ids")
    rows = stored(in_rows(ids, width), "turns-in-rows")
    ends = ids.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).alias("a"), F.lit(0).alias("b"))
        ends = ends.unionByName(silent.distinct().join(ends, "conv_id", "left_anti"))

    counted = rolled_up(rows, width, "min(conv_id) AS conv_id, count(*) AS n_convs")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(None).cast("bigint").alias("up_a"),
        F.lit(None).cast("bigint").alias("up_b"), F.lit(0).alias("chars"), "conv_id", "n_convs")
    nodes = stored(counted.select(
        "depth", "a", "b", F.col("a").bitwiseXOR(F.col("last.a")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("last.b")).alias("up_b"), F.col("last.chars").alias("chars"), "conv_id", "n_convs")
        .unionByName(root), "trie-nodes")

    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(children, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
                    .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-links")

    # The nodes that a conversation stands for are the last ones of its path, its own leaf included.
    own = linked.groupBy("conv_id").agg(F.sum("chars").alias("own_chars"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    after = [f"sum(after{i + 1} - least(after{i + 1}, own_chars))" for i in range(width)]
    below = rolled_up(rows.join(own, "conv_id", "left").fillna(0, ["own_chars", "leaves"]), width,
                      f"sum(leaves) AS n_leaves, array({', '.join(after)}) AS saved").select(
        "a", "b", "n_leaves", F.element_at("saved", F.col("level").cast("int")).alias("saved_tokens"))
    whole = linked.agg(F.count_if(F.col("n_children") == 0).alias("n_leaves"),
                       F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("chars")), F.lit(0)).alias("saved_tokens"))
    sums = below.unionByName(whole.select(F.lit(0).alias("a"), F.lit(0).alias("b"), "n_leaves", "saved_tokens"))
    return (linked.join(sums, ["a", "b"]).join(digests_of_ends(ends), ["a", "b"], "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
                    F.col("n_children").cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
