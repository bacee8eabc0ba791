"""Graph jobs over membership invites and direct messages, as iterated DataFrame joins.

* Invite depth: breadth-first search from every group's roots along invite edges, one join
  per level; each level is anti-joined against what was reached, so cycles end the search.
* Contact components: the alternating large-star / small-star algorithm of Kiveris et al.
  (Connected Components in MapReduce and Beyond, SoCC 2014). Every round is a grouping
  and a join; the graph contracts into stars around each component's smallest id in
  O(log^2 n) rounds.

Loops cut their lineage with ``checkpoint()`` into the session's checkpoint folder, so a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADD_EVENT = "add"
CREATE_EVENT = "create"


def invite_edges(group_log: DataFrame) -> DataFrame:
    return (group_log.where((F.col("event") == ADD_EVENT) & F.col("user_id").isNotNull()
                            & F.col("user_id_from").isNotNull())
            .select("group_id", F.col("user_id_from").alias("src"), F.col("user_id").alias("dst")).distinct())


def invite_roots(group_log: DataFrame) -> DataFrame:
    root = (((F.col("event") == ADD_EVENT) & F.col("user_id_from").isNull()) | (F.col("event") == CREATE_EVENT))
    return group_log.where(root & F.col("user_id").isNotNull()).select("group_id", "user_id").distinct()


def invite_chain_depth(group_log: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(group_id, user_id, depth): fewest invite steps from a root of the same group."""
    edges = invite_edges(group_log).checkpoint()
    reached = invite_roots(group_log).withColumn("depth", F.lit(0).cast("bigint")).checkpoint()
    frontier = reached.select("group_id", "user_id")
    level = 0
    while True:
        level += 1
        step = (frontier.join(edges.withColumnRenamed("src", "user_id"), ["group_id", "user_id"])
                .select("group_id", F.col("dst").alias("user_id")).distinct()
                .join(reached.select("group_id", "user_id"), ["group_id", "user_id"], "left_anti")
                .checkpoint())
        if step.isEmpty():
            return reached
        reached = reached.unionByName(step.withColumn("depth", F.lit(level).cast("bigint")))
        if level % checkpoint_every == 0:
            reached = reached.checkpoint()
        frontier = step


def contact_edges(dialogs: DataFrame) -> DataFrame:
    """Undirected direct-message edges as (hi, lo) pairs of distinct user ids."""
    dm = dialogs.where(F.col("message_type").isNull() & F.col("message_from").isNotNull()
                       & F.col("message_to").isNotNull() & (F.col("message_from") != F.col("message_to")))
    return dm.select(F.greatest("message_from", "message_to").alias("hi"),
                     F.least("message_from", "message_to").alias("lo")).distinct()


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("v"), F.col("lo").alias("u")).unionByName(
        edges.select(F.col("lo").alias("v"), F.col("hi").alias("u")))


def _join_hot(many: DataFrame, one: DataFrame, key: str, spread: str, parts: int = 8) -> DataFrame:
    """Join ``many`` with the single row that ``one`` has per ``key``.

    The rows of one key are dealt over ``parts`` tasks by ``spread``, each with a copy of the
    single row, since the centre of a large component has a neighbour in every second row.
    """
    dealt = many.withColumn("_part", F.pmod(F.hash(spread), F.lit(parts)))
    copied = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copied, [key, "_part"]).drop("_part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of v to the smallest id around v."""
    nbr = _both_directions(edges)
    smallest = nbr.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    return (_join_hot(nbr.where(F.col("u") > F.col("v")), smallest, "v", "u")
            .select(F.col("u").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect v and its smaller neighbours to the smallest of them."""
    smaller = _both_directions(edges).where(F.col("u") < F.col("v"))
    smallest = smaller.groupBy("v").agg(F.min("u").alias("m"))
    spokes = smaller.join(smallest, "v").select(F.col("u").alias("x"), "m")
    centre = smallest.select(F.col("v").alias("x"), "m")
    return (spokes.unionByName(centre).where(F.col("x") != F.col("m"))
            .select(F.col("x").alias("hi"), F.col("m").alias("lo")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(user_id, component_id, component_size) for every node on an edge; the component id is
    the smallest id it is connected to."""
    current = edges.checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        # Both edge sets are distinct, so they are equal when neither has an edge the other lacks.
        unchanged = nxt.subtract(current).unionByName(current.subtract(nxt)).isEmpty()
        current = nxt
        if unchanged:
            break
    nodes = _both_directions(edges).select(F.col("v").alias("user_id")).distinct()
    star = current.select(F.col("hi").alias("user_id"), F.col("lo").alias("component_id"))
    labelled = (nodes.join(star, "user_id", "left")
                .select("user_id", F.coalesce("component_id", "user_id").alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return _join_hot(labelled, sizes, "component_id", "user_id").select("user_id", "component_id", "component_size")
