"""Graph reports: invitation depth per group and direct-message contact components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import graph
from vaultline.sinks.warehouse import shared_root
from vaultline.sources.extracts import read_extract


def invite_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, invitation steps between each reachable member and a member who joined uninvited."""
    shared_root(spark)
    return graph.invite_chain_depth(read_extract(spark, data_dir, "group_log"))


def dm_contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users connected through chains of direct messages, labelled by the smallest id among them."""
    shared_root(spark)
    return graph.connected_components(graph.contact_edges(read_extract(spark, data_dir, "dialogs")))
