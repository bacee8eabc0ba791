"""Translate a vault with foreign keys into this library's keys.

Keys follow from the business ids, which the old hubs hold, so the old tables are all it takes.
Each key column is joined with a table of old and new keys: a hub's own, or for a link's satellite
that of the link. Rows whose key no hub or link has cannot be translated and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.specs import DESCRIPTIVE_SATELLITES, HUBS, L_ADMINS, L_USER_GROUP_ACTIVITY, LINKS, vault_columns

LINK_SATELLITES = {"s_admins": L_ADMINS, "s_auth_history": L_USER_GROUP_ACTIVITY}


def translate_keys(old: dict[str, DataFrame], swapped: tuple[str, ...] = ("l_user_message",)) -> dict[str, DataFrame]:
    """The fourteen tables of ``old`` with new keys; links in ``swapped`` hold their two hub keys in each other's column."""
    keys = {h.hash_key: old[h.table].select(F.col(h.hash_key).alias("old_key"), hash_key(h.business_key).alias("new_key"))
            for h in HUBS}

    def rekeyed(rows: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
        return (rows.withColumnRenamed(column, "old_key").join(pairs, "old_key")
                .drop("old_key").withColumnRenamed("new_key", column))

    new = {h.table: old[h.table].withColumn(h.hash_key, hash_key(h.business_key)) for h in HUBS}
    links = {}
    for link in LINKS:
        first, second = link.first.hash_key, link.second.hash_key
        rows = old[link.table].withColumnRenamed(link.hash_key, "old_link")
        if link.table in swapped:
            rows = rows.select("old_link", F.col(first).alias(second), F.col(second).alias(first), "load_dt", "load_src")
        rows = rekeyed(rekeyed(rows, first, keys[first]), second, keys[second])
        new[link.table] = rows.withColumn(link.hash_key, hash_key(first, second))
        links[link.table] = new[link.table].select(F.col("old_link").alias("old_key"), F.col(link.hash_key).alias("new_key"))
    for satellite in DESCRIPTIVE_SATELLITES:
        key = satellite.parent.hash_key
        new[satellite.table] = rekeyed(old[satellite.table], key, keys[key])
    for table, link in LINK_SATELLITES.items():
        new[table] = rekeyed(old[table], vault_columns(table)[0], links[link.table])
    return {table: rows.select(*vault_columns(table)) for table, rows in new.items()}
