"""Hub, link and satellite loaders.

Each loader is a pure DataFrame transform: given staging rows, the hubs it resolves
against and the target table as it stands, it returns only the rows to append. Loads are
therefore repeatable: running one twice, or after a partial write, appends nothing twice.

* Hubs keep one row per business key (its earliest timestamp) and append unseen keys.
* Links keep distinct id pairs whose ids both exist in their hubs and append unseen keys;
  unresolved pairs are reported separately instead of failing the load.
* Descriptive satellites append a snapshot per load: each distinct (key, attributes) row of
  staging, also one that an earlier load stored. So a value that comes back is the latest one
  again. Only rows that the same load has stored already are left out.
* The membership history satellite keeps every log row, repeats included, and appends the
  multiset difference against what is stored.

Scale notes: rows are dealt once by the key of their table, by which stored tables are
bucketed. Removing repeats, comparing with the stored rows and writing the buckets then need
no further shuffle. Link and hub keys are computed from the ids themselves, so no join is needed
for keys. Links and the history satellite leave out the ids that a hub lacks. These are few and
found first, so that no row is shuffled by user to be compared with a large hub.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key, link_key, stamp_audit_columns
from vaultline.specs import (L_USER_GROUP_ACTIVITY, HubSpec, LinkSpec, Run, SatelliteSpec,
                             vault_columns)


def _payload(table: str) -> list[str]:
    return [c for c in vault_columns(table) if c not in ("load_dt", "load_src")]


# ---------------------------------------------------------------- hubs

def hub_rows(staging: DataFrame, spec: HubSpec) -> DataFrame:
    """One row per distinct non-null business key, with its earliest non-null timestamp."""
    return (staging.where(F.col(spec.source_key).isNotNull())
            .select(hash_key(spec.source_key).alias(spec.hash_key), F.col(spec.source_key).alias(spec.business_key),
                    spec.timestamp)
            .repartition(spec.hash_key).groupBy(spec.hash_key, spec.business_key)
            .agg(F.min(spec.timestamp).alias(spec.timestamp)))


def new_hub_rows(staging: DataFrame, hub: DataFrame, spec: HubSpec, run: Run) -> DataFrame:
    """Hub rows whose business key the hub does not hold yet, stamped for this run."""
    fresh = hub_rows(staging, spec).join(hub.select(spec.hash_key), spec.hash_key, "left_anti")
    return stamp_audit_columns(fresh, run)


# ---------------------------------------------------------------- links

def checked_sides(spec: LinkSpec) -> list[tuple[HubSpec, str]]:
    """The hubs, with their column of the link source, that may lack an id of it.

    A hub loaded from the link's own source holds every id the source has.
    """
    return [(hub, column) for hub, column in ((spec.first, spec.first_column), (spec.second, spec.second_column))
            if hub.source != spec.source]


def unknown_ids(staging: DataFrame, hubs: dict[str, DataFrame], spec: LinkSpec) -> DataFrame:
    """(column, id) of the ids in a link source that their hub lacks.

    Hubs are best given without buckets, so that a small one is broadcast.
    """
    return reduce(DataFrame.unionByName, [
        staging.select(F.col(column).alias("id")).dropna().distinct()
        .join(hubs[hub.table].select(F.col(hub.business_key).alias("id")), "id", "left_anti")
        .select(F.lit(column).alias("column"), "id") for hub, column in checked_sides(spec)])


def mark_unknown(rows: DataFrame, unknown: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``rows`` with a column ``no_<column>`` for each of ``columns``: whether its id is in ``unknown``."""
    for column in columns:
        ids = unknown.where(F.col("column") == column).select(F.col("id").alias(column), F.lit(True).alias(f"no_{column}"))
        rows = rows.join(ids, column, "left").withColumn(f"no_{column}", F.col(f"no_{column}").isNotNull())
    return rows


def known_rows(rows: DataFrame, unknown: DataFrame, spec: LinkSpec) -> DataFrame:
    """Rows of a link source that have no id of ``unknown``."""
    for _, column in checked_sides(spec):
        rows = rows.join(unknown.where(F.col("column") == column).select(F.col("id").alias(column)), column, "left_anti")
    return rows


def link_rows(staging: DataFrame, unknown: DataFrame, spec: LinkSpec) -> DataFrame:
    """Link rows of every pair of ids that has none of the source's ``unknown_ids``."""
    pairs = known_rows(staging.select(spec.first_column, spec.second_column).dropna(), unknown, spec)
    hubs = pairs.select(hash_key(spec.first_column).alias("first"), hash_key(spec.second_column).alias("second"))
    keyed = hubs.select(hash_key("first", "second").alias(spec.hash_key), F.col("first").alias(spec.first.hash_key),
                        F.col("second").alias(spec.second.hash_key))
    return keyed.repartition(spec.hash_key).distinct().select(*spec.columns)


def new_link_rows(staging: DataFrame, unknown: DataFrame, link: DataFrame,
                  spec: LinkSpec, run: Run) -> DataFrame:
    fresh = link_rows(staging, unknown, spec).join(link.select(spec.hash_key), spec.hash_key, "left_anti")
    return stamp_audit_columns(fresh, run)


def unresolved_link_rows(staging: DataFrame, unknown: DataFrame, spec: LinkSpec) -> DataFrame:
    """Pairs a link load leaves out: (link, left_id, right_id, missing, rows)."""
    checked = [column for _, column in checked_sides(spec)]
    rows = mark_unknown(staging.select(spec.first_column, spec.second_column).dropna(), unknown, checked)
    no_first, no_second = (F.col(f"no_{c}") if c in checked else F.lit(False) for c in (spec.first_column, spec.second_column))
    missing = F.when(no_first & no_second, "both").when(no_first, "left").otherwise("right")
    return (rows.where(no_first | no_second)
            .groupBy(F.lit(spec.table).alias("link"), F.col(spec.first_column).alias("left_id"),
                     F.col(spec.second_column).alias("right_id"), missing.alias("missing"))
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- satellites

def satellite_rows(staging: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Distinct (key, attributes) versions; NULLs compare equal, text is kept as stored."""
    key = spec.parent.source_key
    return (staging.where(F.col(key).isNotNull())
            .select(hash_key(key).alias(spec.parent.hash_key), *spec.attributes)
            .repartition(spec.parent.hash_key).distinct())


def new_versions(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose (key, attributes) are not stored yet; attributes compare NULL-safely.

    The key is compared with plain equality (it is never NULL), so a stored side bucketed by
    the key can be joined without a shuffle when partial co-partitioning is allowed.
    """
    attrs = [c for c in rows.columns if c != key]
    new, old = rows.alias("new"), stored.select(*rows.columns).alias("old")
    cond = [F.col(f"new.{key}") == F.col(f"old.{key}")]
    cond += [F.col(f"new.{a}").eqNullSafe(F.col(f"old.{a}")) for a in attrs]
    return new.join(old, cond, "left_anti")


def new_satellite_rows(staging: DataFrame, this_load: DataFrame, spec: SatelliteSpec,
                       run: Run) -> DataFrame:
    """This run's snapshot, without the rows that ``this_load`` already holds of it."""
    fresh = new_versions(satellite_rows(staging, spec), this_load, spec.parent.hash_key)
    return stamp_audit_columns(fresh, run)


def admin_satellite_rows(l_admins: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Every admin link is an admin since its group's registration time."""
    groups = h_groups.select("hk_group_id", F.col("registration_dt").alias("admin_from"))
    return (l_admins.select("hk_l_admin_id", "hk_group_id").distinct()
            .join(groups, "hk_group_id", "left")
            .select(F.col("hk_l_admin_id").alias("hk_admin_id"),
                    F.lit(True).alias("is_admin"), "admin_from"))


def new_admin_satellite_rows(l_admins: DataFrame, h_groups: DataFrame, this_load: DataFrame,
                             run: Run) -> DataFrame:
    fresh = new_versions(admin_satellite_rows(l_admins, h_groups).distinct(), this_load, "hk_admin_id")
    return stamp_audit_columns(fresh, run)


def changed_snapshots(satellite: DataFrame) -> DataFrame:
    """``satellite`` without the snapshots of a key that say what the load before said of it.

    A key's rows in one load are its state, whatever their order; NULLs are equal and text is
    compared exactly. States are compared by their size and a 128-bit digest, so no key's rows are
    collected. Kept rows stay as they are. Everything is joined and grouped by the satellite's first
    column, by which it is bucketed, so its rows are not shuffled.
    """
    key, *attributes = satellite.columns[:-2]
    said = [*attributes, *[F.col(a).isNull() for a in attributes]]
    states = satellite.select(key, "load_dt", *attributes).distinct().groupBy(key, "load_dt").agg(F.struct(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*said)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), *said)).alias("b")).alias("state"))
    before = F.lag("state").over(Window.partitionBy(key).orderBy("load_dt"))
    changed = (states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
               .groupBy(key).agg(F.collect_list("load_dt").alias("changed")))  # at most one entry per load
    return satellite.join(changed, key).where(F.array_contains("changed", F.col("load_dt"))).select(*satellite.columns)


def auth_history_rows(group_log: DataFrame, unknown: DataFrame) -> DataFrame:
    """One row per log row of a known user in a known group, repeats kept, under its link key.

    ``unknown`` has the log's ``unknown_ids``.
    """
    return known_rows(group_log.dropna(subset=["group_id", "user_id"]), unknown, L_USER_GROUP_ACTIVITY).select(
        link_key("group_id", "user_id").alias("hk_l_user_group_activity"), "user_id_from", "event",
        F.col("datetime").alias("event_dt"))


def new_auth_history_rows(group_log: DataFrame, unknown: DataFrame, satellite: DataFrame, run: Run) -> DataFrame:
    """Log rows beyond those already stored, counting repeats (a multiset difference)."""
    fresh = multiset_difference(auth_history_rows(group_log, unknown), satellite.select(*_payload("s_auth_history")))
    return stamp_audit_columns(fresh, run)


def multiset_difference(rows: DataFrame, stored: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Copies of each distinct row of ``rows`` beyond those already in ``stored`` (NULLs equal).

    Both sides are counted together, dealt by their first column, by which the stored side is
    bucketed. Copies are made where their row was counted. Only those of a row that lacks more than
    ``chunk`` are made in parts of so many that are spread over tasks, so a row repeated a very
    large number of times never lands in a single task.
    """
    cols = rows.columns
    counted = (rows.repartition(cols[0]).withColumn("_n", F.lit(1))
               .unionByName(stored.select(*cols, F.lit(-1).alias("_n"))))
    missing = counted.groupBy(*cols).agg(F.sum("_n").alias("_missing")).where(F.col("_missing") > 0)
    few = missing.where(F.col("_missing") <= chunk)
    parts = missing.where(F.col("_missing") > chunk).select(*cols, "_missing", F.explode(F.sequence(
        F.lit(0), ((F.col("_missing") - 1) / F.lit(chunk)).cast("bigint"))).alias("_part"))
    spread = parts.repartition(*cols, "_part").withColumn(
        "_missing", F.least(F.lit(chunk), F.col("_missing") - F.col("_part") * F.lit(chunk))).drop("_part")

    def copies(of: DataFrame) -> DataFrame:
        return of.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_missing").cast("int"))).alias("_copy")).select(*cols)

    return copies(few).unionByName(copies(spread))
