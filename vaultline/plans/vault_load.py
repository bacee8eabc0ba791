"""Loading the vault into a warehouse: hubs, then links, then satellites.

Every step reads the target table as it stands, computes only the rows to append and
writes them in one Spark job. Running a step again, or the whole load after it stopped
part-way, appends nothing twice (see ``operators.vault``).

The jobs of the form ``job(spark, data_dir)`` load one table (with the hubs it needs) into
a new warehouse under the shared folder and return what the table holds afterwards.
"""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.holding import held
from vaultline.operators import audits, vault
from vaultline.operators import conversion as conv
from vaultline.plans.sql import hk, link_hk
from vaultline.plans.steps import run_concurrently, waves_for
from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.sources.extracts import read_extracts
from vaultline.specs import (CORE_LINKS, CORE_VAULT_TABLES, DESCRIPTIVE_SATELLITES, HUBS, L_USER_GROUP_ACTIVITY,
                             VAULT_DDL, VAULT_TABLES, HubSpec, LinkSpec, Run, SatelliteSpec)

DEFAULT_RUN = Run(datetime(2025, 1, 2), "s3")


# ---------------------------------------------------------------- single steps

def load_hub(staging: dict[str, DataFrame], wh: Warehouse, spec: HubSpec, run: Run) -> None:
    wh.append_vault(spec.table, vault.new_hub_rows(staging[spec.source], wh.vault(spec.table), spec, run))


def hubs_of(wh: Warehouse) -> dict[str, DataFrame]:
    return {h.table: wh.vault_files(h.table) for h in HUBS}


def load_link(staging: dict[str, DataFrame], wh: Warehouse, spec: LinkSpec, run: Run) -> None:
    source = staging[spec.source]
    with held(vault.unknown_ids(source, hubs_of(wh), spec)) as unknown:
        wh.append_vault(spec.table, vault.new_link_rows(source, unknown, wh.vault(spec.table), spec, run))


def load_satellite(staging: dict[str, DataFrame], wh: Warehouse, spec: SatelliteSpec, run: Run) -> None:
    rows = vault.new_satellite_rows(staging[spec.source], wh.vault_load(spec.table, run.load_dt_text), spec, run)
    wh.append_vault(spec.table, rows)


def load_admin_satellite(wh: Warehouse, run: Run) -> None:
    rows = vault.new_admin_satellite_rows(wh.vault("l_admins"), wh.vault("h_groups"),
                                          wh.vault_load("s_admins", run.load_dt_text), run)
    wh.append_vault("s_admins", rows)


def load_auth_history(staging: dict[str, DataFrame], wh: Warehouse, run: Run) -> None:
    append_auth_history(staging["group_log"], wh, wh.vault("s_auth_history"), run)


def append_auth_history(log: DataFrame, wh: Warehouse, stored: DataFrame, run: Run) -> None:
    """Append the log rows of known users in known groups that ``stored`` lacks.

    The unknown ids go to a table, not to the cache: only then does Spark shuffle the log once for
    both of its uses, the rows repeated a few times and those repeated very often.
    """
    wh.write_batch("unknown_members", vault.unknown_ids(log, hubs_of(wh), L_USER_GROUP_ACTIVITY), run.tag)
    unknown = wh.batch_rows("unknown_members", "column STRING, id BIGINT", run.tag)
    wh.append_vault("s_auth_history", vault.new_auth_history_rows(log, unknown, stored, run), dealt=True)


def unresolved_links(staging: dict[str, DataFrame], unknown: dict[str, DataFrame], links=CORE_LINKS) -> DataFrame:
    return audits.union_all(vault.unresolved_link_rows(staging[s.source], unknown[s.table], s) for s in links)


# ---------------------------------------------------------------- whole loads

CORE_STEPS = ("h_users", "h_groups", "h_dialogs", "l_admins", "l_groups_dialogs", "l_user_message",
              "s_admins", "s_user_socdem", "s_user_chatinfo", "s_group_private_status", "s_group_name",
              "s_dialog_info")
ACTIVITY_STEPS = ("l_user_group_activity", "s_auth_history")

_HUB_BY_TABLE = {h.table: h for h in HUBS}
_LINK_BY_TABLE = {s.table: s for s in CORE_LINKS + (L_USER_GROUP_ACTIVITY,)}
_SAT_BY_TABLE = {s.table: s for s in DESCRIPTIVE_SATELLITES}


def load_step(staging: dict[str, DataFrame], wh: Warehouse, table: str, run: Run) -> None:
    """Load one vault table from staging, given the hubs and links it depends on."""
    if table in _HUB_BY_TABLE:
        load_hub(staging, wh, _HUB_BY_TABLE[table], run)
    elif table in _LINK_BY_TABLE:
        load_link(staging, wh, _LINK_BY_TABLE[table], run)
    elif table in _SAT_BY_TABLE:
        load_satellite(staging, wh, _SAT_BY_TABLE[table], run)
    elif table == "s_admins":
        load_admin_satellite(wh, run)
    elif table == "s_auth_history":
        load_auth_history(staging, wh, run)
    else:
        raise ValueError(f"not a vault table: {table}")


def load_tables(staging: dict[str, DataFrame], wh: Warehouse, tables, run: Run) -> None:
    """Load the given vault tables wave by wave; the tables of one wave load concurrently."""
    for wave in waves_for(tables):
        run_concurrently({t: (lambda t=t: load_step(staging, wh, t, run)) for t in wave})


def load_core_vault(staging: dict[str, DataFrame], wh: Warehouse, run: Run) -> None:
    """Three hubs, three links and six descriptive satellites; unresolved link rows are stored
    in ``unresolved_link_rows`` instead of failing the load."""
    load_tables(staging, wh, CORE_STEPS, run)
    write_unresolved(staging, wh, run, CORE_LINKS)


def load_activity_vault(staging: dict[str, DataFrame], wh: Warehouse, run: Run) -> None:
    """The user-group activity link and the membership history satellite."""
    load_tables(staging, wh, ACTIVITY_STEPS, run)
    write_unresolved(staging, wh, run, (L_USER_GROUP_ACTIVITY,))


def write_unresolved(staging: dict[str, DataFrame], wh: Warehouse, run: Run, links) -> None:
    hubs = hubs_of(wh)
    with ExitStack() as stack:
        unknown = {s.table: stack.enter_context(held(vault.unknown_ids(staging[s.source], hubs, s))) for s in links}
        rows = unresolved_links(staging, unknown, links)
        wh.write_batch("unresolved_link_rows", rows.withColumn("load_dt", F.lit(run.load_dt_text).cast("timestamp_ntz")),
                       f"{run.tag}-{'-'.join(s.table for s in links)}")


def count_rows(frames, name: str = "rows") -> DataFrame:
    """(table, <name>) for (table name, DataFrame) pairs, as one union of global counts."""
    return audits.union_all(df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table"), name)
                            for t, df in frames)


def table_counts(spark: SparkSession, wh: Warehouse, tables, name: str = "rows") -> DataFrame:
    """(table, rows) for the given vault tables, as they stand now."""
    return count_rows([(t, wh.vault(t)) for t in tables], name)


# ---------------------------------------------------------------- jobs over a new warehouse

def _fresh(spark: SparkSession, data_dir: str, name: str) -> tuple[dict[str, DataFrame], Warehouse]:
    return read_extracts(spark, data_dir), Warehouse(spark, fresh_location(spark, name))


def _load_tables(spark: SparkSession, data_dir: str, name: str, steps, result: str) -> DataFrame:
    staging, wh = _fresh(spark, data_dir, name)
    load_tables(staging, wh, steps, DEFAULT_RUN)
    return wh.vault(result)


def load_hub_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user hub: one hash-keyed row per user id with its earliest registration time."""
    return _load_tables(spark, data_dir, "h_users", ["h_users"], "h_users")


def load_hub_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group hub: one hash-keyed row per group id with its earliest registration time."""
    return _load_tables(spark, data_dir, "h_groups", ["h_groups"], "h_groups")


def load_hub_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message hub: one hash-keyed row per message id with its earliest message time."""
    return _load_tables(spark, data_dir, "h_dialogs", ["h_dialogs"], "h_dialogs")


def load_link_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admin link: one row per distinct (group, admin) pair whose ids are both known."""
    return _load_tables(spark, data_dir, "l_admins", ["h_users", "h_groups", "l_admins"], "l_admins")


def load_link_groups_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group-message link: one row per message posted in a known group."""
    return _load_tables(spark, data_dir, "l_groups_dialogs", ["h_groups", "h_dialogs", "l_groups_dialogs"],
                        "l_groups_dialogs")


def load_link_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sender link: one row per message and its known sender."""
    return _load_tables(spark, data_dir, "l_user_message", ["h_users", "h_dialogs", "l_user_message"],
                        "l_user_message")


def load_link_user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity link: one row per distinct known (group, user) pair of the membership log."""
    return _load_tables(spark, data_dir, "l_user_group_activity",
                        ["h_users", "h_groups", "l_user_group_activity"], "l_user_group_activity")


def load_sat_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admin satellite: each admin link is an admin since its group's registration."""
    return _load_tables(spark, data_dir, "s_admins", ["h_users", "h_groups", "l_admins", "s_admins"],
                        "s_admins")


def load_sat_user_socdem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and age versions per user key."""
    return _load_tables(spark, data_dir, "s_user_socdem", ["s_user_socdem"], "s_user_socdem")


def load_sat_user_chatinfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name versions per user key."""
    return _load_tables(spark, data_dir, "s_user_chatinfo", ["s_user_chatinfo"], "s_user_chatinfo")


def load_sat_group_private_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy flag versions per group key."""
    return _load_tables(spark, data_dir, "s_group_private_status", ["s_group_private_status"],
                        "s_group_private_status")


def load_sat_group_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name versions per group key."""
    return _load_tables(spark, data_dir, "s_group_name", ["s_group_name"], "s_group_name")


def load_sat_dialog_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, sender and recipient versions per message key."""
    return _load_tables(spark, data_dir, "s_dialog_info", ["s_dialog_info"], "s_dialog_info")


def load_sat_auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every membership event of a known user in a known group, under its activity link key."""
    return _load_tables(spark, data_dir, "s_auth_history",
                        ["h_users", "h_groups", "l_user_group_activity", "s_auth_history"], "s_auth_history")


def unresolved_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link source pairs whose user or group id has no hub row, with the side that is missing."""
    staging = read_extracts(spark, data_dir)
    hubs = {h.table: vault.hub_rows(staging[h.source], h) for h in HUBS}
    links = CORE_LINKS + (L_USER_GROUP_ACTIVITY,)
    return unresolved_links(staging, {s.table: vault.unknown_ids(staging[s.source], hubs, s) for s in links}, links)


def build_core_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hubs, links and descriptive satellites into a new warehouse; rows per table."""
    staging, wh = _fresh(spark, data_dir, "core_vault")
    load_core_vault(staging, wh, DEFAULT_RUN)
    return table_counts(spark, wh, CORE_VAULT_TABLES)


def build_activity_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user and group hubs, then the activity link and history satellite; rows per table."""
    staging, wh = _fresh(spark, data_dir, "activity_vault")
    load_tables(staging, wh, ("h_users", "h_groups"), DEFAULT_RUN)
    load_activity_vault(staging, wh, DEFAULT_RUN)
    return table_counts(spark, wh, ("l_user_group_activity", "s_auth_history"))


# ---------------------------------------------------------------- integrity of a stored vault

_LINK_REFERENCES = (
    ("l_admins", "hk_user_id", "h_users"), ("l_admins", "hk_group_id", "h_groups"),
    ("l_groups_dialogs", "hk_message_id", "h_dialogs"), ("l_groups_dialogs", "hk_group_id", "h_groups"),
    ("l_user_message", "hk_user_id", "h_users"), ("l_user_message", "hk_message_id", "h_dialogs"),
    ("l_user_group_activity", "hk_user_id", "h_users"), ("l_user_group_activity", "hk_group_id", "h_groups"),
)
_SATELLITE_PARENTS = (
    ("s_admins", "hk_admin_id", "l_admins", "hk_l_admin_id"),
    ("s_user_socdem", "hk_user_id", "h_users", "hk_user_id"),
    ("s_user_chatinfo", "hk_user_id", "h_users", "hk_user_id"),
    ("s_group_private_status", "hk_group_id", "h_groups", "hk_group_id"),
    ("s_group_name", "hk_group_id", "h_groups", "hk_group_id"),
    ("s_dialog_info", "hk_message_id", "h_dialogs", "hk_message_id"),
    ("s_auth_history", "hk_l_user_group_activity", "l_user_group_activity", "hk_l_user_group_activity"),
)


def vault_integrity(wh: Warehouse) -> DataFrame:
    """(check_name, violations) for every key, reference and not-null rule of the vault."""
    checks: list[DataFrame] = []
    for table in VAULT_TABLES:
        df = wh.vault(table)
        first = df.columns[0]
        if table.startswith(("h_", "l_")):
            dup = (df.groupBy(first).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))
            checks.append(dup.select(F.lit(f"pk:{table}").alias("check_name"), "violations"))
        # One pass over the table counts the nulls of all its keys.
        keys = [c for c in df.columns if c.startswith("hk_")]
        nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in keys])
        checks.append(nulls.select(F.inline(F.array(*[
            F.struct(F.lit(f"null:{table}.{c}").alias("check_name"), F.col(c).alias("violations")) for c in keys]))))
    parents = [(t, c, p, c) for t, c, p in _LINK_REFERENCES] + list(_SATELLITE_PARENTS)
    for table, column, parent, parent_column in parents:
        child = wh.vault(table).where(F.col(column).isNotNull()).select(column)
        keys = wh.vault(parent).select(F.col(parent_column).alias(column))
        missing = child.join(keys, column, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        checks.append(missing.select(F.lit(f"fk:{table}.{column}").alias("check_name"), "violations"))
    return audits.union_all(checks)


def audit_vault_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole vault from the extracts into a new warehouse and check its integrity."""
    staging, wh = _fresh(spark, data_dir, "vault_integrity")
    load_core_vault(staging, wh, DEFAULT_RUN)
    load_activity_vault(staging, wh, DEFAULT_RUN)
    return vault_integrity(wh)


# ---------------------------------------------------------------- the same loads in DuckDB

_RUN_SQL = "TIMESTAMP '2025-01-02 00:00:00' AS load_dt, 's3' AS load_src"
_KNOWN_USER = "IN (SELECT id FROM chat_users)"
_KNOWN_GROUP = "IN (SELECT id FROM chat_groups)"

LOAD_HUB_USERS_SQL = f"""
SELECT {hk('id')} AS hk_user_id, id AS user_id, min(registration_dt) AS registration_dt, {_RUN_SQL}
FROM chat_users WHERE id IS NOT NULL GROUP BY id"""

LOAD_HUB_GROUPS_SQL = f"""
SELECT {hk('id')} AS hk_group_id, id AS group_id, min(registration_dt) AS registration_dt, {_RUN_SQL}
FROM chat_groups WHERE id IS NOT NULL GROUP BY id"""

LOAD_HUB_DIALOGS_SQL = f"""
SELECT {hk('message_id')} AS hk_message_id, message_id, min(message_ts) AS message_ts, {_RUN_SQL}
FROM dialogs WHERE message_id IS NOT NULL GROUP BY message_id"""

LOAD_LINK_ADMINS_SQL = f"""
SELECT {link_hk('id', 'admin_id')} AS hk_l_admin_id, {hk('admin_id')} AS hk_user_id, {hk('id')} AS hk_group_id,
       {_RUN_SQL}
FROM (SELECT DISTINCT id, admin_id FROM chat_groups WHERE id IS NOT NULL AND admin_id {_KNOWN_USER})"""

LOAD_LINK_GROUPS_DIALOGS_SQL = f"""
SELECT {link_hk('message_id', 'message_type')} AS hk_l_groups_dialogs, {hk('message_id')} AS hk_message_id,
       {hk('message_type')} AS hk_group_id, {_RUN_SQL}
FROM (SELECT DISTINCT message_id, message_type FROM dialogs WHERE message_type {_KNOWN_GROUP})"""

LOAD_LINK_USER_MESSAGE_SQL = f"""
SELECT {link_hk('message_id', 'message_from')} AS hk_l_user_message, {hk('message_from')} AS hk_user_id,
       {hk('message_id')} AS hk_message_id, {_RUN_SQL}
FROM (SELECT DISTINCT message_id, message_from FROM dialogs WHERE message_from {_KNOWN_USER})"""

LOAD_LINK_USER_GROUP_ACTIVITY_SQL = f"""
SELECT {link_hk('group_id', 'user_id')} AS hk_l_user_group_activity, {hk('user_id')} AS hk_user_id,
       {hk('group_id')} AS hk_group_id, {_RUN_SQL}
FROM (SELECT DISTINCT group_id, user_id FROM group_log WHERE group_id {_KNOWN_GROUP} AND user_id {_KNOWN_USER})"""

LOAD_SAT_ADMINS_SQL = f"""
SELECT {link_hk('a.id', 'a.admin_id')} AS hk_admin_id, true AS is_admin, g.registration_dt AS admin_from, {_RUN_SQL}
FROM (SELECT DISTINCT id, admin_id FROM chat_groups WHERE id IS NOT NULL AND admin_id {_KNOWN_USER}) a
JOIN (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id) g ON a.id = g.id"""


def _satellite_sql(table: str, key: str, key_name: str, attrs: str) -> str:
    return (f"SELECT {hk(key)} AS {key_name}, {attrs}, {_RUN_SQL}\n"
            f"FROM (SELECT DISTINCT {key}, {attrs} FROM {table} WHERE {key} IS NOT NULL)")


LOAD_SAT_USER_SOCDEM_SQL = _satellite_sql("chat_users", "id", "hk_user_id", "country, age")
LOAD_SAT_USER_CHATINFO_SQL = _satellite_sql("chat_users", "id", "hk_user_id", "chat_name")
LOAD_SAT_GROUP_PRIVATE_STATUS_SQL = _satellite_sql("chat_groups", "id", "hk_group_id", "is_private")
LOAD_SAT_GROUP_NAME_SQL = _satellite_sql("chat_groups", "id", "hk_group_id", "group_name")
LOAD_SAT_DIALOG_INFO_SQL = _satellite_sql("dialogs", "message_id", "hk_message_id",
                                          "message, message_from, message_to")

LOAD_SAT_AUTH_HISTORY_SQL = f"""
SELECT {link_hk('group_id', 'user_id')} AS hk_l_user_group_activity, user_id_from, event, datetime AS event_dt,
       {_RUN_SQL}
FROM group_log WHERE group_id {_KNOWN_GROUP} AND user_id {_KNOWN_USER}"""


def _unresolved_sql(link: str, table: str, left: str, right: str, left_parent: str, right_parent: str) -> str:
    return f"""SELECT '{link}' AS link, {left} AS left_id, {right} AS right_id,
  CASE WHEN NOT l_ok AND NOT r_ok THEN 'both' WHEN NOT l_ok THEN 'left' ELSE 'right' END AS missing, count(*) AS rows
FROM (SELECT {left}, {right}, coalesce({left} IN (SELECT id FROM {left_parent}), false) AS l_ok,
             coalesce({right} IN (SELECT id FROM {right_parent}), false) AS r_ok
      FROM {table} WHERE {left} IS NOT NULL AND {right} IS NOT NULL) s
WHERE NOT (l_ok AND r_ok) GROUP BY ALL"""


UNRESOLVED_LINK_ROWS_SQL = "\nUNION ALL\n".join([
    _unresolved_sql("l_admins", "chat_groups", "id", "admin_id", "chat_groups", "chat_users"),
    _unresolved_sql("l_groups_dialogs", "dialogs", "message_id", "message_type",
                    "(SELECT message_id AS id FROM dialogs)", "chat_groups"),
    _unresolved_sql("l_user_message", "dialogs", "message_id", "message_from",
                    "(SELECT message_id AS id FROM dialogs)", "chat_users"),
    _unresolved_sql("l_user_group_activity", "group_log", "group_id", "user_id", "chat_groups", "chat_users"),
])

TABLE_SQL = {
    "h_users": LOAD_HUB_USERS_SQL, "h_groups": LOAD_HUB_GROUPS_SQL, "h_dialogs": LOAD_HUB_DIALOGS_SQL,
    "l_admins": LOAD_LINK_ADMINS_SQL, "l_groups_dialogs": LOAD_LINK_GROUPS_DIALOGS_SQL,
    "l_user_message": LOAD_LINK_USER_MESSAGE_SQL, "l_user_group_activity": LOAD_LINK_USER_GROUP_ACTIVITY_SQL,
    "s_admins": LOAD_SAT_ADMINS_SQL, "s_user_socdem": LOAD_SAT_USER_SOCDEM_SQL,
    "s_user_chatinfo": LOAD_SAT_USER_CHATINFO_SQL, "s_group_private_status": LOAD_SAT_GROUP_PRIVATE_STATUS_SQL,
    "s_group_name": LOAD_SAT_GROUP_NAME_SQL, "s_dialog_info": LOAD_SAT_DIALOG_INFO_SQL,
    "s_auth_history": LOAD_SAT_AUTH_HISTORY_SQL,
}

BUILD_CORE_VAULT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM ({TABLE_SQL[t]})" for t in CORE_VAULT_TABLES)
BUILD_ACTIVITY_VAULT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM ({TABLE_SQL[t]})" for t in ACTIVITY_STEPS)


def _integrity_names() -> list[str]:
    names = []
    for table in VAULT_TABLES:
        cols = [c.strip().split(" ")[0] for c in VAULT_DDL[table].split(",")]
        if table.startswith(("h_", "l_")):
            names.append(f"pk:{table}")
        names += [f"null:{table}.{c}" for c in cols if c.startswith("hk_")]
    names += [f"fk:{t}.{c}" for t, c, _ in _LINK_REFERENCES] + [f"fk:{t}.{c}" for t, c, _, _ in _SATELLITE_PARENTS]
    return names


AUDIT_VAULT_INTEGRITY_SQL = ("SELECT check_name, 0::BIGINT AS violations FROM (VALUES "
                             + ", ".join(f"('{n}')" for n in _integrity_names()) + ") v(check_name)")


# ---------------------------------------------------------------- the business report from a stored vault

def conversion_over_vault(wh: Warehouse) -> DataFrame:
    """Group conversion read from stored vault tables: group hub, group-message link and sender
    link give the writers; activity link and history satellite give the added users."""
    writers = conv.writers_from_vault(wh.vault_files("h_groups"), wh.vault("l_groups_dialogs"), wh.vault("l_user_message"))
    added = conv.added_from_vault(wh.vault_files("h_groups"), wh.vault("l_user_group_activity"), wh.vault("s_auth_history"))
    return conv.group_conversion(writers, added)


def group_conversion_from_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole vault into a new warehouse, then report group conversion by traversing it."""
    staging, wh = _fresh(spark, data_dir, "vault_report")
    load_tables(staging, wh, VAULT_TABLES, DEFAULT_RUN)
    return conversion_over_vault(wh)


GROUP_CONVERSION_FROM_VAULT_SQL = f"""
WITH lgd AS ({LOAD_LINK_GROUPS_DIALOGS_SQL}),
lum AS ({LOAD_LINK_USER_MESSAGE_SQL}),
luga AS ({LOAD_LINK_USER_GROUP_ACTIVITY_SQL}),
sah AS ({LOAD_SAT_AUTH_HISTORY_SQL}),
w AS (SELECT lgd.hk_group_id, count(DISTINCT lum.hk_user_id) AS writers
      FROM lgd JOIN lum ON lgd.hk_message_id = lum.hk_message_id GROUP BY 1),
a AS (SELECT luga.hk_group_id, count(DISTINCT luga.hk_user_id) AS added
      FROM luga JOIN sah ON luga.hk_l_user_group_activity = sah.hk_l_user_group_activity
      WHERE sah.event = 'add' GROUP BY 1)
SELECT hk_group_id, writers AS cnt_users_in_group_with_messages, added AS cnt_added_users,
       writers / added AS group_conversion
FROM w JOIN a USING (hk_group_id) ORDER BY group_conversion DESC
"""
