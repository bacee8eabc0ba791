"""Declared tables: staging extracts, their landing files and the vault.

Every staging table is bound by position to a landing CSV file of the same entity.
The vault holds three hubs, four links and seven satellites; every vault table ends
with the audit columns ``load_dt`` and ``load_src``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Field:
    """A staging column: name, kind (bigint, timestamp, boolean or string) and byte limit."""

    name: str
    kind: str
    max_bytes: int | None = None

    @property
    def spark_type(self) -> str:
        return {"bigint": "BIGINT", "timestamp": "TIMESTAMP_NTZ",
                "boolean": "BOOLEAN", "string": "STRING"}[self.kind]


@dataclass(frozen=True)
class StagingTable:
    """A staging table, the extract that delivers it, and its positional columns."""

    name: str
    extract: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.spark_type}" for f in self.fields)


# Staging tables in file column order, with the declared varchar limits (UTF-8 bytes).
USERS = StagingTable("users", "chat_users", (
    Field("id", "bigint"),
    Field("chat_name", "string", 200),
    Field("registration_dt", "timestamp"),
    Field("country", "string", 200),
    Field("age", "bigint"),
))
GROUPS = StagingTable("groups", "chat_groups", (
    Field("id", "bigint"),
    Field("admin_id", "bigint"),
    Field("group_name", "string", 100),
    Field("registration_dt", "timestamp"),
    Field("is_private", "boolean"),
))
DIALOGS = StagingTable("dialogs", "dialogs", (
    Field("message_id", "bigint"),
    Field("message_ts", "timestamp"),
    Field("message_from", "bigint"),
    Field("message_to", "bigint"),
    Field("message", "string", 1000),
    Field("message_type", "bigint"),
))
GROUP_LOG = StagingTable("group_log", "group_log", (
    Field("group_id", "bigint"),
    Field("user_id", "bigint"),
    Field("user_id_from", "bigint"),
    Field("event", "string", 100),
    Field("datetime", "timestamp"),
))

STAGING: dict[str, StagingTable] = {t.name: t for t in (USERS, GROUPS, DIALOGS, GROUP_LOG)}

REJECT_DDL = "file STRING, line_no BIGINT, raw_line STRING, reason STRING"


@dataclass(frozen=True)
class Run:
    """Parameters shared by every table written in one load: when and from where."""

    load_dt: datetime
    load_src: str = "s3"

    @property
    def load_dt_text(self) -> str:
        return self.load_dt.strftime("%Y-%m-%d %H:%M:%S.%f")

    @property
    def tag(self) -> str:
        """A file-name safe identifier of the run, used for batch partitions and markers."""
        return self.load_dt.strftime("%Y%m%dT%H%M%S%f")


@dataclass(frozen=True)
class HubSpec:
    table: str
    hash_key: str
    business_key: str
    source: str
    source_key: str
    timestamp: str


@dataclass(frozen=True)
class LinkSpec:
    """A link between two hubs; the link key hashes the hub keys in (first, second) order."""

    table: str
    hash_key: str
    source: str
    first: HubSpec
    first_column: str
    second: HubSpec
    second_column: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class SatelliteSpec:
    """A descriptive satellite: attributes of a hub's business key, one row per version."""

    table: str
    parent: HubSpec
    source: str
    attributes: tuple[str, ...]


H_USERS = HubSpec("h_users", "hk_user_id", "user_id", "users", "id", "registration_dt")
H_GROUPS = HubSpec("h_groups", "hk_group_id", "group_id", "groups", "id", "registration_dt")
H_DIALOGS = HubSpec("h_dialogs", "hk_message_id", "message_id", "dialogs", "message_id", "message_ts")
HUBS = (H_USERS, H_GROUPS, H_DIALOGS)

L_ADMINS = LinkSpec("l_admins", "hk_l_admin_id", "groups", H_GROUPS, "id", H_USERS, "admin_id",
                    ("hk_l_admin_id", "hk_user_id", "hk_group_id"))
L_GROUPS_DIALOGS = LinkSpec("l_groups_dialogs", "hk_l_groups_dialogs", "dialogs",
                            H_DIALOGS, "message_id", H_GROUPS, "message_type",
                            ("hk_l_groups_dialogs", "hk_message_id", "hk_group_id"))
L_USER_MESSAGE = LinkSpec("l_user_message", "hk_l_user_message", "dialogs",
                          H_DIALOGS, "message_id", H_USERS, "message_from",
                          ("hk_l_user_message", "hk_user_id", "hk_message_id"))
L_USER_GROUP_ACTIVITY = LinkSpec("l_user_group_activity", "hk_l_user_group_activity", "group_log",
                                 H_GROUPS, "group_id", H_USERS, "user_id",
                                 ("hk_l_user_group_activity", "hk_user_id", "hk_group_id"))
CORE_LINKS = (L_ADMINS, L_GROUPS_DIALOGS, L_USER_MESSAGE)
LINKS = CORE_LINKS + (L_USER_GROUP_ACTIVITY,)

S_USER_SOCDEM = SatelliteSpec("s_user_socdem", H_USERS, "users", ("country", "age"))
S_USER_CHATINFO = SatelliteSpec("s_user_chatinfo", H_USERS, "users", ("chat_name",))
S_GROUP_PRIVATE_STATUS = SatelliteSpec("s_group_private_status", H_GROUPS, "groups", ("is_private",))
S_GROUP_NAME = SatelliteSpec("s_group_name", H_GROUPS, "groups", ("group_name",))
S_DIALOG_INFO = SatelliteSpec("s_dialog_info", H_DIALOGS, "dialogs",
                              ("message", "message_from", "message_to"))
DESCRIPTIVE_SATELLITES = (S_USER_SOCDEM, S_USER_CHATINFO, S_GROUP_PRIVATE_STATUS,
                          S_GROUP_NAME, S_DIALOG_INFO)

AUDIT_DDL = "load_dt TIMESTAMP_NTZ, load_src STRING"

# Schemas of the fourteen vault tables, audit columns last.
VAULT_DDL: dict[str, str] = {
    "h_users": "hk_user_id BIGINT, user_id BIGINT, registration_dt TIMESTAMP_NTZ",
    "h_groups": "hk_group_id BIGINT, group_id BIGINT, registration_dt TIMESTAMP_NTZ",
    "h_dialogs": "hk_message_id BIGINT, message_id BIGINT, message_ts TIMESTAMP_NTZ",
    "l_admins": "hk_l_admin_id BIGINT, hk_user_id BIGINT, hk_group_id BIGINT",
    "l_groups_dialogs": "hk_l_groups_dialogs BIGINT, hk_message_id BIGINT, hk_group_id BIGINT",
    "l_user_message": "hk_l_user_message BIGINT, hk_user_id BIGINT, hk_message_id BIGINT",
    "l_user_group_activity": "hk_l_user_group_activity BIGINT, hk_user_id BIGINT, hk_group_id BIGINT",
    "s_admins": "hk_admin_id BIGINT, is_admin BOOLEAN, admin_from TIMESTAMP_NTZ",
    "s_user_socdem": "hk_user_id BIGINT, country STRING, age BIGINT",
    "s_user_chatinfo": "hk_user_id BIGINT, chat_name STRING",
    "s_group_private_status": "hk_group_id BIGINT, is_private BOOLEAN",
    "s_group_name": "hk_group_id BIGINT, group_name STRING",
    "s_dialog_info": "hk_message_id BIGINT, message STRING, message_from BIGINT, message_to BIGINT",
    "s_auth_history": "hk_l_user_group_activity BIGINT, user_id_from BIGINT, event STRING, event_dt TIMESTAMP_NTZ",
}
CORE_VAULT_TABLES = ("h_users", "h_groups", "h_dialogs", "l_admins", "l_groups_dialogs",
                     "l_user_message", "s_admins", "s_user_socdem", "s_user_chatinfo",
                     "s_group_private_status", "s_group_name", "s_dialog_info")
ACTIVITY_VAULT_TABLES = ("l_user_group_activity", "s_auth_history")
VAULT_TABLES = CORE_VAULT_TABLES[:6] + ("l_user_group_activity",) + CORE_VAULT_TABLES[6:] + ("s_auth_history",)


def vault_columns(table: str) -> list[str]:
    """Column names of a vault table, audit columns included."""
    return [c.strip().split(" ")[0] for c in (VAULT_DDL[table] + ", " + AUDIT_DDL).split(",")]
