"""Running independent load steps as concurrent Spark jobs.

Loads write many tables, and most of them depend only on the hubs. Submitting the
independent ones together lets the scheduler fill executors that one small job would leave
idle; each step is still its own job with its own commit.
"""

from __future__ import annotations

from collections.abc import Iterable

from vaultline.functions.concurrent import run_concurrently

__all__ = ["VAULT_WAVES", "run_concurrently", "waves_for"]

# Vault tables in dependency waves: hubs; what needs only hubs (or nothing); what needs a link.
VAULT_WAVES: tuple[tuple[str, ...], ...] = (
    ("h_users", "h_groups", "h_dialogs"),
    ("l_admins", "l_groups_dialogs", "l_user_message", "l_user_group_activity", "s_user_socdem",
     "s_user_chatinfo", "s_group_private_status", "s_group_name", "s_dialog_info", "s_auth_history"),
    ("s_admins",),
)


def waves_for(tables: Iterable[str]) -> list[tuple[str, ...]]:
    """The dependency waves restricted to ``tables``."""
    wanted = set(tables)
    return [w for w in (tuple(t for t in wave if t in wanted) for wave in VAULT_WAVES) if w]
