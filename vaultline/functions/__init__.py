"""Column expressions used across the warehouse; all are built-in Spark functions."""

from vaultline.functions.keys import hash_key, link_key, stamp_audit_columns
from vaultline.functions.calendar import calendar_tier, calendar_tier_date

__all__ = ["hash_key", "link_key", "stamp_audit_columns", "calendar_tier", "calendar_tier_date"]
