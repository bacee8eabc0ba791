"""Deterministic surrogate keys and audit columns.

A key is the first 16 hex digits of the MD5 of a text, read as an unsigned 64-bit
integer with its top bit cleared, so it fits a signed BIGINT. A hub key hashes the
decimal text of the business id; a link key hashes the decimal texts of its two hub
keys joined by ``|``. A NULL part is written as ``~``.

Everything stays inside Spark's generated code: ``md5``, ``substring``, ``conv`` and a
bit mask, with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.specs import Run

# Clears the sign bit of a 64-bit value.
_LOW_63_BITS = 9223372036854775807


def _as_text(part: Column | str) -> Column:
    col = F.col(part) if isinstance(part, str) else part
    return F.coalesce(col.cast("string"), F.lit("~"))


def hash_key(*parts: Column | str) -> Column:
    """BIGINT key of the given parts: one part for a hub, two hub keys for a link."""
    text = _as_text(parts[0]) if len(parts) == 1 else F.concat_ws("|", *[_as_text(p) for p in parts])
    digits = F.substring(F.md5(text), 1, 16)
    return F.conv(digits, 16, -10).cast("bigint").bitwiseAND(F.lit(_LOW_63_BITS))


def link_key(first_id: Column | str, second_id: Column | str) -> Column:
    """Link key of two business ids: the hash of their two hub keys, in this order."""
    return hash_key(hash_key(first_id), hash_key(second_id))


def load_dt_literal(run: Run) -> Column:
    return F.lit(run.load_dt_text).cast("timestamp_ntz")


def stamp_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Append ``load_dt`` and ``load_src``: one time and one source for the whole run."""
    return df.select("*", load_dt_literal(run).alias("load_dt"), F.lit(run.load_src).alias("load_src"))
