"""Helpers for the DuckDB statements that state what a report returns.

Each report module keeps its statement as a top-level constant next to the job; the
tests run it over the same Parquet tables, registered as views under their names, and
compare the rows with the Spark job's.
"""

from __future__ import annotations


def hk(expr: str) -> str:
    """DuckDB text of the hash key of ``expr`` (a hub key of an id, or of a link text)."""
    return ("((('0x' || substr(md5(CAST(" + expr + " AS VARCHAR)), 1, 16))::UBIGINT"
            " & 9223372036854775807::UBIGINT)::BIGINT)")


def link_hk(first: str, second: str) -> str:
    """DuckDB text of the link key of two business ids."""
    return hk(f"CAST({hk(first)} AS VARCHAR) || '|' || CAST({hk(second)} AS VARCHAR)")
