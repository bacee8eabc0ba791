"""Small results that several joins use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, computed once and kept while in use.

    Spark then knows their size before it plans a join: a few keys are broadcast, and the large side
    stays where it is. Many are joined like any other table.
    """
    kept = rows.persist()
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()
