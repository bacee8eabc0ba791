"""Cut a corpus into shards of near equal bytes with a histogram sort.

Rows are ordered by a 62-bit key: 40 bits of a hash of the text, then 22 bits of a hash of the
id. Equal texts are thus neighbours and stay together, yet a text that fills a large part of
the corpus can still be cut. Candidate boundaries are probed in passes: each pass counts
exactly how many bytes and rows lie below every candidate and narrows the interval around each
splitter, until it meets its tolerance or no key is left between. Then the rows are exchanged
once. Only the counts, a few per boundary, reach the driver.

Each shard is written by several tasks: between the shard boundaries lie further splitters with
a wide tolerance, one per task. Since the rows below each are counted, a row's slot in its
shard needs no sort of the whole shard.

Null texts have no bytes; every row counts one byte more than its text. An empty table gives no
rows. Rows that repeat an id are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import stored

TEXT_BITS, ID_BITS = 40, 22
LARGEST = 1 << TEXT_BITS + ID_BITS


def byte_size(text):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def sort_key(doc_id, text):
    by_text = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(by_text, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITS))


def below(keys: DataFrame, bounds: list[int]) -> list[tuple[int, int]]:
    """The exact bytes and rows of keys below each of the sorted ``bounds``."""
    edges = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.to_numpy(), side="right"))

    counted = keys.groupBy(place("key").alias("place")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    found = np.zeros((len(bounds) + 1, 2), np.int64)
    for row in counted.collect():
        found[row.place] = row.size, row.n
    return [tuple(x) for x in np.cumsum(found, axis=0)[:-1].tolist()]


def splitters(keys: DataFrame, size: int, rows: int, wanted: list[tuple[float, float, float]],
              probes: int = 8) -> list[tuple[int, int]]:
    """For each wanted splitter, ascending, a key and the number of rows below it.

    A splitter is wanted as (bytes below it, bytes it may miss these by, bytes it may miss them
    by to keep equal texts together).
    """
    low, high = [(0, 0, 0)] * len(wanted), [(LARGEST, size, rows)] * len(wanted)
    chosen: dict[int, tuple[int, int]] = {}
    while len(chosen) < len(wanted):
        points: set[int] = set()
        for i in (i for i in range(len(wanted)) if i not in chosen):
            a, b = low[i][0], high[i][0]
            unit = 1 << ID_BITS if (b >> ID_BITS) - (a >> ID_BITS) > 1 else 1  # whole texts first
            steps = {(a + (b - a) * k // (probes + 1)) // unit * unit for k in range(1, probes + 1)}
            points |= {s for s in steps if a < s < b} or {(a // unit + 1) * unit}
        probed = sorted(points)
        counted = below(keys, probed)
        for i in (i for i in range(len(wanted)) if i not in chosen):
            target, miss, miss_whole = wanted[i]
            for key, (bytes_below, rows_below) in zip(probed, counted, strict=True):
                if bytes_below <= target and key > low[i][0]:
                    low[i] = key, bytes_below, rows_below
                elif bytes_below > target and key < high[i][0]:
                    high[i] = key, bytes_below, rows_below
            best = min(low[i], high[i], key=lambda x: abs(x[1] - target))
            one_text = (high[i][0] >> ID_BITS) - (low[i][0] >> ID_BITS) <= 1
            if (abs(best[1] - target) <= (miss_whole if one_text else miss)
                    or high[i][2] - low[i][2] <= 1 or high[i][0] - low[i][0] <= 1):
                chosen[i] = best[0], best[2]
    return [chosen[i] for i in range(len(wanted))]


def shard(docs: DataFrame, shards: int = 8, tolerance: float = 0.005,
          whole_tolerance: float = 0.05) -> DataFrame:
    """``docs`` (doc_id, text) with its size, shard and slot in the shard, gapless from 0.

    ``tolerance`` is the share of a shard's bytes by which its boundaries may miss; to keep equal
    texts together they may miss by ``whole_tolerance``, and by half a row where a row is larger.
    """
    docs = docs.select("doc_id", "text")
    keyed = docs.select("doc_id", "text", byte_size("text").alias("size"), sort_key("doc_id", "text").alias("key"))
    keys = stored(keyed.select("key", "size"), "sort-keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    tasks = max(1, -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards))
    full = total / shards
    wanted = [(full * i / tasks, *((tolerance * full, whole_tolerance * full) if i % tasks == 0
                                   else (full / tasks / 4, full / tasks / 4))) for i in range(1, shards * tasks)]
    found = splitters(keys, total, rows, wanted)
    edges = np.maximum.accumulate(np.array([key for key, _ in found], np.int64))
    rows_below = np.maximum.accumulate(np.array([0] + [n for _, n in found], np.int64))
    in_shard = (rows_below - rows_below[np.arange(len(rows_below)) // tasks * tasks]).tolist()

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.to_numpy(), side="right"))

    exchanged = keyed.withColumn("part", part_of("key")).repartitionById(shards * tasks, F.col("part"))
    row = F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id"))
    first = F.array(*[F.lit(n) for n in in_shard])
    return exchanged.select("doc_id", "text", "size", F.floor(F.col("part") / tasks).cast("int").alias("shard"),
                            (F.get(first, F.col("part")) + row - 1).cast("bigint").alias("slot"))
