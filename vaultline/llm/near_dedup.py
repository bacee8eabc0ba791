"""Group near-duplicate documents by a Hamming join of short MinHash signatures.

A document's set holds its runs of five words, lower-cased. Its signature has 72 symbols of 8
bits, each from one MinHash. Two documents whose sets share 85 % differ in 11 symbols on
average, and in more than 23 once in ten thousand times. Cut into 12 chunks of 6 symbols, two
signatures that differ in at most 23 have by the pigeonhole principle a chunk with at most one
difference. So each chunk gives six keys, each without one of its symbols, and every such pair
meets under a key.

Documents with equal sets are first merged into a class, so that thousands of copies count as
one. Then come two passes. The first compares a class under each key only with the first class
there and with the one just before it, which already connects most of each group. The second
compares the signatures of all classes under a key that are not yet in one group, so no pair
within the distance is left out, yet the pairs inside a large group are never listed. Keys with
very many classes are cut into blocks, and each task compares two of them. There, a finer sketch
of the sets must be alike too, which spares most texts that only resemble each other.

The distance of the signatures drops most false pairs, and the full sets of the rest decide. The
texts to compare travel to their partner once; a class with very many partners is spread over
several tasks.

Texts without words have an empty set and are linked with nothing; with fewer than five words,
all of them are the one run. Rows that repeat an id are one document. An empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from vaultline.llm.common import stored, texts
from vaultline.operators.graph import connected_components

RUN = 5
CHUNKS, CHUNK = 12, 6
SYMBOLS = CHUNKS * CHUNK
MOST_APART = 2 * CHUNKS - 1
BINS = 1 << 9
LEAST_ALIKE = 0.78  # sets that share 85 % have sketches less alike than this once in ten thousand times
BLOCK = 1024  # about how many classes under a key one task compares with as many others
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Odd multipliers, one per symbol, each a different permutation of the 64-bit numbers.
PERMUTATIONS = np.random.default_rng(72).integers(0, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)


def _begins(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted values, of which there is at least one."""
    return np.concatenate(([True], values[1:] != values[:-1]))


def shingles(text: str) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of five words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(RUN, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashed[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    runs.sort()
    return runs[_begins(runs)]


def signature(runs: np.ndarray) -> bytes:
    """Eight bits of each MinHash of a set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 4096):
        np.minimum(least, (PERMUTATIONS[:, None] * runs[at:at + 4096]).min(1), out=least)
    return (least >> np.uint64(16)).astype(np.uint8).tobytes()


def sketch(runs: np.ndarray) -> bytes:
    """Eight bits, never 0, of the least hash in each of ``BINS`` equal ranges; 0 where there is none."""
    ranges = (runs >> np.uint64(55)).astype(np.int64)
    first = _begins(ranges)
    found = np.zeros(BINS, np.uint8)
    found[ranges[first]] = runs[first] % np.uint64(255) + np.uint64(1)
    return found.tobytes()


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
             pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
             pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "digest", "signature", "sketch"])


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each chunk and symbol left out: their number and the five other symbols."""
    for batch in batches:
        signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
        chunks = signs.reshape(-1, CHUNKS, CHUNK).astype(np.int64)
        keys = np.empty(chunks.shape, np.int64)
        for left_out in range(CHUNK):
            others = np.delete(chunks, left_out, 2) << np.arange(0, 8 * (CHUNK - 1), 8)
            keys[:, :, left_out] = others.sum(2) + (np.arange(CHUNKS) * CHUNK + left_out << 8 * (CHUNK - 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1)), pa.array(np.repeat(np.asarray(batch.column("doc_id")), SYMBOLS))],
            ["key", "doc_id"])


@F.pandas_udf(IntegerType())
def symbols_apart(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many symbols of two signatures differ."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SYMBOLS) for x in (left, right))
    return pd.Series((a != b).sum(1).astype(np.int32))


def shared_keys(classes: DataFrame, before: int = 1) -> DataFrame:
    """Keys (key, doc_id, hubs) that several classes (doc_id, signature) have.

    The hubs of a class are the first class under the key and the ``before`` preceding ones.
    """
    keys = classes.select("doc_id", "signature").mapInArrow(_keys, "key BIGINT, doc_id BIGINT")
    order = Window.partitionBy("key").orderBy("doc_id")
    hubs = F.array(F.first("doc_id").over(order), *[F.lag("doc_id", i).over(order) for i in range(1, before + 1)])
    return (keys.select("key", "doc_id", hubs.alias("hubs"), F.lead("doc_id").over(order).alias("next"))
            .where(F.get("hubs", F.lit(1)).isNotNull() | F.col("next").isNotNull()).drop("next"))


def close_pairs(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (hub, doc_id) of a class and its hubs whose signatures are near, hub < doc_id."""
    met = (keys.where(F.get("hubs", F.lit(1)).isNotNull())
           .select("doc_id", F.explode(F.array_distinct(F.array_compact("hubs"))).alias("hub")).distinct())
    signs = classes.select("doc_id", "signature")
    return (met.join(signs, "doc_id")
            .join(signs.select(F.col("doc_id").alias("hub"), F.col("signature").alias("hub_signature")), "hub")
            .where(symbols_apart("signature", "hub_signature") <= MOST_APART).select("hub", "doc_id"))


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``cell``, cut only where it changes."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting else rows
        cell = rows.column("cell").to_numpy()
        cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        if cut:
            yield rows.slice(0, cut)
        waiting = rows.slice(cut)
    if waiting:
        yield waiting


def _first_shared(same: np.ndarray) -> np.ndarray:
    """The number of the first key that each pair of signatures shares, from which symbols are the same."""
    apart = ~same.reshape(-1, CHUNKS, CHUNK)
    chunk = (apart.sum(2) <= 1).argmax(1)
    return chunk * CHUNK + apart[np.arange(len(apart)), chunk].argmax(1)


def _near_across_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs in a cell that are in different groups and whose signatures and sketches are near.

    A pair that shares several keys is listed under the first of them alone, and one within a
    block only where the block meets itself.
    """
    for rows in _whole_cells(batches):
        cell, ids, group, number, own, other = (
            rows.column(c).to_numpy() for c in ("cell", "doc_id", "component_id", "number", "own", "other"))
        signs, sketches = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(len(cell), -1)
                           for c in ("signature", "sketch"))
        end = np.searchsorted(cell, cell, side="right")
        one, found = np.arange(len(cell)), [np.empty((0, 2), np.int64)]
        # Each row is compared with the next one of its cell, then with the one after that, and so on.
        for step in range(1, len(cell)):
            one = one[one + step < end[one]]
            if not len(one):
                break
            left = one[(group[one] != group[one + step]) & ((own[one] != own[one + step]) | (own[one] == other[one]))]
            same = signs[left] == signs[left + step]
            near = same.sum(1) >= SYMBOLS - MOST_APART
            left = left[near][_first_shared(same[near]) == number[left[near]]]
            a, b = sketches[left], sketches[left + step]
            left = left[((a == b) & (a > 0)).sum(1) >= LEAST_ALIKE * ((a > 0) | (b > 0)).sum(1)]
            found.append(np.stack([ids[left], ids[left + step]], 1))
        pairs = np.sort(np.concatenate(found), 1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["hub", "doc_id"])


def pairs_across_groups(keys: DataFrame, classes: DataFrame, groups: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs (hub, doc_id) that share a key, have near signatures and are in different ``groups``.

    ``groups`` has (doc_id, component_id); classes that it lacks are groups of their own.
    """
    grouped = (keys.select("key", "doc_id").join(groups, "doc_id", "left")
               .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    mixed = (grouped.groupBy("key").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most"),
                                        F.ceil(F.count("*") / block).alias("blocks"))
             .where("least < most").select("key", "blocks"))
    dealt = (grouped.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("doc_id", "component_id", "own", "other", F.shiftright("key", 8 * (CHUNK - 1)).alias("number"),
                     F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    return (dealt.join(classes.select("doc_id", "signature", "sketch"), "doc_id")
            .repartition("cell").sortWithinPartitions("cell")
            .select("cell", "doc_id", "component_id", "number", "own", "other", "signature", "sketch")
            .mapInArrow(_near_across_groups, "hub BIGINT, doc_id BIGINT"))


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int, group: int = 64) -> DataFrame:
    """The ``pairs`` whose full sets share at least ``percent`` % of their union.

    Each hub's text goes to tasks with about ``group`` of its partners each.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / group).alias("parts"))
    dealt = (pairs.join(parts, "hub")
             .select("hub", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), "doc_id"))
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                        F.col("hub").alias("doc_id"))
    sent = dealt.unionByName(hubs)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            linked = []
            for a, b, text in zip(batch.column("hub").to_pylist(), batch.column("doc_id").to_pylist(),
                                  texts(batch.column("text")), strict=True):
                runs = shingles(text)
                if a == b:
                    hub, hub_set = a, runs
                elif a == hub:
                    both = len(np.intersect1d(hub_set, runs, assume_unique=True))
                    if 100 * both >= percent * (len(hub_set) + len(runs) - both):
                        linked.append((b, a))
            columns = list(zip(*linked, strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["hi", "lo"])

    # The hub has the smallest id of its group and so comes first. The list of what to send grows with
    # the corpus, so it is merged with the texts rather than broadcast, at every size.
    return (sent.hint("merge").join(docs, "doc_id").repartition("hub", "part").sortWithinPartitions("hub", "part", "doc_id")
            .select("hub", "doc_id", "text").mapInArrow(compare, "hi BIGINT, lo BIGINT").distinct())


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("user_id").alias("doc_id"), "component_id")


def group_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), its set's size, its group and whether it is kept.

    ``component_id`` is the smallest id that links of at least ``percent`` % lead to; the
    document with that id is kept.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(docs.mapInArrow(_profile, "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY, "
                                                "sketch BINARY"), "set-profiles")
    classes = stored(profiles.where("n_shingles > 0").groupBy("digest")
                     .agg(F.first("signature").alias("signature"), F.first("sketch").alias("sketch"),
                          F.min("doc_id").alias("doc_id")),
                     "set-classes")
    keys = stored(shared_keys(classes), "shared-keys")
    pairs = stored(close_pairs(keys, classes), "close-pairs")
    groups = stored(_components(stored(confirmed(pairs, docs, percent), "near-duplicate-links")), "first-groups")
    rest = stored(pairs_across_groups(keys, classes, groups).join(pairs, ["hub", "doc_id"], "left_anti"), "other-pairs")
    more = stored(confirmed(rest, docs, percent), "other-links")
    if not more.isEmpty():
        stars = groups.where("component_id < doc_id").select(F.col("doc_id").alias("hi"), F.col("component_id").alias("lo"))
        groups = _components(stars.unionByName(more))
    by_digest = (classes.join(groups, "doc_id", "left")
                 .select("digest", F.coalesce("component_id", "doc_id").alias("component_id")))
    found = profiles.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
