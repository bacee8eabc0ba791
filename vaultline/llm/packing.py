"""Pack documents into training sequences next to lexically similar ones.

Documents are sorted over the whole corpus so that similar ones come next to each other: each is
keyed by the terms that weigh most in it, those first that weigh most in the most documents. So
documents of one subject share the beginning of their keys, and a subject too large for one
shard is divided by the next terms. Consecutive documents form a shard, a BM25 inverted index
weighted with document frequencies counted over the whole corpus. The first
document of a sequence is the seed: the index returns its best unused neighbours, which fill
the sequence greedily. The document that meets the end of the sequence is cut there, and its
rest opens the next sequence as the next seed, so full sequences have no padding. What is
left at the end of a task is cut into sequences whose lengths are powers of two.

A shard holds at most ``shard_tokens`` tokens (or one document), whatever the size of the
task's partition, so memory stays bounded and no document is left out.

Null or empty texts are documents of the end token alone. Rows that repeat an id are packed
one by one, and never into the same sequence: where a shard has nothing else left, the open
sequence is cut as at the end of a task. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import encode_documents, stored, texts

TERMS = 1 << 17  # words are hashed to this many terms, which bounds the frequency table
K1, B = 1.2, 0.75  # the usual BM25 constants
KEY_TERMS = 8  # how many of its terms say which documents a document lies next to

PIECES = ("doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
          "sequence_id BIGINT, offset BIGINT, copy BIGINT")


def hashed(words: Collection[bytes]) -> np.ndarray:
    """The term of each word."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % TERMS


def terms_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a text and how often each occurs."""
    return np.unique(hashed(text.encode().split()), return_counts=True)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, docs, words = np.zeros(TERMS, np.int64), 0, 0
    for batch in batches:
        for text in texts(batch.column("text")):
            split = text.encode().split()
            found[hashed(split)] += 1  # once for a term, however often it is listed
            docs += 1
            words += len(split)
    used = np.flatnonzero(found)
    # Terms -1 and -2 carry the number of documents and of words.
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([used, [-1, -2]])),
                                      pa.array(np.concatenate([found[used], [docs, words]]))], ["term", "n"])


def corpus_weights(docs: DataFrame) -> tuple[np.ndarray, float]:
    """BM25's inverse document frequency of every term, and the mean number of words.

    Terms in more than half of all documents weigh nothing and are never looked up.
    """
    counted = docs.select("text").mapInArrow(_count_terms, "term BIGINT, n BIGINT")
    rows = counted.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(rows["term"].tolist(), rows["n"].tolist(), strict=True))
    total, words = n.pop(-1, 0), n.pop(-2, 0)
    frequency = np.zeros(TERMS)
    frequency[list(n.keys())] = list(n.values())
    idf = np.log((total - frequency + 0.5) / (frequency + 0.5)).clip(0)
    return idf.astype(np.float32), max(words / max(total, 1), 1.0)


def term_weights(terms: np.ndarray, counts: np.ndarray, words, idf: np.ndarray, mean_words: float) -> np.ndarray:
    """BM25's weight of each term in its document of so many ``words``."""
    return idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * words / mean_words))


def beside_similar(docs: DataFrame, idf: np.ndarray, mean_words: float) -> DataFrame:
    """``docs`` (doc_id, text, copy) in an order over all tasks in which similar documents are neighbours.

    Documents with equal keys are ordered by id, so many copies of one text spread over tasks.
    """

    @F.pandas_udf("array<int>")
    def heaviest(text: pd.Series) -> pd.Series:
        def of(text: str | None) -> np.ndarray:
            terms, counts = terms_of(text or "")
            weight = term_weights(terms, counts, counts.sum(), idf, mean_words)
            first = np.argsort(-weight, kind="stable")[:KEY_TERMS]
            return terms[first[weight[first] > 0]].astype(np.int32)

        return pd.Series([of(t) for t in text], dtype=object)

    keyed = stored(docs.withColumn("heaviest", heaviest("text")), "packing-terms")
    shared = np.zeros(TERMS, np.int64)
    for row in keyed.select(F.explode("heaviest").alias("term")).groupBy("term").count().collect():
        shared[row["term"]] = row["count"]

    @F.arrow_udf("array<int>")
    def most_shared_first(heaviest: pa.Array) -> pa.Array:
        sizes, terms = heaviest.value_lengths().to_numpy(), heaviest.flatten().to_numpy()
        order = np.lexsort((terms, -shared[terms], np.repeat(np.arange(len(sizes)), sizes)))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), terms[order])

    return (keyed.withColumn("key", most_shared_first("heaviest")).repartitionByRange("key", "doc_id")
            .sortWithinPartitions("key", "doc_id", "text").select("doc_id", "text", "copy"))


class Shard:
    """An inverted index of some documents that hands each of them out once."""

    def __init__(self, docs: list[tuple], idf: np.ndarray, mean_words: float):
        self.docs, self.idf = docs, idf
        self.left = np.ones(len(docs), bool)
        self.rows = defaultdict(list)
        for i, doc in enumerate(docs):
            self.rows[doc[0]].append(i)
        self.next = 0
        terms = np.concatenate([d[2] for d in docs])
        counts = np.concatenate([d[3] for d in docs]).astype(np.float32)
        sizes = [len(d[2]) for d in docs]
        words = np.repeat(np.array([d[3].sum() for d in docs], np.float32), sizes)
        weight = term_weights(terms, counts, words, idf, mean_words)
        keep = weight > 0
        order = np.argsort(terms[keep], kind="stable")
        self.doc = np.repeat(np.arange(len(docs)), sizes)[keep][order]
        self.weight = weight[keep][order]
        self.first = np.searchsorted(terms[keep][order], np.arange(TERMS + 1))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the seed's terms."""
        begin, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)
        return np.bincount(self.doc[at], self.weight[at], len(self.docs))

    def take(self, scores: np.ndarray | None, barred: Iterable = ()) -> tuple | None:
        """The best unused document whose id is not barred, or without scores the next unused one;
        None when there is none."""
        if scores is None:
            while self.next < len(self.docs) and not self.left[self.next]:
                self.next += 1
            best = self.next
            if best == len(self.docs):
                return None
        else:
            free = np.where(self.left, scores, -1.0)
            for doc_id in barred:
                free[self.rows.get(doc_id, [])] = -1.0
            best = int(np.argmax(free))
            if free[best] < 0:
                return None
        self.left[best] = False
        return self.docs[best]


class Sequences:
    """Fills sequences with documents in the order they come and lists the pieces."""

    def __init__(self, length: int, task: int):
        self.length, self.id = length, task << 40
        self.open: list[tuple] = []  # (doc_id, start, ids, doc_tokens, copy)
        self.room = length
        self.seed = None
        self.rows: list[tuple] = []

    def add(self, doc: tuple) -> None:
        doc_id, ids, start = doc[0], doc[1], 0
        while start < len(ids):
            if not self.open:
                self.seed = doc[2]
            piece = ids[start:start + self.room]
            self.open.append((doc_id, start, piece, len(ids), doc[4]))
            start, self.room = start + len(piece), self.room - len(piece)
            if not self.room:
                self.close([self.length])

    def close(self, sizes: list[int]) -> None:
        """Write the open pieces as sequences of the given sizes, which add up to theirs."""
        offset, sizes = 0, list(sizes)
        for doc_id, start, ids, total, copy in self.open:
            while len(ids):
                part = ids[:sizes[0] - offset]
                self.rows.append((doc_id, start, len(part), part.astype("<u4").tobytes(), total, self.id, offset, copy))
                start, ids, offset = start + len(part), ids[len(part):], offset + len(part)
                if offset == sizes[0]:
                    sizes.pop(0)
                    self.id, offset = self.id + 1, 0
        self.open, self.room, self.seed = [], self.length, None

    def finish(self) -> None:
        """Cut what is open into powers of two, largest first."""
        used = self.length - self.room
        self.close([1 << bit for bit in range(used.bit_length() - 1, -1, -1) if used >> bit & 1])

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 8
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
            [c.split()[0] for c in PIECES.split(", ")])


def pack(docs: DataFrame, ranks: str, length: int = 2048, end_id: int = 1,
         shard_tokens: int = 2_000_000) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text); one row per piece of a document.

    A number ``copy`` in ``docs`` tells apart rows that repeat an id, and comes back with each piece.

    A piece has its document's id, its first token's place there, the tokens as little-endian
    unsigned 32-bit numbers, and its sequence and offset. ``ranks`` is a BPE rank file's text.
    """
    docs = docs.select("doc_id", "text", F.col("copy").cast("bigint") if "copy" in docs.columns else F.lit(None).cast("bigint").alias("copy"))
    idf, mean_words = corpus_weights(docs)

    def fill(shard: Shard, out: Sequences) -> Iterator[pa.RecordBatch]:
        seed, scores = None, None
        while True:
            if out.seed is None:
                scores = None
            elif out.seed is not seed:
                scores = shard.scores(out.seed)
            seed = out.seed
            doc = shard.take(scores, [piece[0] for piece in out.open])
            if doc is None:
                if not shard.left.any():
                    return
                out.finish()
                continue
            out.add(doc)
            if len(out.rows) >= 2000:
                yield out.batch()

    def pack_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Sequences(length, TaskContext.get().partitionId())
        waiting, tokens = [], 0
        for batch in batches:
            column = batch.column("text")
            for doc_id, text, found, copy in zip(batch.column("doc_id").to_pylist(), texts(column), encode_documents(ranks, column),
                                                 batch.column("copy").to_pylist(), strict=True):
                ids = np.append(found, np.uint32(end_id))
                waiting.append((doc_id, ids, *terms_of(text), copy))
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield from fill(Shard(waiting, idf, mean_words), out)
                    waiting, tokens = [], 0
        if waiting:
            yield from fill(Shard(waiting, idf, mean_words), out)
        out.finish()
        yield out.batch()

    return beside_similar(docs, idf, mean_words).mapInArrow(pack_task, PIECES)
