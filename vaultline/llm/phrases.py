"""Mine phrases: word sequences that occur together far more often than their parts would.

Every sequence of one word up to ``longest`` words gets a Rabin-Karp fingerprint. Polynomials
over all characters of many texts at once, and over the words they make, turn each fingerprint
into a difference of two prefix sums, so numpy hashes every n-gram of a text in a few passes. The
shuffle adds up fingerprints, not texts.

Most n-grams are rare, so single words and pairs are counted alone first. The frequent ones set
bits in a map of fixed size. In a second pass only what consists of frequent pairs is counted with
all it takes to find it again: a second fingerprint, and where one of its occurrences lies. A full
map lets more through and changes no result. These n-grams too are sent many in one row.

Only frequent phrases are then read from their texts, and each is hashed again to see that it is
the phrase that was counted. Where the second fingerprints under one fingerprint differ, several
phrases share it; these are counted once more by their text.

A phrase's score is its count squared over the counts of its two parts, for the cut that scores
lowest. Phrases that mostly occur inside a longer one are left out.

Letters A to Z are read in lower case; texts are cut at punctuation and line breaks, and no phrase
crosses a cut. Null texts are empty, and documents without a language form one of their own,
``und``. Repeated rows each count. An empty table gives no phrases. A text without any cut is
hashed at once, so it must fit into a task's memory.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import stored

CUTS, GAPS = b".,;:!?\n\v\f\r", b" \t"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER_CASE = bytes.maketrans(UPPER.encode(), LOWER.encode())
UNKNOWN = "und"
CHUNK = 1 << 17  # bytes of text hashed together
TOGETHER = 1 << 20  # n-grams added up in a task before they are sent on
PAIRS_TOGETHER = 1 << 21  # the same for words and pairs that are only counted
MAP_BITS, PART_BITS = 27, 12  # the map of frequent pairs has 2^27 bits (16 MB) and is made in 2^12 parts
CLASHES = 1 << 20  # fingerprints are sorted into this many classes to find those that clash

# What is known of a counted n-gram: its fingerprints, its number, and where one of its occurrences lies.
FIELDS = ["mark", "second", "n", "doc_id", "start", "length"]

# Per polynomial: its two bases, for characters and for words. Odd numbers have an inverse modulo 2^64.
BASES = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


@functools.lru_cache(maxsize=8)
def powers(base: int, length: int) -> np.ndarray:
    """base^0, base^1 and so on, modulo 2^64."""
    found = np.full(length, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def windows(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """The polynomial of ``values[begin:end]`` for every pair, whatever stands before it."""
    length = 1 << int(len(values)).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(base, length)[:len(values)], dtype=np.uint64)])
    return (sums[end] - sums[begin]) * powers(pow(base, -1, 1 << 64), length)[begin]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D1)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D1)


# Letters become 0, gaps 1 and cuts 2.
KINDS = bytes(2 if i in CUTS else int(i in GAPS) for i in range(256))


class Words:
    """The words of a piece of text, ready to be hashed in sequences."""

    def __init__(self, text: bytes):
        kinds = np.frombuffer(text.translate(KINDS), np.uint8)
        gaps = np.concatenate([[True], kinds > 0, [True]])
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(kinds == 2), self.start)
        letters = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.hashes = [mixed(windows(letters, self.start, self.end, base)) for base, _ in BASES]

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first words of all sequences of ``size`` words, and their two fingerprints."""
        first = np.arange(max(len(self.start) - size + 1, 0))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        marks = [mixed(windows(h, first, first + size, base)) for h, (_, base) in zip(self.hashes, BASES, strict=True)]
        return first, *marks


def chunks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of one language put together, with the ids, places and shifts of the parts they consist of.

    Parts are whole texts or end at a cut. ``shifts`` are what to add to a place to get that in the text.
    """
    waiting: dict[str, list] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)

    def together(lang: str):
        parts = waiting.pop(lang)
        del sizes[lang]
        places = np.cumsum([0, *[len(part) + 1 for _, _, part in parts[:-1]]])
        return (lang, b"\n".join(part for _, _, part in parts), np.array([i or 0 for i, _, _ in parts], np.int64), places,
                np.array([begin for _, begin, _ in parts], np.int64) - places)

    for batch in batches:
        for doc_id, lang, text in zip(*(batch.column(c) for c in ("doc_id", "lang", "text")), strict=True):
            lang, data, begin = lang.as_py(), (text.as_py() or "").encode().translate(LOWER_CASE), 0
            while begin < len(data):
                end = len(data)
                if end - begin > CHUNK:
                    cuts = [data.rfind(cut, begin, begin + CHUNK) for cut in (b".", b"\n", b",")]
                    end = max(cuts) + 1 if max(cuts) >= begin else next_cut(data, begin + CHUNK)
                waiting[lang].append((doc_id.as_py(), begin, data[begin:end]))
                sizes[lang] += end - begin
                begin = end
                if sizes[lang] >= CHUNK:
                    yield together(lang)
            if sum(sizes.values()) >= 4 * CHUNK:
                yield from map(together, list(waiting))
    yield from map(together, list(waiting))


def next_cut(data: bytes, begin: int) -> int:
    """Where the first cut from ``begin`` on ends, or the end of the text."""
    found = [at for cut in CUTS if (at := data.find(bytes([cut]), begin)) >= 0]
    return min(found) + 1 if found else len(data)


@functools.lru_cache(maxsize=4096)
def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def keys_of(langs: str | list[str], size: int | np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The fingerprints of all languages and sizes as one kind of number."""
    salt = _salt(langs) if isinstance(langs, str) else np.array([_salt(lang) for lang in langs], np.uint64)
    return mixed(marks + np.uint64(salt) + np.asarray(size).astype(np.uint64))


def at_most(keys: np.ndarray, least: int) -> np.ndarray:
    """``keys`` sorted, each repeated ``least`` times at most."""
    keys = np.sort(keys)
    return keys[np.concatenate([np.ones(min(least, len(keys)), bool), keys[least:] != keys[:-least]])]


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """The map of words and pairs that occur ``least`` times or more in a language, as bytes.

    Keys are sent in parts of their range, many in one row, and each part gives its stretch of the map.
    A key's part and the 32 bits after it are all that is sent; keys that share them are counted as one,
    which only lets more through.
    """
    def in_parts(keys: list[np.ndarray]) -> pa.RecordBatch:
        sent = at_most(np.concatenate(keys), least)
        parts = sent >> np.uint64(64 - PART_BITS)
        begins = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[:len(parts)])
        ends = pa.py_buffer((np.append(begins, len(sent)) * 4).astype(np.int32))
        sent = (sent >> np.uint64(32 - PART_BITS)).astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(parts[begins].astype(np.int32)),
             pa.Array.from_buffers(pa.binary(), len(begins), [None, ends, pa.py_buffer(sent)])], ["part", "keys"])

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for lang, text, *_ in chunks_of(batches):
            words = Words(text)
            waiting += [keys_of(lang, size, words.sequences(size)[1]) for size in (1, 2)]
            n += 2 * len(words.start)
            if n >= PAIRS_TOGETHER:
                yield in_parts(waiting)
                waiting, n = [], 0
        if waiting:
            yield in_parts(waiting)

    def frequent(part: int, keys: list[np.ndarray]) -> tuple[int, bytes]:
        keys = at_most(np.concatenate(keys), least)
        often = keys[least - 1:][keys[least - 1:] == keys[:max(len(keys) - least + 1, 0)]]
        bits = np.zeros(1 << MAP_BITS - PART_BITS, np.uint8)
        bits[often >> np.uint32(32 - MAP_BITS + PART_BITS)] = 1
        return part, np.packbits(bits, bitorder="little").tobytes()

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, n, found = None, [], 0, []
        for batch in batches:
            for next_part, more in zip(batch.column("part").to_pylist(), batch.column("keys"), strict=True):
                if next_part != part and keys:
                    found.append(frequent(part, keys))
                    keys, n = [], 0
                part = next_part
                keys.append(np.frombuffer(more.as_buffer(), np.uint32).copy())
                n += len(keys[-1])
                if n >= TOGETHER:
                    keys = [at_most(np.concatenate(keys), least)]
                    n = len(keys[0]) // 2
        if keys:
            found.append(frequent(part, keys))
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()),
                                          pa.array([f[1] for f in found], pa.binary())], ["part", "bits"])

    sent = docs.mapInArrow(tally, "part INT, keys BINARY").repartition("part").sortWithinPartitions("part")
    found = np.zeros((1 << PART_BITS, 1 << MAP_BITS - PART_BITS - 3), np.uint8)
    for row in sent.mapInArrow(stretches, "part INT, bits BINARY").collect():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def in_columns(*found: np.ndarray) -> np.ndarray:
    """``FIELDS`` of some n-grams as one array of 64-bit numbers."""
    return np.stack([c.view(np.uint64) for c in found])


def sent_together(columns: np.ndarray, bits: int) -> pa.RecordBatch:
    """Counted n-grams (``FIELDS`` by n-gram, as 64-bit numbers), in one row per part of the range of marks.

    Bytes of equal weight lie side by side, so those that are all zero take next to no room once compressed.
    """
    parts = columns[0] >> np.uint64(max(bits - PART_BITS, 0))
    begins = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[:len(parts)])
    planes = columns.view(np.uint8).reshape(len(FIELDS), -1, 8)
    rows = [planes[:, begin:end].transpose(0, 2, 1).tobytes() for begin, end in zip(begins, [*begins[1:], len(parts)], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(parts[begins].astype(np.int32)), pa.array(rows, pa.binary())], ["part", "counts"])


def taken_apart(row: pa.Scalar) -> np.ndarray:
    """The columns of one row of ``sent_together``."""
    planes = np.frombuffer(row.as_buffer(), np.uint8).reshape(len(FIELDS), 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[..., 0]


def added_up(rows: list[np.ndarray]) -> np.ndarray:
    """Equal n-grams lie side by side once sorted; one of each stays, with their number."""
    columns = np.concatenate(rows, axis=1)
    columns = columns.take(np.argsort(columns[0]), axis=1)
    mark, second, n = columns[:3]
    new = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (second[1:] != second[:-1])])[:len(mark)])
    kept = columns.take(new, axis=1)
    if len(new):
        kept[2] = np.add.reduceat(n, new)
    return kept


def count_marks(docs: DataFrame, longest: int, least: int, bits: int, often: np.ndarray) -> DataFrame:
    """Fingerprints that occur ``least`` times or more, with an occurrence; ``clash`` if phrases share one.

    Only sequences of words and pairs in the map ``often`` count. The empty phrase of a language
    occurs once per word.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n = [], 0
        for lang, text, ids, places, shifts in chunks_of(batches):
            words = Words(text)
            none = np.zeros(1, np.uint64)
            rows.append(in_columns(*marked(lang, 0, none, none, bits), np.array([len(words.start)]), ids[:1],
                                   places[:1] + shifts[:1], np.array([0])))
            pairs = np.zeros(len(words.start), bool)  # whether a frequent pair begins here
            for size in range(1, longest + 1):
                first, marks, seconds = words.sequences(size)
                if size < 3:
                    keep = is_set(often, keys_of(lang, size, marks))
                else:
                    keep = np.logical_and.reduce([pairs[first + k] for k in range(size - 1)])
                first = first[keep]
                if size == 2:
                    pairs[first] = True
                at = words.start[first]
                part = np.searchsorted(places, at, side="right") - 1
                rows.append(in_columns(*marked(lang, size, marks[keep], seconds[keep], bits), np.ones(len(first), np.int64),
                                       ids[part], at + shifts[part], words.end[first + size - 1] - at))
                n += len(first)
            if n >= TOGETHER:
                yield sent_together(added_up(rows), bits)
                rows, n = [], 0
        if rows:
            yield sent_together(added_up(rows), bits)

    def frequent(rows: list[np.ndarray]) -> pa.RecordBatch:
        columns = added_up(rows)
        mark, second, n = columns[:3]
        new = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]]))
        total = np.add.reduceat(n, new)
        clash = np.minimum.reduceat(second, new) != np.maximum.reduceat(second, new)
        columns = columns.take(new, axis=1)
        columns[2] = total
        keep = total >= least
        return pa.RecordBatch.from_arrays([*[pa.array(c[keep].view(np.int64)) for c in columns], pa.array(clash[keep])],
                                          [*FIELDS, "clash"])

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, n = None, [], 0
        for batch in batches:
            for next_part, more in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                if next_part != part and rows:
                    yield frequent(rows)
                    rows, n = [], 0
                part = next_part
                rows.append(taken_apart(more))
                n += rows[-1].shape[1]
                if n >= TOGETHER:
                    rows = [added_up(rows)]
                    n = rows[0].shape[1] // 2
        if rows:
            yield frequent(rows)

    sent = docs.mapInArrow(count, "part INT, counts BINARY").repartition("part").sortWithinPartitions("part")
    return sent.mapInArrow(totals, ", ".join([*(f"{c} BIGINT" for c in FIELDS), "clash BOOLEAN"]))


def marked(langs: str | list[str], size: int | np.ndarray, marks: np.ndarray, seconds: np.ndarray,
           bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Both fingerprints of phrases as they are counted, the first with its upper ``bits`` only."""
    return keys_of(langs, size, marks) >> np.uint64(64 - bits), keys_of(langs, size, seconds)


def are_marked(langs: list[str], said: list[bytes], marks: np.ndarray, seconds: np.ndarray, bits: int) -> np.ndarray:
    """Whether the words of each of ``said`` are one sequence with these fingerprints."""
    # Line breaks part the texts; a text with a cut of its own has fewer words in its first piece than in all.
    words = Words(b"\n".join(said).translate(LOWER_CASE))
    ends = np.cumsum([len(s) + 1 for s in said])
    first, last = np.searchsorted(words.start, ends - [len(s) + 1 for s in said]), np.searchsorted(words.start, ends)
    whole = np.ones(len(said), bool)
    some = last > first
    whole[some] = words.piece[first[some]] == words.piece[last[some] - 1]
    found = marked(langs, last - first, *[mixed(windows(h, first, last, base))
                                          for h, (_, base) in zip(words.hashes, BASES, strict=True)], bits)
    return whole & (found[0].view(np.int64) == marks) & (found[1].view(np.int64) == seconds)


def read_phrases(frequent: DataFrame, docs: DataFrame, bits: int) -> DataFrame:
    """The text of each frequent fingerprint, read where it occurs: (lang, size, phrase, n)."""

    @F.pandas_udf("boolean")
    def right(lang: pd.Series, said: pd.Series, mark: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(are_marked(list(lang), list(said), mark.to_numpy(), second.to_numpy(), bits))

    places = frequent.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "second", "n", "start", "length")).alias("places"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    cut_out = F.transform("places", lambda p: F.struct(p.alias("p"), F.substring(
        text, p["start"].cast("int") + 1, p["length"].cast("int")).alias("said")))
    found = docs.join(places, "doc_id").select("lang", F.explode(cut_out).alias("x")).select("lang", "x.p.*", "x.said")
    # Rows that repeat an id may hold other texts; the phrase that was counted has its fingerprints.
    phrase = F.translate(F.regexp_replace(F.col("said").cast("string"), r"[ \t]+", " "), UPPER, LOWER)
    size = F.when(F.length("said") == 0, 0).otherwise(F.size(F.split("phrase", " ", -1)))
    return (found.where(right("lang", "said", "mark", "second")).withColumn("phrase", phrase)
            .select("lang", size.alias("size"), "phrase", "n").distinct())


def count_by_text(docs: DataFrame, clashing: DataFrame, longest: int, bits: int) -> DataFrame:
    """(lang, size, phrase, n) of all phrases whose fingerprints are ``clashing`` (mark)."""
    classes = np.zeros(CLASHES, bool)
    classes[[r.c for r in clashing.select(F.pmod("mark", F.lit(CLASHES)).cast("int").alias("c")).distinct().collect()]] = True

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text, *_ in chunks_of(batches):
            words = Words(text)
            none = np.zeros(1, np.uint64)
            found: dict[tuple, int] = defaultdict(int)
            found[0, int(marked(lang, 0, none, none, bits)[0].view(np.int64)[0]), ""] = len(words.start)
            for size in range(1, longest + 1):
                first, marks, seconds = words.sequences(size)
                marks = marked(lang, size, marks, seconds, bits)[0].view(np.int64)
                hit = np.flatnonzero(classes[marks % CLASHES])
                for i, mark in zip(first[hit].tolist(), marks[hit].tolist(), strict=True):
                    phrase = b" ".join(text[words.start[k]:words.end[k]] for k in range(i, i + size))
                    found[size, mark, phrase.decode()] += 1
            columns = list(zip(*[(*key, n) for key, n in found.items()], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(columns[0], pa.int32()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.int64())],
                ["lang", "size", "mark", "phrase", "n"])

    counted = docs.mapInArrow(count, "lang STRING, size INT, mark BIGINT, phrase STRING, n BIGINT")
    return counted.join(clashing, "mark", "left_semi").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, longest: int, least: int, bits: int = 64) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times: (lang, size, phrase, n).

    The empty phrase holds its language's number of words.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    marks = stored(count_marks(docs, longest, least, bits, frequent_pairs(docs, least)), "phrase-marks")
    phrases = read_phrases(marks.where("NOT clash"), docs, bits)
    clashing = marks.where("clash").select("mark")
    if not clashing.isEmpty():
        phrases = phrases.unionByName(count_by_text(docs, clashing, longest, bits).where(F.col("n") >= least))
    return stored(phrases, "phrases")


def lowest_scores(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with a, l, r and score for the cut that scores lowest.

    Exact: counts are multiplied as decimals of 38 digits.
    """
    words = F.split("phrase", " ", -1)
    cut = (phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"),
                                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
           .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
           .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ")))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("CAST(1000000 * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) "
                   "div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19))) AS BIGINT)")
    best = (cut.withColumn("score", score).groupBy("lang", "size", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))
    return best.select("lang", "size", "phrase", "a", "best.l", "best.r", "best.score")


def outside_longer(scored: DataFrame, share: int) -> DataFrame:
    """``scored`` without phrases of which ``share`` percent or more occur inside one longer phrase."""
    words = F.split("phrase", " ", -1)
    inner = (scored.where("size > 2").withColumn("inner_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1)))
             .groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("inner_size")), " ").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    return (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer"))


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000,
                 bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (doc_id, lang, text), best first.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` the
    number of words in its language. ``bits`` is the length of the first fingerprint.
    """
    phrases = count_phrases(docs, longest, least, bits)
    words = phrases.where("size = 0").select("lang", F.col("n").alias("words"))
    scored = stored(lowest_scores(phrases), "scored-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = outside_longer(scored, share).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
