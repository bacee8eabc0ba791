"""Name the language of a text with a string kernel.

Two texts are alike by how many character sequences of one to three characters both contain
(a blended-spectrum presence kernel), relative to how many each has. The kernel is approximated
by a text's likeness to some landmark texts (Nystroem), and one ridge regression per language
is fitted on that. A text is then scored by two matrix products per batch.

The classifier is fitted on a bounded sample: at most ``per_language`` labelled texts of each
language, those with the smallest hash of their id, and ``most_rows`` in all. Only a fixed
number of bits per sampled text reaches the driver. Every text is read whole, in the sample and
when it is classified.

Null texts and texts without a letter are ``und`` with score 0, as is every text when there is
nothing to learn from. Repeated rows each get their language. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.common import texts

BITS = 12
FEATURES = 1 << BITS  # sequences are hashed to this many features
SPECTRUM = 3
UNDETERMINED = "und"


def features(text: str) -> np.ndarray:
    """Which hashed character sequences occur in the text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    present, hashed = np.zeros(FEATURES, np.float32), np.zeros(len(codes) + 1, np.uint64)
    for size in range(1, SPECTRUM + 1):
        if len(codes) < size:
            break
        hashed = hashed[:-1] * np.uint64(1_000_003) + codes[size - 1:] + np.uint64(size)
        present[(hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)] = 1
    return present


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared features of each pair of rows over the geometric mean of how many each has."""
    size = np.sqrt(np.maximum(left.sum(1), 1))[:, None] * np.sqrt(np.maximum(right.sum(1), 1))
    return left @ right.T / size


@dataclass
class Classifier:
    """Landmark texts' features, and the weight of each landmark for each language."""
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def classify(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The best language of each row of features, and its score from 0 to 1."""
        scores = kernel(rows, self.landmarks) @ self.weights
        best = scores.argmax(1)
        return [self.languages[i] for i in best], ((scores[np.arange(len(rows)), best] + 1) / 2).clip(0, 1)


def fit(rows: np.ndarray, labels: list[str], landmarks: int = 192, ridge: float = 0.1) -> Classifier:
    """Fit one ridge regression (+1 for the language, -1 for others) per label.

    Landmarks are taken from the labels in turn.
    """
    languages = sorted(set(labels))
    turn = {language: 0 for language in languages}
    order = []
    for i, label in enumerate(labels):
        order.append((turn[label], label, i))
        turn[label] += 1
    chosen = rows[[i for _, _, i in sorted(order)[:landmarks]]]
    values, vectors = np.linalg.eigh(kernel(chosen, chosen).astype(np.float64))
    good = values > 1e-6 * values.max()
    to_space = vectors[:, good] / np.sqrt(values[good])
    space = kernel(rows, chosen) @ to_space
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(space.T @ space + ridge * np.eye(space.shape[1]), space.T @ targets)
    return Classifier(languages, chosen, (to_space @ solved).astype(np.float32))


def _read_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(features(text).astype(bool)).tobytes() for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(bits, pa.binary())], ["lang", "bits"])


def learn(labelled: DataFrame, per_language: int = 400, most_rows: int = 8000) -> Classifier | None:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang); None when it is empty."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = (usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= per_language).orderBy("rank", "lang").limit(most_rows).select("doc_id"))
    # The sample has at most ``most_rows`` ids, so it can be sent to every task.
    rows = (usable.join(F.broadcast(sample.distinct()), "doc_id").select("lang", "text")
            .mapInArrow(_read_features, "lang STRING, bits BINARY").collect())
    if not rows:
        return None
    rows.sort()
    bits = np.stack([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows])
    return fit(bits.astype(np.float32), [r.lang for r in rows])


def identify(docs: DataFrame, classifier: Classifier | None, also: tuple[str, ...] = ()) -> DataFrame:
    """``lang_pred`` and its ``score`` for each row of ``docs`` (doc_id, text), with the columns ``also``."""
    kinds = dict(docs.dtypes)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                read = list(texts(batch.column("text")))
                language, score = [UNDETERMINED] * len(read), np.zeros(len(read))
                usable = [i for i, text in enumerate(read) if classifier and any(map(str.isalpha, text))]
                if usable:
                    names, found = classifier.classify(np.stack([features(read[i]) for i in usable]))
                    score[usable] = found
                    for i, name in zip(usable, names, strict=True):
                        language[i] = name
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score), *map(batch.column, also)],
                    ["doc_id", "lang_pred", "score", *also])

    schema = ", ".join(["doc_id BIGINT, lang_pred STRING, score DOUBLE", *(f"`{c}` {kinds[c]}" for c in also)])
    return docs.select("doc_id", "text", *also).mapInArrow(classify, schema)


def length_class(text: Column) -> Column:
    """Texts of one class differ in length by less than a factor of two."""
    return F.floor(F.log2(F.greatest(F.char_length(text), F.lit(1)))).cast("int")


def in_known_language(docs: DataFrame, held_out: int = 10) -> DataFrame:
    """The doc_id of each row of ``docs`` (doc_id, text, lang) whose text reads like a language of ``docs``.

    One labelled text in ``held_out`` is kept from the classifier and cut to every power of two of
    characters, as short texts score lower. A text is dropped when it scores far below those of its
    length that were named rightly: as far below their lowest hundredth as that lies below their
    lowest twentieth.
    Lengths with fewer than 20 such texts take the limit of the nearest length that has enough. With nothing to learn from, every text that
    has a letter stays.
    """
    apart = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(held_out)) == 0
    classifier = learn(docs.where(~apart))
    if classifier is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id")
    short = (docs.where(apart & F.col("lang").isNotNull() & (F.col("text") != ""))
             .select("doc_id", "text", "lang", F.explode(F.sequence(F.lit(0), length_class(F.col("text")))).alias("length"))
             .withColumn("text", F.expr("substring(text, 1, shiftleft(1, length))")))
    lowest = F.percentile_approx("score", [0.01, 0.05])
    limits = {r.length: 2 * r.lowest[0] - r.lowest[1] for r in
              identify(short, classifier, ("lang", "length")).where("lang = lang_pred").groupBy("length")
              .agg(lowest.alias("lowest"), F.count("*").alias("n")).where("n >= 20").collect()}
    nearest = [limits[min(limits, key=lambda known: (abs(known - length), known))] for length in range(32)] if limits else [0.0] * 32
    least = F.element_at(F.array(*map(F.lit, nearest)), F.col("length") + 1)
    found = identify(docs.select("doc_id", "text", length_class(F.col("text")).alias("length")), classifier, ("length",))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("doc_id")
