"""Judge documents by their own text and by how their host does as a whole.

Every document is measured and held against a few rules. Failures are then counted per host and
rule, and each host's failure rate is shrunk towards the rate of all hosts: the rates of a rule
over all hosts give a beta prior by its mean and variance, which counts like that many further
documents of the host, four at least. Hosts count by their size, and the spread that chance alone
would give them is no part of the variance. A host that fails a rule at a shrunk rate above ``host_limit`` is
rejected, and its verdict is joined back to its documents. A small host is so never condemned
for one bad page, nor a large one by chance.

A null text has no words. Documents without a host are judged together as one host. Repeated
rows each count. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import stored, texts

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")
LEAST, MOST = 4.0, 1000.0  # how many documents the prior counts like
BLANKS, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text.

    Words covered by a three-word window that occurs twice or more count as repeated, the first
    occurrence included. A line is a duplicate when it has a word and equals an earlier line.
    """
    data = text.encode()
    words = data.split()
    word_chars = len(text) - (len(data) - len(data.translate(None, BLANKS)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), len(lines), repeated


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = list(zip(*map(measure, texts(batch.column("text"))), strict=True)) or [()] * len(MEASURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
            ["doc_id", "host", *MEASURES])


def rules() -> dict:
    """What makes a document fail; each rule is counted for its host."""
    words = F.col("n_words")
    return {
        "fails_base": (words < 50) | (100 * F.col("n_repeat_words") > 50 * words),
        "fails_symbols": 10 * F.col("n_symbols") > words,
        "fails_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "fails_word_length": (F.col("word_chars") < 3 * words) | (F.col("word_chars") > 12 * words),
    }


def host_rates(judged: DataFrame, names: list[str]) -> DataFrame:
    """Per host and rule, the failure rate shrunk by the beta prior of the rule over all hosts."""
    counts = judged.groupBy("host").agg(F.count("*").alias("n"), *[F.sum(F.col(r).cast("int")).alias(r) for r in names])
    rates = counts.select("host", "n", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in names])).alias("x"))
    rates = rates.select("host", "n", "x.rule", "x.failed")
    n, failed = F.col("n"), F.col("failed")
    over = rates.groupBy("rule").agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.sum(failed * failed / n).alias("squares"), F.sum("n").alias("docs"),
        F.sum(n.cast("double") * n).alias("sizes"), F.count("*").alias("hosts"))
    by_chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("squares") - F.col("docs") * F.col("mean") * F.col("mean") - (F.col("hosts") - 1) * by_chance
    between = spread / (F.col("docs") - F.col("sizes") / F.col("docs"))
    # A beta distribution with this mean and variance. Hosts that differ no more than by chance
    # give a prior that counts like a thousand documents.
    weight = F.when((F.col("hosts") > 1) & (spread > 0), by_chance / between - 1).otherwise(MOST)
    prior = over.select("rule", "mean", F.greatest(F.least(weight, F.lit(MOST)), F.lit(LEAST)).alias("weight"))
    return (rates.join(prior, "rule")
            .select("host", "rule", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("weight"))
                                                    / (F.col("n") + F.col("weight"))).alias("rate")))


def judge(docs: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """``docs`` (doc_id, text, host) with measures, ``fails_base``, the host's worst rate and ``kept``.

    A document is kept if it passes the base rule and its host is not rejected.
    """
    measures = ", ".join(f"{m} BIGINT" for m in MEASURES)
    measured = docs.select("doc_id", "text", F.col("host").cast("string").alias("host")).mapInArrow(
        _measured, f"doc_id BIGINT, host STRING, {measures}")
    judged = stored(measured.withColumns(rules()), "judged-documents")
    worst = host_rates(judged, list(rules())).groupBy("host").agg(F.max("rate").alias("host_rate"))
    joined = judged.alias("d").join(worst.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
    return joined.select("d.doc_id", "d.host", *MEASURES, "fails_base", "host_rate",
                         (~F.col("fails_base") & (F.col("host_rate") <= host_limit)).alias("kept"))
