from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import WORD
from vaultline.llm import source_mix


def test_sources_meet_their_targets_and_documents_their_limit(spark):
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(
            F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    documents, schedule = source_mix.mix(docs, block=32)
    rows = source_mix.times_taken(documents, schedule).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == 900 and all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1
    again = source_mix.times_taken(*source_mix.mix(docs, block=32)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    # Any stretch of the schedule holds the hot source near its weight.
    slots = [(r.slot, r.source) for r in schedule.join(documents, "doc_id").select("slot", "source").distinct().collect()]
    hot = [source == "hot" for _, source in sorted(slots, key=lambda x: x[0])]
    assert abs(np.mean(hot[:100]) - np.mean(hot)) < 0.1


def test_texts_hold_exactly_the_scheduled_words(spark):
    """Made-up documents, one far longer than its source's target and one in two rows."""
    rows = [(1, " " + " ".join(f"a{i}" for i in range(9000)) + "\n", "a"), (2, "b0  b1\nb2", "b"), (2, "b3 b4", "b"),
            (3, " ".join(f"c{i}" for i in range(700)), "c"), (4, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    documents, scheduled = source_mix.mix(docs, block=64)
    taken = {r.doc_id: r.taken for r in source_mix.times_taken(documents, scheduled).collect()}
    texts = source_mix.scheduled_texts(docs, scheduled).collect()
    words = Counter()
    for r in texts:
        words.update((r.doc_id, w) for w in r.text.split())
    for doc_id, n in taken.items():
        assert sum(k for (d, _), k in words.items() if d == doc_id) == n
    assert max(words.values()) <= 2 and 0 < taken[1] < 18000 and taken[1] % 9000
    # A document is one text each time it is taken, and only the last one of a source ends early.
    assert all(any(r.text == t[:len(r.text)] for i, t, _ in rows if i == r.doc_id) for r in texts)
    assert sorted(r.doc_id for r in texts) == sorted(
        i for i, _ in {(r.doc_id, r["round"]) for r in scheduled.collect()} for _ in range(1 + (i == 2)))


def test_excess_goes_to_the_others():
    shares = source_mix.targets(np.array([10.0, 100.0, 100.0]), np.array([3.0, 1.0, 2.0]), 315.0, 2)
    assert np.allclose(shares, [20, 295 / 3, 590 / 3])


def test_odd_and_empty_tables(odd_docs, odd_texts, no_docs):
    rows = source_mix.times_taken(*source_mix.mix(odd_docs)).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in odd_texts.items()}
    assert source_mix.times_taken(*source_mix.mix(no_docs)).count() == 0
