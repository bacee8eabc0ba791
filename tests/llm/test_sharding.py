from collections import Counter

from pyspark.sql import functions as F

from vaultline.llm import sharding


def test_every_row_has_one_slot_and_its_size(odd_docs, odd_texts):
    rows = sharding.shard(odd_docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(odd_texts)
    assert all(r.size == len((odd_texts[r.doc_id] or "").encode()) + 1 for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_are_even_although_one_text_fills_a_third(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("copy " * 20))
                                    .otherwise(F.concat(F.repeat(F.lit("x"), 95), F.col("id"))).alias("text"))
    rows = sharding.shard(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    mean = sum(sizes.values()) / 8
    assert len(sizes) == 8 and all(abs(n - mean) < 0.06 * mean for n in sizes.values())


def test_empty_table(no_docs):
    assert sharding.shard(no_docs).count() == 0
