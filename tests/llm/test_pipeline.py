import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from vaultline.llm import secrets
from vaultline.llm.common import encoding, read_ranks


def test_stages_keep_the_columns_and_clean_documents(spark, odd_docs, odd_texts):
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) AS BIGINT) AS n_chars")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.dtypes == docs.dtypes
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(1, 19)) <= ids and not ids & {100, 101, 102, 104, 106, 108}


def test_language_stage_drops_gibberish_and_keeps_unlabelled_corpora(spark, sf001):
    """The gibberish is made up of random letters."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    random = np.random.default_rng(1)
    noise = [(10 ** 9 + i, "".join(random.choice(list("bcdfghjklmnpqrstvwxz   "), 400)), None) for i in range(50)]
    kept = corpus_pipeline.known_language(spark, docs.unionByName(spark.createDataFrame(noise, docs.schema)), "")
    n, odd = kept.agg(F.count("*"), F.count_if(F.col("doc_id") >= 10 ** 9)).first()
    assert odd <= 2 and n - odd > 0.98 * docs.where("text rlike '[a-z]'").count()
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).where("text rlike '[a-z]'")
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == unlabelled.count()


def test_mixed_documents_are_packed_whole(spark):
    """Made-up documents of very different lengths: each time one is taken, its tokens follow each other."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(40 * i % 3000)), "en", f"s{i % 3}", i) for i in range(60)],
                                 "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    taken = corpus_pipeline.mixed(spark, docs, "")
    assert taken.drop("slot").dtypes == docs.dtypes
    copies = {(r.doc_id, r.slot): r.text for r in taken.collect()}
    pieces = {}
    for r in corpus_pipeline.packed(spark, taken, "").collect():
        pieces.setdefault((r.doc_id, r.copy), []).append(r)
    assert set(pieces) == set(copies) and len(copies) > 60
    bpe = encoding(read_ranks())
    in_sequence = {}
    for key, parts in pieces.items():
        parts.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts])
        assert ids.tolist() == [*bpe.encode_ordinary(copies[key]), 1] and len(ids) == parts[0].doc_tokens
        for r in parts:
            assert in_sequence.setdefault((r.sequence_id, r.doc_id), r.copy) == r.copy


def test_columns_named_like_those_of_the_stages(spark):
    """A made-up secret is redacted in its own row only, where two rows share an id."""
    clash = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, found STRING, blob STRING, taken STRING, slot BIGINT"
    rows = [(1, "password = abcdefgh12345 end", "en", "a", 0, "f", "b", "t", 9), (1, "nothing to hide in this text", "en", "a", 0, "f", "b", "t", 9)]
    docs = spark.createDataFrame(rows, clash)
    clean = corpus_pipeline.without_secrets(spark, docs, "")
    assert clean.columns == docs.columns
    assert {r.text for r in clean.collect()} == {rows[1][1], secrets.REDACTED + " end"}
    assert corpus_pipeline.mixed(spark, docs, "").columns == docs.columns
