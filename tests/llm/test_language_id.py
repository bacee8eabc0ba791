import os

from pyspark.sql import functions as F

from vaultline.llm import language_id


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 1
    classifier = language_id.learn(docs.where(~held_out), per_language=50)
    found = language_id.identify(docs.where(held_out), classifier).join(docs.select("doc_id", "lang"), "doc_id")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.97 and score >= 0


def test_odd_texts_and_nothing_to_learn_from(odd_docs, no_docs):
    found = {r.doc_id: r for r in language_id.identify(odd_docs, language_id.learn(odd_docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {100, 101, 102, 108}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.learn(no_docs) is None
    assert {r.lang_pred for r in language_id.identify(odd_docs, None).collect()} == {"und"}
    assert language_id.identify(no_docs, None).count() == 0
