"""The texts here are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vaultline.llm import exact_dedup

BLANKS = dict.fromkeys(map(ord, " \t\n\v\f\r"))


def plain(rows):
    """What every row (doc_id, text) should give, by comparing the texts themselves."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(BLANKS)].append((-len(text or ""), doc_id))
    found = []
    for bare, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        found += [(doc_id, keep, len(members), doc_id == keep, digest) for _, doc_id in members]
    return sorted(found)


@pytest.mark.parametrize("content_hash", [
    exact_dedup.md5_bits, lambda text: F.substring(F.md5(text), 1, 1), lambda text: F.lit("same")],
    ids=["md5", "four bits", "no bits"])
def test_groups_equal_those_by_text_whatever_the_hash(odd_docs, content_hash):
    more = odd_docs.selectExpr("doc_id + 1000", "concat(' ', text, '\\t')").toDF("doc_id", "text")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    found = exact_dedup.find_copies(docs, content_hash).collect()
    assert sorted(map(tuple, found)) == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_one_row_stays_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (1, "other", 2), (2, "ab", 3), (None, "x", 4)],
                                 "doc_id BIGINT, text STRING, kept INT")
    assert [r.kept for r in exact_dedup.find_copies(docs).where("keep_id = 1 AND group_size = 3").collect()].count(True) == 1
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "a b", 1), (1, "other", 2), (None, "x", 4)]


def test_empty_table(no_docs):
    assert exact_dedup.find_copies(no_docs).count() == 0
    assert exact_dedup.without_copies(no_docs).count() == 0
