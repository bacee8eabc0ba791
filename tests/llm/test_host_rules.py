from pyspark.sql import functions as F

from tests.llm.conftest import PROSE, WORD
from vaultline.llm import host_rules


def plain_measures(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(lines), len(covered))


def test_measures_equal_a_plain_count(odd_texts):
    for doc_id, text in odd_texts.items():
        if doc_id not in (103, 104):  # too long for the plain count
            assert host_rules.measure(text or "") == plain_measures(text or "")
    assert host_rules.measure("a b a b a b a") == plain_measures("a b a b a b a")
    assert host_rules.measure("a b c x a b c # *") == plain_measures("a b c x a b c # *")


def test_a_bad_host_takes_its_good_documents_along_but_a_small_one_does_not(spark):
    good = " ".join(f"{w}{i}" for i in range(4) for w in PROSE.split())
    rows = [(i, "spam " * 60 if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good, f"host{i % 20}") for i in range(400)] + [(5000, "spam " * 60, "tiny"), (5001, good, None)]
    judged = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, host STRING")).collect()}
    assert len(judged) == len(rows)
    assert not judged[0].fails_base and not judged[0].kept
    assert judged[1000].kept and judged[5001].kept and not judged[5000].kept
    assert judged[5000].host_rate < judged[0].host_rate


def test_odd_and_empty_tables(odd_docs, no_docs, odd_texts):
    assert host_rules.judge(odd_docs.withColumn("host", F.col("source"))).where("kept IS NULL").count() == 0
    assert host_rules.judge(no_docs.withColumn("host", F.col("source"))).count() == 0
