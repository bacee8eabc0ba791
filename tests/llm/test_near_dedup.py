import random

from tests.llm.conftest import WORD
from vaultline.llm import near_dedup


def plain_groups(texts, percent=85):
    """Groups by comparing all pairs of full sets."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    texts = {}
    for family in range(12):
        base = [f"f{family}w{draw.randrange(5000)}" for _ in range(200)]
        for copy in range(16):
            edited = list(base)
            for _ in range(draw.randrange(0, 8)):
                edited[draw.randrange(200)] = f"new{draw.randrange(10 ** 6)}"
            texts[family * 100 + copy] = " ".join(edited)
    df = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    assert found(near_dedup.group_near_duplicates(df)) == plain_groups(texts)


def test_odd_and_empty_tables(odd_docs, odd_texts, no_docs):
    assert found(near_dedup.group_near_duplicates(odd_docs)) == plain_groups(odd_texts)
    assert near_dedup.group_near_duplicates(no_docs).count() == 0


def test_pairs_that_no_hub_has_are_found_in_blocks(spark):
    """Made-up texts, each a few words away from the one before it, under keys cut into many blocks."""
    draw = random.Random(5)
    words, texts = [f"w{i}" for i in range(150)], {}
    for i in range(60):
        words = list(words)
        words[draw.randrange(150)] = f"new{i}"
        texts[(i * 37) % 60] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    classes = docs.mapInArrow(near_dedup._profile, "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY, "
                                                   "sketch BINARY")
    none = spark.createDataFrame([], "doc_id BIGINT, component_id BIGINT")
    keys = near_dedup.shared_keys(classes)
    listed = [(r.hub, r.doc_id) for r in near_dedup.pairs_across_groups(keys, classes, none, block=8).collect()]
    pairs = set(listed)
    assert len(pairs) == len(listed)
    sets = {i: set(near_dedup.shingles(t).tolist()) for i, t in texts.items()}
    linked = {(i, j) for i in texts for j in texts
              if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert linked and linked <= pairs
