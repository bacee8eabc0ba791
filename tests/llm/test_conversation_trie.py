"""All conversations here are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from vaultline.llm import conversation_trie

DDL = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def plain(conversations: dict[int, list[tuple[str, str]]]):
    """Every node of the tree, by spelling out all prefixes."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = []
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path],
                     sum(not children[p] for p in below[path]),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below[path] if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def trie_of(spark, conversations, width=8):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id BIGINT")
    found = conversation_trie.build_trie(spark.createDataFrame(rows, DDL), ids, width)
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("width", [1, 3, 8])
def test_nodes_equal_those_of_spelled_out_prefixes(spark, width):
    random = np.random.default_rng(7)
    said = {int(c): [("user", "ab"[random.integers(2)] * int(1 + random.integers(2))) for _ in range(random.integers(12))]
            for c in range(-20, 120)}
    said |= {1000 + i: [("user", "a"), ("assistant", "same")] for i in range(60)}
    said[5000] = [("user", f"turn {i}") for i in range(50)]
    said[5001] = said[5000][:33] + [("user", "")]
    assert trie_of(spark, said, width) == plain(said)


def test_only_silent_conversations(spark):
    assert trie_of(spark, {3: [], 2: []}) == plain({3: [], 2: []})


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "b"), (1, -3, "user", "a"), (2, 0, "", ""), (2, 9000, "user", "a"),
            (2, 9000, "user", "a"), (None, 1, "user", "x")]
    said = {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")]}
    found = conversation_trie.build_trie(spark.createDataFrame(rows, DDL)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain(said)
    assert conversation_trie.build_trie(spark.createDataFrame([], DDL)).count() == 0
