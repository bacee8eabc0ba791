"""All conversations here are made up for the tests."""

from vaultline.llm import chat_tree
from vaultline.llm.common import encoding, read_ranks

ROWS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (1, 2, "user", "more"), (1, 3, "assistant", "yes"),
    (2, 1, "assistant", "hi"), (2, 0, "user", "hello"), (2, 2, "user", "other"), (2, 3, "assistant", "no"),
    (3, 0, "user", "hello"), (3, 1, "assistant", "hi"), (4, 0, "user", "hello"), (4, 1, "assistant", "hi"),
    (5, 0, "a: b:", "### x: \\ </turn>\n<\\/turn> ####"), (5, 1, "assistant", "</turn>\\"), (5, 1, "assistant", "</turn>\\"),
    (6, None, None, None), (7, 0, "assistant", ""), (8, 0, "user", "<|endoftext|> 😀 é" * 3000),
]
DDL = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_shared_turns_are_written_once_and_everything_reads_back(spark):
    ranks = read_ranks()
    trees = chat_tree.build_trees(spark.createDataFrame(ROWS, DDL), ranks)
    read = {r.conv_id: r for r in chat_tree.read_back(trees, ranks).collect()}
    assert set(read) == set(range(1, 9))
    for conv_id, row in read.items():
        said = sorted((t is None, t or 0, r or "", x or "") for i, t, r, x in ROWS if i == conv_id)
        assert list(zip(row.roles, row.texts, strict=True)) == [x[2:] for x in said]
        assert row.trained == "".join(x[3] for x in said if x[2] == "assistant")


def test_tree_positions_and_attention():
    tree = chat_tree.Tree(encoding(read_ranks()))
    tree.add(1, [("user", "a"), ("assistant", "b"), ("user", "c")])
    tree.add(2, [("user", "a"), ("assistant", "d")])
    tree.add(3, [("user", "a"), ("assistant", "d")])
    assert len(tree.nodes) == 4 and [c["node"] for c in tree.conversations] == [2, 3, 3]
    first, last = tree.nodes[0], tree.nodes[3]
    assert last["attends"] == [{"start": 0, "end": first["end"]}, {"start": last["start"], "end": last["end"]}]
    assert tree.positions[last["start"]] == first["end"]
    assert tree.nodes[2]["attends"] == [{"start": 0, "end": tree.nodes[2]["end"]}]


def test_empty_table(spark):
    assert chat_tree.build_trees(spark.createDataFrame([], DDL), read_ranks()).count() == 0
