"""Format conversations as prefix trees, so that turns which many share are trained on once.

Conversations that begin with the same turns are sorted next to each other and merged into a
tree, whose turns are written depth first into one token sequence. Every token has the position
it has in its own conversation, and every turn lists the intervals of tokens it may attend to:
those of its ancestors and its own. So each path through the tree reads like a conversation of
its own. Only what assistants say is trained on.

A tree is closed when it has ``tree_tokens`` tokens or ``tree_conversations`` conversations, or
at the end of a task; the next one begins with the shared turns again. That keeps trees within
what a model can hold, and lets a first turn that a third of all conversations share spread
over many tasks.

Turns are written as ``### role: text</turn>`` and a line feed. Backslashes and what looks like
such marks inside a role or text are escaped with backslashes and read back unchanged.

Turns are ordered by number, those without one last, and equal numbers by role and text. Null
roles and texts are empty. Repeated rows are turns of their own. A conversation must fit into a
task's memory. An empty table gives no trees.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import encoding

CONTROL = re.compile(r"\\|#{3,}|</turn>")
ESCAPED = re.compile(r"\\(.)", re.S)
TURN = re.compile(r"### (.*?): (.*?)</turn>\n", re.S)
TRAINED = "assistant"

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
NODE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()),
                  ("attends", pa.list_(SPAN)), ("loss", SPAN)])
TREE = pa.schema([("tree_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
                  ("nodes", pa.list_(NODE)),
                  ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))])
TREE_DDL = ("tree_id BIGINT, ids ARRAY<INT>, positions ARRAY<INT>, nodes ARRAY<STRUCT<start: INT, end: INT, "
            "parent: INT, attends: ARRAY<STRUCT<start: INT, end: INT>>, loss: STRUCT<start: INT, end: INT>>>, "
            "conversations ARRAY<STRUCT<conv_id: BIGINT, node: INT>>")


def _mark(match: re.Match) -> str:
    found = match.group()
    return "<\\/turn>" if found[0] == "<" else "".join(f"\\{c}" for c in found)


def escape(text: str) -> str:
    """``text`` without any mark of the template."""
    return CONTROL.sub(_mark, text)


def head_of(role: str) -> str:
    """An escaped role, in which a colon does not end the role."""
    return escape(role).replace(": ", ":\\ ")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


class Tree:
    """A tree that grows by conversations in sorted order."""

    def __init__(self, bpe):
        self.bpe = bpe
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last conversation's turns and nodes

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.path.append((turn, self._grow(turn, self.path[-1][1] if self.path else -1)))
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def _grow(self, turn: tuple[str, str], parent: int) -> int:
        role, text = turn
        head, body, tail = (self.bpe.encode_ordinary(x) for x in (f"### {head_of(role)}: ", escape(text), "</turn>\n"))
        start = len(self.ids)
        said, end = start + len(head), start + len(head) + len(body) + len(tail)
        attends = list(self.nodes[parent]["attends"]) if parent >= 0 else []
        position = self.positions[self.nodes[parent]["end"] - 1] + 1 if parent >= 0 else 0
        if attends and attends[-1]["end"] == start:
            attends[-1] = {"start": attends[-1]["start"], "end": end}
        else:
            attends.append({"start": start, "end": end})
        self.ids += head + body + tail
        self.positions += range(position, position + end - start)
        self.nodes.append({"start": start, "end": end, "parent": parent, "attends": attends,
                           "loss": {"start": said, "end": said + len(body)} if role == TRAINED else None})
        return len(self.nodes) - 1


def build_trees(conversations: DataFrame, ranks: str, tree_tokens: int = 32_768,
                tree_conversations: int = 1024) -> DataFrame:
    """One row per tree of ``conversations`` (conv_id, turn, role, text).

    ``ranks`` is a BPE rank file's text. A conversation longer than ``tree_tokens`` still gets a
    whole tree.
    """
    said = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    keyed = grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"),
                           F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, tree_id = encoding(ranks), TaskContext.get().partitionId() << 40
        tree = Tree(bpe)

        def closed() -> pa.RecordBatch:
            row = {"tree_id": tree_id, "ids": tree.ids, "positions": tree.positions, "nodes": tree.nodes,
                   "conversations": tree.conversations}
            return pa.RecordBatch.from_pylist([row], TREE)

        for batch in batches:
            for i in range(batch.num_rows):
                conv_id, roles, said = (batch.column(c)[i].as_py() for c in ("conv_id", "roles", "texts"))
                tree.add(conv_id, list(zip(roles, said, strict=True)))
                if len(tree.ids) >= tree_tokens or len(tree.conversations) >= tree_conversations:
                    yield closed()
                    tree, tree_id = Tree(bpe), tree_id + 1
        if tree.conversations:
            yield closed()

    return ordered.select("conv_id", "roles", "texts").mapInArrow(grow, TREE_DDL)


def read_back(trees: DataFrame, ranks: str) -> DataFrame:
    """Each conversation as its tokens say it: formatted, turn by turn, and what is trained on."""
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("roles", pa.list_(pa.string())),
                        ("texts", pa.list_(pa.string())), ("trained", pa.string())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.asarray(batch.column("ids")[i].values)
                nodes = batch.column("nodes")[i].as_py()
                rows = []
                for conversation in batch.column("conversations")[i].as_py():
                    node = nodes[conversation["node"]]
                    formatted = bpe.decode([t for s in node["attends"] for t in ids[s["start"]:s["end"]].tolist()])
                    trained = []
                    while node:
                        if node["loss"]:
                            trained.append(unescape(bpe.decode(ids[node["loss"]["start"]:node["loss"]["end"]].tolist())))
                        node = nodes[node["parent"]] if node["parent"] >= 0 else None
                    turns = parse(formatted)
                    rows.append({"conv_id": conversation["conv_id"], "formatted": formatted,
                                 "roles": [r for r, _ in turns], "texts": [t for _, t in turns],
                                 "trained": "".join(reversed(trained))})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return trees.select("ids", "nodes", "conversations").mapInArrow(
        read, "conv_id BIGINT, formatted STRING, roles ARRAY<STRING>, texts ARRAY<STRING>, trained STRING")
