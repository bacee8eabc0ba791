"""Graph and approximate reports against brute-force versions computed in Python."""

import os
from collections import defaultdict, deque

import duckdb
import pytest

from tests.conftest import data_root
from vaultline.plans import graph_reports


def _rows(sql, data_dir):
    con = duckdb.connect()
    for t in ("dialogs", "group_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invite_chain_depth_is_shortest_path(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    log = _rows("SELECT group_id, user_id, user_id_from, event FROM group_log", data_dir)
    edges, roots = defaultdict(set), defaultdict(set)
    for g, u, f, e in log:
        if u is None:
            continue
        if e == "add" and f is not None:
            edges[(g, f)].add(u)
        if (e == "add" and f is None) or e == "create":
            roots[g].add(u)
    expected = {}
    for g, rs in roots.items():
        queue = deque((r, 0) for r in rs)
        seen = {r: 0 for r in rs}
        while queue:
            u, d = queue.popleft()
            for v in edges.get((g, u), ()):
                if v not in seen:
                    seen[v] = d + 1
                    queue.append((v, d + 1))
        expected.update({(g, u): d for u, d in seen.items()})
    got = {(r.group_id, r.user_id): r.depth for r in graph_reports.invite_chain_depth(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pairs = _rows("SELECT message_from, message_to FROM dialogs WHERE message_type IS NULL AND message_from IS NOT NULL "
                  "AND message_to IS NOT NULL AND message_from <> message_to", data_dir)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.user_id: (r.component_id, r.component_size)
           for r in graph_reports.dm_contact_components(spark, data_dir).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path 1-2-...-200 plus a separate pair, built for the test.
    rows = [(None, i, i + 1) for i in range(1, 200)] + [(None, 500, 501)]
    from vaultline.operators import graph
    df = spark.createDataFrame(rows, "message_type BIGINT, message_from BIGINT, message_to BIGINT")
    got = {r.user_id: (r.component_id, r.component_size)
           for r in graph.connected_components(graph.contact_edges(df)).collect()}
    assert got == {**{i: (1, 200) for i in range(1, 201)}, 500: (500, 2), 501: (500, 2)}
