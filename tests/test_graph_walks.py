"""Graph walks against brute-force walks over the same small tables."""

from __future__ import annotations

import collections
import json

from tessera import jobs
from tessera.sources.tables import Store


def _requests(s: Store, action: str):
    return [(r.request_id, json.loads(r.body)) for r in
            s.admin_requests.filter(f"action = '{action}'").select("request_id", "body").collect()]


def test_descendants_match_breadth_first_walk(spark, small_root):
    s = Store(spark, small_root)
    nodes = {r.node_id: (r.label, r.project_id) for r in s.graph_nodes.select("node_id", "label", "project_id").collect()}
    children = collections.defaultdict(set)
    for e in s.graph_edges.select("src_id", "dst_id").collect():
        children[e.dst_id].add(e.src_id)
    category = {r.label: r.category for r in s.dictionary.select("label", "category").distinct().collect()}
    expected = set()
    for rid, body in _requests(s, "export"):
        if body.get("with_children") is not True:
            continue
        project = f"{body.get('program')}-{body.get('project')}"
        seeds = {i for i in body.get("ids") or [] if isinstance(i, str) and nodes.get(i, (None, None))[1] == project}
        seen, todo = set(seeds), list(seeds)
        while todo:
            for c in children[todo.pop()]:
                if c in nodes and nodes[c][1] == project and c not in seen:
                    seen.add(c)
                    todo.append(c)
        want = body.get("category")
        for n in seen:
            if n in seeds or want is None or category.get(nodes[n][0]) == want:
                expected.add((rid, n, nodes[n][0], n in seeds))
    got = {tuple(r) for r in jobs.descendants(spark, small_root).collect()}
    assert got == expected


def test_table_paths_match_depth_first_enumeration(spark, small_root):
    s = Store(spark, small_root)
    ids = {r.name: r.id for r in s.table_catalog.collect()}
    nxt = collections.defaultdict(set)
    for r in s.table_links.select("prev_node", "next_node").collect():
        nxt[r.prev_node].add(r.next_node)
    start, end = ids[jobs.SEARCH_START], ids[jobs.SEARCH_END]
    expected = set()

    def walk(path):
        for n in nxt[path[-1]]:
            if n in path:
                continue
            if n == end:
                expected.add(tuple(path + [n]))
            walk(path + [n])

    walk([start])
    got = {tuple(r.path) for r in jobs.find_table_paths(spark, small_root).collect()}
    assert got == expected
