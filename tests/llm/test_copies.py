"""Exact and near copies against brute force."""

import re

import numpy as np

from complaintlake.llm import exact_copies, near_copies, near_vectors, neighbour_graph


def _groups(nodes, linked):
    top = {n: n for n in nodes}

    def root(n):
        while top[n] != n:
            n = top[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                top[max(x, y)] = min(x, y)
    return {n: root(n) for n in nodes}


def test_exact_copies(spark):
    texts = {5: "a  b", 3: "a\tb", 9: "a b ", 1: None, 2: "", 4: "x" * 200_000, 7: "a b"}
    rows = spark.createDataFrame([(i, t, True) for i, t in texts.items()], "doc_id long, text string, kept boolean")
    found = exact_copies.mark_copies(spark, exact_copies.with_digest(rows.unionByName(rows.where("doc_id = 3")))).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {(5, 3, 4), (3, 3, 4), (7, 3, 4), (9, 9, 1), (1, 1, 2), (2, 1, 2), (4, 4, 1)}
    assert sorted(r["doc_id"] for r in found if r["kept"]) == [1, 3, 4, 9]
    assert exact_copies.mark_copies(spark, exact_copies.with_digest(rows.limit(0))).count() == 0


def test_near_copies(spark):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = {100: None, 101: "", 102: "two words", 103: "TWO\twords"}
    for group in range(6):
        base = list(random.choice(words, 120))
        for i in range(12):
            copy = list(base)
            for at in random.integers(0, 120, i // 2):
                copy[at] = "new"
            texts[group * 12 + i] = " ".join(copy)
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    expected = _groups(sorted(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    result = near_copies.near_copies(spark, rows, words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in result} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in result} == {i: len(s) for i, s in sets.items()}
    assert near_copies.near_copies(spark, rows.limit(0)).count() == 0


def test_near_vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + random.normal(scale=0.05, size=(30, 16)), base[:5]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = units @ units.T >= 0.95
    expected = _groups(range(len(vectors)), lambda a, b: close[a, b]) | {i: i for i in range(len(vectors), len(vectors) + len(odd))}
    result = near_vectors.near_vectors(spark, rows).collect()
    assert {r["vec_id"]: r["component_id"] for r in result} == expected
    assert {r["vec_id"]: r["n_links"] for r in result} == {i: int(close[i].sum()) - 1 if i < len(vectors) else 0 for i in expected}


def test_rare_links_are_not_hidden_by_matches_with_itself():
    vectors = np.random.default_rng(2).normal(size=(3000, 32)).astype(np.float32)
    vectors[1] = vectors[0] + 0.01
    order, graph = neighbour_graph.build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    first, second = (int(np.flatnonzero(order == i)[0]) for i in (0, 1))
    for layer in graph.layers:
        layer[layer == second] = -1  # no walk can reach it
    query, node = neighbour_graph.audited(graph, graph.vectors, np.arange(3000), 0.95)
    assert {(q, n) for q, n in zip(query.tolist(), node.tolist()) if q != n} == {(first, second), (second, first)}


def test_links_that_no_walk_reaches_are_found():
    base = np.random.default_rng(3).normal(size=(1500, 32)).astype(np.float32)
    vectors = np.concatenate([base, base + 0.01])
    order, graph = neighbour_graph.build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    for layer in graph.layers:
        layer[np.isin(layer, np.flatnonzero(order >= 2700))] = -1
    query, node = neighbour_graph.audited(graph, graph.vectors, np.arange(3000), 0.95)
    assert (query != node).sum() == 3000
