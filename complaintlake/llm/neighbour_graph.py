"""A hierarchical navigable small-world graph in numpy; many queries walk it at once.

Nodes are ordered by level, so each layer holds the first nodes of the order and
a node has the same number in every layer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LINKS = 16
BUILD_BEAM = 48
# Pairs of different vectors that an audit must see to judge the recall.
AUDITED_PAIRS = 200
# Comparing everything is faster than wider walks.
WIDEST_BEAM = 256


class Graph(NamedTuple):
    """``vectors`` have length 1; ``layers`` hold each node's neighbours, the bottom layer first, -1 for none."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of one layer closest to each query among those its walk meets, and their cosines."""
    beam = min(beam, len(links))
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
    seen[:, -1] = True
    seen[rows, entries] = True
    ids, cosines, fresh = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, dtype=np.float32), np.zeros((len(queries), beam), dtype=bool)
    ids[:, 0], cosines[:, 0], fresh[:, 0] = entries, np.einsum("qd,qd->q", queries, vectors[entries]), True
    while True:
        open_ = np.where(fresh, cosines, -np.inf)
        best = open_.argmax(axis=1)
        live = np.flatnonzero(open_[rows, best] > -np.inf)
        if not len(live):
            return ids, cosines
        at = best[live]
        fresh[live, at] = False
        near = links[ids[live, at]]
        new = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        found = np.einsum("qd,qkd->qk", queries[live], vectors[near])
        found[~new] = -np.inf
        merged = np.concatenate([cosines[live], found], axis=1)
        top = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        pick = lambda old, added: np.take_along_axis(np.concatenate([old[live], added], axis=1), top, 1)
        ids[live], fresh[live], cosines[live] = pick(ids, near), pick(fresh, new), np.take_along_axis(merged, top, 1)


def _spread(vectors: np.ndarray, candidates: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` neighbours for each node: the closest that no chosen one is closer to, then the closest others.

    Keeping neighbours in different directions is what connects tight groups to the rest.
    """
    order = np.argsort(-cosines, axis=1)
    candidates, cosines = np.take_along_axis(candidates, order, 1), np.take_along_axis(cosines, order, 1)
    between = np.einsum("ncd,ned->nce", vectors[candidates], vectors[candidates])
    chosen = np.zeros(candidates.shape, dtype=bool)
    for c in range(candidates.shape[1]):
        hidden = (chosen & (between[:, c] > cosines[:, c, None])).any(axis=1)
        chosen[:, c] = ~hidden & (chosen.sum(axis=1) < LINKS) & (cosines[:, c] > -np.inf)
    rank = np.where(cosines > -np.inf, np.where(chosen, 0, 1), 2) * candidates.shape[1] + np.arange(candidates.shape[1])
    first = np.argsort(rank, axis=1)[:, :LINKS]
    linked = np.where(np.take_along_axis(cosines, first, 1) > -np.inf, np.take_along_axis(candidates, first, 1), -1)
    return np.pad(linked, ((0, 0), (0, LINKS - linked.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, sources: np.ndarray) -> None:
    """Offer each source to the nodes it links to; those keep the best spread of old and new neighbours."""
    targets = links[sources].ravel()
    origin = np.repeat(sources, LINKS)[targets >= 0]
    targets = targets[targets >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", vectors[origin], vectors[targets]), targets))
    origin, targets = origin[order], targets[order]
    nodes, first = np.unique(targets, return_index=True)
    turn = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
    offered = np.full((len(nodes), LINKS), -1)
    early = turn < LINKS
    offered[np.searchsorted(nodes, targets[early]), turn[early]] = origin[early]
    offered[(offered[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
    for part in np.array_split(np.arange(len(nodes)), len(nodes) // 1024 + 1):
        candidates = np.concatenate([links[nodes[part]], offered[part]], axis=1)
        cosines = np.einsum("nd,nkd->nk", vectors[nodes[part]], vectors[candidates])
        cosines[candidates < 0] = -np.inf
        links[nodes[part]] = _spread(vectors, candidates, cosines)


def build(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, Graph]:
    """The order given to the vectors, and the graph over them in that order.

    Layers are built from the top.  The nodes of the layer above, and a few
    hundred at least, are linked by exact search; the others enter in batches.
    """
    levels = (-np.log(np.random.default_rng(seed).uniform(1e-12, 1, len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-levels, kind="stable")
    vectors, levels = vectors[order], levels[order]
    layers: list[np.ndarray] = []
    for level in range(int(levels[0]), -1, -1):
        size, above = int((levels >= level).sum()), int((levels > level).sum())
        links = np.full((size, LINKS), -1)
        done = min(size, max(above, 512))
        for rows in np.array_split(np.arange(done), done // 512 + 1):
            cosines = vectors[rows] @ vectors[:done].T
            cosines[np.arange(len(rows)), rows] = -np.inf
            near = np.argpartition(-cosines, min(BUILD_BEAM, done) - 1, axis=1)[:, :BUILD_BEAM]
            links[rows] = _spread(vectors, near, np.take_along_axis(cosines, near, 1))
        _link_back(vectors, links, np.arange(done))
        while done < size:
            rows = np.arange(done, min(size, done + min(done, 1024)))
            entries = _descend(Graph(vectors, [links, *layers]), vectors[rows])
            near, cosines = _walk(vectors, links, vectors[rows], entries, BUILD_BEAM)
            among = vectors[rows] @ vectors[rows].T
            np.fill_diagonal(among, -np.inf)
            close = np.argsort(-among, axis=1)[:, :LINKS]
            links[rows] = _spread(vectors, np.concatenate([near, rows[close]], axis=1), np.concatenate([cosines, np.take_along_axis(among, close, 1)], axis=1))
            _link_back(vectors, links, rows)
            done += len(rows)
        layers.insert(0, links)
    return order, Graph(vectors, layers)


def _descend(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """A node of the bottom layer close to each query, found through the layers above."""
    entries = np.zeros(len(queries), dtype=np.int64)
    for links in graph.layers[:0:-1]:
        ids, cosines = _walk(graph.vectors, links, queries, entries, 4)
        entries = ids[np.arange(len(queries)), cosines.argmax(axis=1)]
    return entries


def within(graph: Graph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, node)`` of cosine ``least`` or more that walks of width ``beam`` find.

    Where a whole beam lies within the limit there may be more, so that query
    walks again with a beam four times as wide.
    """
    entries = _descend(graph, queries)
    rows, found = np.arange(len(queries)), []
    while len(rows):
        again = []
        for part in np.array_split(rows, len(rows) // 512 + 1):
            ids, cosines = _walk(graph.vectors, graph.layers[0], queries[part], entries[part], beam)
            full = (cosines >= least).all(axis=1) & (ids.shape[1] < len(graph.vectors))
            query, place = np.nonzero((cosines >= least) & ~full[:, None])
            found.append((part[query], ids[query, place]))
            again.append(part[full])
        rows, beam = np.concatenate(again), 4 * beam
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def audited(graph: Graph, queries: np.ndarray, own: np.ndarray, least: float, beam: int = 32, recall: float = 0.99, audits: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Like ``within``, with the beam doubled until enough pairs of audited queries are found.

    The audit compares queries in random order with every node, ``audits`` of
    them at least, and goes on until ``AUDITED_PAIRS`` are seen.  ``own`` is each
    query's own node, or -1; a match with itself proves nothing and is not
    counted.  If all queries were compared, their pairs are the result.
    """
    order, pairs, done, true = np.random.default_rng(5).permutation(len(queries)), [(np.zeros(0, np.int64),) * 2], 0, 0
    while done < len(queries) and (done < audits or true < AUDITED_PAIRS):
        part = order[done : done + 256]
        query, node = np.nonzero(queries[part] @ graph.vectors.T >= least)
        pairs.append((part[query], node))
        true += int((node != own[part[query]]).sum())
        done += len(part)
    if done == len(queries):
        return tuple(np.concatenate(side) for side in zip(*pairs))
    sample = order[:done]
    while beam < len(graph.vectors):
        query, node = within(graph, queries[sample], least, beam)
        if (node != own[sample[query]]).sum() >= recall * true:
            break
        beam *= 2
        if beam > WIDEST_BEAM:
            return audited(graph, queries, own, least, audits=len(queries))
    return within(graph, queries, least, beam)
