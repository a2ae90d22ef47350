"""A hierarchical navigable small-world graph over the vectors of one shard, built and searched in batches.

Layer 0 holds every vector and each layer above about one in sixteen of the
layer below. A search walks greedily down to layer 0 and there keeps a beam
of the best vectors seen, expanding the best few until none is left to
expand. Whole batches of queries move together, so the work is array
arithmetic. Vectors are unit length; similarity is their dot product.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
BATCH = 512
EXPANDED = 4


def _search_layer(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int):
    """Ids and similarities of the ``width`` best vectors found per query, best first; -1 where there are fewer."""
    count = len(queries)
    visited = np.zeros((count, len(links)), bool)
    ids = np.full((count, width), -1, np.int64)
    near = np.full((count, width), -2, np.float32)
    opened = np.ones((count, width), bool)
    ids[:, 0], opened[:, 0] = entry, False
    near[:, 0] = np.einsum("qd,qd->q", vectors[entry], queries)
    visited[np.arange(count), entry] = True
    active = np.arange(count)
    while len(active):
        pending = np.where(opened[active], -3, near[active])
        step = min(EXPANDED, width)
        pick = np.argpartition(-pending, step - 1, axis=1)[:, :step]
        usable = np.take_along_axis(pending, pick, 1) > -3
        busy = usable.any(axis=1)
        active, pick, usable = active[busy], pick[busy], usable[busy]
        if not len(active):
            break
        opened[active[:, None], pick] = True
        found = np.where(usable[:, :, None], links[ids[active[:, None], pick]], -1).reshape(len(active), -1)
        found.sort(axis=1)
        fresh = found >= 0
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        fresh &= ~visited[active[:, None], found]
        row, col = np.nonzero(fresh)
        node = found[row, col]
        visited[active[row], node] = True
        similarity = np.full(found.shape, -2, np.float32)
        similarity[row, col] = np.einsum("nd,nd->n", vectors[node], queries[active[row]])
        all_near = np.concatenate([near[active], similarity], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(all_near, best, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, found, -1)], axis=1), best, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), best, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours per row: first those closer to the row's vector than to any chosen one, then the nearest."""
    order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * degree]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[ids]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        covered = (chosen & (between[:, i] > near[:, i : i + 1])).any(axis=1)
        chosen[:, i] = (ids[:, i] >= 0) & ~covered
    order = np.argsort(~chosen * 2 + (ids < 0), axis=1, kind="stable")[:, :degree]
    out = np.full((len(ids), degree), -1, np.int64)
    out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 5):
        level = (-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(DEGREE)).astype(int)
        #: Positions in the caller's array; each layer is a prefix of this order.
        self.order = np.argsort(-level, kind="stable")
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        self.layers: list[np.ndarray] = []
        for at in range(level.max(), -1, -1):
            self._add_layer(int((level >= at).sum()), 2 * DEGREE if at == 0 else DEGREE)

    def _entry(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """Where to start below ``layers``: the best vector that a narrow beam finds on the way down."""
        entry = np.zeros(len(queries), np.int64)
        for links in layers:
            entry = _search_layer(links, self.vectors, queries, entry, 4)[0][:, 0]
        return entry

    def _add_layer(self, size: int, degree: int) -> None:
        links = np.full((size, degree), -1, np.int64)
        start = 0
        while start < size:
            stop = min(size, start + BATCH)
            new = self.vectors[start:stop]
            among = new @ new.T
            np.fill_diagonal(among, -2)
            width = min(2 * degree, len(new))
            best = np.argpartition(-among, width - 1, axis=1)[:, :width]
            near = np.take_along_axis(among, best, 1)
            ids = np.where(near > -2, best + start, -1)
            if start:
                old, old_near = _search_layer(links[:start], self.vectors, new, self._entry(new, self.layers) % start, 3 * degree)
                ids, near = np.concatenate([ids, old], axis=1), np.concatenate([near, old_near], axis=1)
            links[start:stop] = _spread(self.vectors, ids, near, degree)
            self._link_back(links, start, stop)
            start = stop
        self.layers.append(links)

    def _link_back(self, links: np.ndarray, start: int, stop: int) -> None:
        degree = links.shape[1]
        source = np.repeat(np.arange(start, stop), degree)
        target = links[start:stop].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, sizes)
        row, close = np.repeat(np.arange(len(nodes)), sizes), place < degree
        added = np.full((len(nodes), degree), -1, np.int64)
        added[row[close], place[close]] = source[close]
        ids = np.concatenate([links[nodes], added], axis=1)
        ids.sort(axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        similarity = np.where(ids >= 0, np.einsum("rkd,rd->rk", self.vectors[ids], self.vectors[nodes]), -2)
        links[nodes] = _spread(self.vectors, ids, similarity, degree)

    def within(self, queries: np.ndarray, similarity: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, position) found at ``similarity`` or more; a beam that such vectors fill is widened."""
        rows, found = [], []
        for start in range(0, len(queries), BATCH):
            left, beam = np.arange(start, min(len(queries), start + BATCH)), width
            entry = self._entry(queries[left], self.layers[:-1])
            while len(left):
                beam = min(beam, len(self.vectors))
                ids, near = _search_layer(self.layers[-1], self.vectors, queries[left], entry, beam)
                full = (near[:, -1] >= similarity) & (beam < len(self.vectors))
                row, col = np.nonzero((near >= similarity) & ~full[:, None])
                rows.append(left[row]), found.append(self.order[ids[row, col]])
                left, entry, beam = left[full], entry[full], 4 * beam
        return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, int)])

    def audited_width(self, similarity: float, recall: float, sample: int = 256) -> int:
        """Smallest beam, doubled from 16, that finds ``recall`` of the true pairs and nearest vectors of evenly spaced audit queries."""
        queries = self.vectors[:: max(1, len(self.vectors) // sample)]
        exact = queries @ self.vectors.T
        own = np.arange(0, len(self.vectors), max(1, len(self.vectors) // sample))
        exact[np.arange(len(own)), own] = -2
        wanted = (exact >= similarity) | (exact == exact.max(axis=1, keepdims=True))
        width = 16
        while width < len(self.vectors):
            seen = np.zeros(wanted.shape, bool)
            for start in range(0, len(queries), BATCH):
                part = queries[start : start + BATCH]
                ids, _ = _search_layer(self.layers[-1], self.vectors, part, self._entry(part, self.layers[:-1]), width)
                row, col = np.nonzero(ids >= 0)
                seen[start + row, ids[row, col]] = True
            crowded = wanted.sum(axis=1) >= width  # ``within`` widens these by itself
            if (seen & wanted)[~crowded].sum() >= recall * wanted[~crowded].sum():
                return width
            width *= 2
        return len(self.vectors)
