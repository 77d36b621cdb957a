"""A hierarchical navigable small-world graph over one shard of vectors, held in flat numpy arrays.

Many points are inserted, and many queries answered, at once: each step expands the best open node of every search.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # neighbours chosen for a new node; the bottom layer stores up to three times as many
BUILD_WIDTH = 48
SEARCH_WIDTH = 160
_BATCH = 512


class SmallWorld:
    """``vectors`` (n, d) with, per layer, the rows of its nodes' neighbours, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> SmallWorld:
        """Link the rows of ``vectors``, which have one length, so that inner products order them like distances."""
        n = len(vectors)
        heights = (-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-heights, kind="stable")  # the highest first, so that the entry point never changes
        layers = [np.full((n, LINKS * (3 if layer == 0 else 1)), -1, np.int32) for layer in range(int(heights.max()) + 1)]
        graph = cls(vectors, layers, int(order[0]))
        done = 1
        while done < n:
            batch = order[done:done + min(_BATCH, done)]
            graph._insert(batch, heights)
            done += len(batch)
        return graph

    def _insert(self, batch: np.ndarray, heights: np.ndarray) -> None:
        points = self.vectors[batch]
        start = np.full((len(batch), 1), self.entry)
        for layer in range(len(self.layers) - 1, -1, -1):
            here = heights[batch] >= layer
            near, _ = self._search(points, start, layer, BUILD_WIDTH if here.any() else 1)
            start = near[:, :1]
            if here.any():
                new = batch[here]
                mates = self.vectors[new] @ self.vectors[new].T
                np.fill_diagonal(mates, -np.inf)
                closest = np.argsort(-mates, axis=1)[:, :LINKS]
                chosen = self._spread(new, np.concatenate([near[here], np.where(np.isfinite(
                    np.take_along_axis(mates, closest, 1)), new[closest], -1)], axis=1))
                self.layers[layer][new, :LINKS] = chosen
                self._link_back(layer, new, chosen)

    def _spread(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Choose neighbours that are closer to their node than to one another; fill up with the closest of the rest."""
        sims = np.where(near >= 0, np.einsum("bd,bkd->bk", self.vectors[nodes], self.vectors[near]), -np.inf)
        order = np.argsort(-sims, axis=1, kind="stable")
        near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
        among = self.vectors[near] @ self.vectors[near].transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            crowded = (taken[:, :k] & (among[:, k, :k] > sims[:, k, None])).any(1)
            taken[:, k] = ~crowded & (near[:, k] >= 0) & (taken.sum(1) < LINKS)
        rank = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        chosen = np.take_along_axis(near, rank, 1)
        return np.pad(chosen, ((0, 0), (0, LINKS - chosen.shape[1])), constant_values=-1)

    def _link_back(self, layer: int, new: np.ndarray, chosen: np.ndarray) -> None:
        """Add the new nodes to their neighbours' lists; a full list keeps the closest."""
        links = self.layers[layer]
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        touched = np.unique(target[target >= 0])
        source = np.concatenate([source[target >= 0], links[touched].ravel()])
        target = np.concatenate([target[target >= 0], np.repeat(touched, links.shape[1])])
        target, source = np.unique(np.stack([target, source]), axis=1)
        target, source = target[source >= 0], source[source >= 0]
        sims = np.einsum("ed,ed->e", self.vectors[target], self.vectors[source])
        order = np.lexsort((-sims, target))
        target, source = target[order], source[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        fits = place < links.shape[1]
        links[touched] = -1
        links[target[fits], place[fits]] = source[fits]

    def _search(self, queries: np.ndarray, start: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query, nearest first (-1 where there are fewer), and their products."""
        q, links, at = len(queries), self.layers[layer], np.arange(len(queries))[:, None]
        seen = np.zeros((q, len(self.vectors)), bool)
        found = np.full((q, width), -1)
        sims = np.full((q, width), -np.inf, self.vectors.dtype)
        found[:, :1], sims[:, 0] = start, np.einsum("qd,qd->q", queries, self.vectors[start[:, 0]])
        seen[at, start] = True
        open_ = found >= 0
        expand = min(4, width)
        while True:
            active = np.flatnonzero(open_.any(1))
            if len(active) == 0:
                return found, sims
            best = np.argsort(~open_[active], axis=1, kind="stable")[:, :expand]  # lists are sorted: the first open are the nearest
            rows = active[:, None]
            nodes = np.where(open_[rows, best], found[rows, best], -1)
            open_[rows, best] = False
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near] & (near >= 0)] = -1
            row, column = np.nonzero(near >= 0)
            new = near[row, column]
            seen[active[row], new] = True
            product = np.full(near.shape, -np.inf, sims.dtype)
            product[row, column] = np.einsum("ed,ed->e", queries[active[row]], self.vectors[new])
            all_sims = np.concatenate([sims[active], product], axis=1)
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            sims[active] = np.take_along_axis(all_sims, order, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), order, 1)
            fresh = np.concatenate([open_[active], near >= 0], axis=1)
            open_[active] = np.take_along_axis(fresh, order, 1)

    def nearest(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Rows of the ``width`` vectors with the largest products found for each query, -1 where there are fewer."""
        start = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.layers) - 1, 0, -1):
            start = self._search(queries, start, layer, 1)[0]
        return self._search(queries, start, 0, width)[0]
