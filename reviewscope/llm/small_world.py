"""A hierarchical navigable small-world graph over unit vectors, built and searched many vectors at a time.

Nodes are added in random order, so the first nodes of the graph are a sample of all. The links as they were
when the graph was a sixteenth of its size (and a sixteenth of that, and so on) are its upper levels. A
search compares its vector with the first nodes, then follows links on ever larger levels to ever nearer nodes.

Vectors that are very close would only link to each other, so a vector within ``radius`` of a node joins
that node's ball and is no node itself.
"""

from __future__ import annotations

import numpy as np

LINKS, NEW_LINKS = 24, 12  # links a node may have, and those it starts with
FIRST, GROWTH = 64, 16  # nodes of the top level, and how much larger each level below is
_BLOCK = 256


class SmallWorld:
    """``vectors[order]`` are the nodes, ``links`` their links per level, ``ball[k]`` the node that vector k belongs to."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray, levels: list[np.ndarray], ball: np.ndarray):
        self.order, self.levels, self.ball = order, levels, ball
        self.nodes = np.vstack([vectors[order], np.zeros((1, vectors.shape[1]))]).astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray, closest: float, beam: int = 32) -> SmallWorld:
        """The graph of unit ``vectors``; one with a cosine of ``closest`` or more to a node joins its ball."""
        count = len(vectors)
        graph = cls(vectors, np.zeros(0, int), [np.zeros((0, LINKS), np.int32)], np.zeros(count, np.int32))
        graph.nodes = np.zeros((count + 1, vectors.shape[1]), np.float32)
        graph.order = np.zeros(count, np.int64)
        places, size, done = np.random.default_rng(11).permutation(count), 0, 0
        while done < count:
            new = places[done:done + min(2 * _BLOCK, max(FIRST, size // 4))]
            done += len(new)
            found, near = graph._search(vectors[new].astype(np.float32), beam, size)
            size = graph._add(vectors, new, found, near, size, closest)
        graph.order, graph.nodes = graph.order[:size], np.vstack([graph.nodes[:size], graph.nodes[-1:] * 0])
        return graph

    def _add(self, vectors: np.ndarray, new: np.ndarray, found: np.ndarray, near: np.ndarray, size: int, closest: float) -> int:
        """Add the vectors ``new``, of which a search found the nodes ``found``; returns the new number of nodes."""
        own = vectors[new].astype(np.float32)
        among = own @ own.T
        covered = near.max(axis=1, initial=-2) >= closest
        self.ball[new[covered]] = found[covered, :1].ravel()
        is_node, close = ~covered, np.tril(among >= closest, -1)
        for k in np.flatnonzero(is_node & close.any(axis=1)).tolist():
            earlier = np.flatnonzero(close[k] & is_node)
            if len(earlier):
                is_node[k], covered[k] = False, True
                self.ball[new[k]] = -1 - earlier[np.argmax(among[k, earlier])]
        places = np.cumsum(is_node) - 1 + size
        late = self.ball[new] < 0
        self.ball[new[late]] = places[-1 - self.ball[new[late]]]
        if not is_node.any():
            return size
        kept, places = new[is_node], places[is_node]
        self.ball[kept], self.order[places], self.nodes[places] = places, kept, own[is_node]
        among = among[is_node][:, is_node]
        np.fill_diagonal(among, -2)
        nearest = np.argsort(-among, axis=1)[:, :2 * NEW_LINKS]
        found = np.hstack([found[is_node], np.where(np.take_along_axis(among, nearest, 1) > -2, places[nearest], -1)])
        near = np.where(found >= 0, np.hstack([near[is_node], np.take_along_axis(among, nearest, 1)]), -2)
        chosen = self._spread_out(found, near, NEW_LINKS)

        end = size + len(kept)
        links = np.full((end, LINKS), -1, np.int32)
        links[:size], links[places, :NEW_LINKS] = self.levels[-1], chosen
        self._link_back(links, np.repeat(places, NEW_LINKS), chosen.ravel())
        # The level above stays as it is once this one has grown large enough.
        if size >= GROWTH * (len(self.levels[-2]) if len(self.levels) > 1 else FIRST):
            self.levels.append(links)
        else:
            self.levels[-1] = links
        return end

    def _spread_out(self, found: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of each row's nodes: first those nearer to the row's vector than to any node chosen before, then the nearest."""
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        chosen = np.zeros(found.shape, bool)
        for first in range(0, len(found), _BLOCK):
            rows = slice(first, first + _BLOCK)
            ends = self.nodes[found[rows]]
            between = ends @ ends.transpose(0, 2, 1)
            for k in range(found.shape[1]):
                chosen[rows, k] = ~(chosen[rows] & (between[:, k] > near[rows, k, None])).any(axis=1)
        chosen &= found >= 0
        best = np.argsort(-(near + 4 * chosen), axis=1, kind="stable")[:, :count]
        chosen = np.take_along_axis(found, best, 1)
        return np.pad(chosen, ((0, 0), (0, count - chosen.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Give the nodes ``ends`` links to ``starts``; a node that has too many keeps the best."""
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        closeness = np.einsum("nd,nd->n", self.nodes[starts], self.nodes[ends])
        order = np.lexsort((-closeness, ends))
        starts, ends = starts[order], ends[order]
        nodes, begins, counts = np.unique(ends, return_index=True, return_counts=True)
        rank = np.arange(len(ends)) - np.repeat(begins, counts)
        incoming = np.full((len(nodes), LINKS), -1, np.int64)
        row = np.repeat(np.arange(len(nodes)), counts)
        incoming[row[rank < LINKS], rank[rank < LINKS]] = starts[rank < LINKS]
        incoming[(incoming[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        both = np.hstack([links[nodes], incoming])
        full = (both >= 0).sum(axis=1) > LINKS
        links[nodes[~full]] = -np.sort(-both[~full], axis=1)[:, :LINKS]
        if full.any():
            near = np.where(both[full] >= 0, np.einsum("nkd,nd->nk", self.nodes[both[full]], self.nodes[nodes[full]]), -2)
            links[nodes[full]] = self._spread_out(both[full], near, LINKS)

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Per vector, the ``beam`` nearest nodes found (-1 where there are fewer) and their cosines, nearest first."""
        return self._search(vectors.astype(np.float32), beam, len(self.order))

    def _search(self, vectors: np.ndarray, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        beam = min(beam, size)
        found, near = np.full((len(vectors), beam), -1), np.full((len(vectors), beam), -2, np.float32)
        for first in range(0, len(vectors) if size else 0, _BLOCK):
            part = vectors[first:first + _BLOCK]
            close = part @ self.nodes[:min(FIRST, size)].T
            at = np.argsort(-close, axis=1)[:, :max(4, beam if size <= FIRST else 0)]
            for level, links in enumerate(self.levels):
                at = self._follow(part, links, at, beam if level == len(self.levels) - 1 else 8)
            rows = slice(first, first + len(part))
            found[rows, :at.shape[1]] = at
            near[rows] = np.where(found[rows] >= 0, np.einsum("nkd,nd->nk", self.nodes[found[rows]], part), -2)
        return found, near

    def _follow(self, vectors: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int, step: int = 4) -> np.ndarray:
        """The nearest nodes that links lead to, nearest first, keeping the ``beam`` best of each vector on the way."""
        size, count = len(links), len(vectors)
        seen = np.zeros((count, size + 1), bool)
        seen[:, size] = True
        seen[np.arange(count)[:, None], start] = True
        best = np.full((count, beam), -1)
        width = min(beam, start.shape[1])
        best[:, :width] = start[:, :width]
        near = np.where(best >= 0, np.einsum("nkd,nd->nk", self.nodes[best], vectors), -2).astype(np.float32)
        to_do = best >= 0
        active = np.arange(count)
        while len(active):
            ahead = np.where(to_do[active], near[active], -3)
            picked = np.argpartition(-ahead, min(step, beam - 1), axis=1)[:, :step]
            real = np.take_along_axis(ahead, picked, 1) > -3
            to_do[active[:, None], picked] = False
            reached = np.where(real[:, :, None], links[best[active[:, None], picked]], -1).reshape(len(active), -1)
            reached = np.sort(np.where(reached < 0, size, reached), axis=1)
            fresh = ~seen[active[:, None], reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            row, column = np.nonzero(fresh)
            ends = reached[row, column]
            seen[active[row], ends] = True
            closeness = np.full(reached.shape, -2, np.float32)
            closeness[row, column] = np.einsum("nd,nd->n", self.nodes[ends], vectors[active[row]])
            all_near = np.hstack([near[active], closeness])
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, top, 1)
            best[active] = np.take_along_axis(np.hstack([best[active], np.where(fresh, reached, -1)]), top, 1)
            to_do[active] = np.take_along_axis(np.hstack([to_do[active], fresh]), top, 1)
            active = active[to_do[active].any(axis=1)]
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(best, order, 1)
