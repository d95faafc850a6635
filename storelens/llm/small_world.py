"""Hierarchical navigable small-world graphs over unit vectors, searched in bulk.

Every vector belongs to the bottom layer, one in ``FANOUT`` also to the next,
and so on. A search starts from the few vectors of the top layer and walks
down; on each layer it keeps a beam of the most similar vectors found and
follows their links until none of them leads to a better one. All queries of a
call take each step together, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 16
LINKS = 16
BUILD_BEAM = 48
AUDITED = 64
WIDE = 16  # a beam of over one in so many vectors costs more than a full comparison
RECALL = 0.99
QUERIES_AT_ONCE = 1024


class SmallWorld:
    """A graph over the rows of ``vectors``, which have length 1."""

    def __init__(self, vectors: np.ndarray, seed: int = 42):
        self.vectors = vectors
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(vectors))
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # bottom last; members, links by vector
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // FANOUT)
        self.top = order[: sizes[-1]]
        for size in reversed(sizes[:-1]):
            self._add_layer(order[:size])

    def _add_layer(self, members: np.ndarray) -> None:
        links = np.full((len(self.vectors), 2 * LINKS), -1, dtype=np.int32)
        self.layers.append((members, links))
        done = 0
        while done < len(members):
            batch = members[done : done + max(4 * LINKS, done // 8)]
            near, similar = self._within(batch)
            if done:
                found, close = self._search(self.vectors[batch], BUILD_BEAM)
                near, similar = np.hstack([near, found]), np.hstack([similar, close])
            self._link(links, batch, near, similar)
            done += len(batch)

    def _within(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors of a batch to each of its own."""
        similar = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(similar, -np.inf)
        n = min(LINKS, len(batch))
        best = np.argpartition(-similar, n - 1, axis=1)[:, :n]
        return batch[best], np.take_along_axis(similar, best, axis=1)

    def _link(self, links: np.ndarray, batch: np.ndarray, near: np.ndarray, similar: np.ndarray) -> None:
        """Link each vector to near ones in different directions, and those back to it."""
        order = np.argsort(-similar, axis=1)
        near, similar = np.take_along_axis(near, order, axis=1), np.take_along_axis(similar, order, axis=1)
        chosen = np.full((len(batch), LINKS), -1, dtype=np.int64)
        count = np.zeros(len(batch), dtype=np.int64)
        for i in range(near.shape[1]):
            one = near[:, i]
            between = np.einsum("qld,qd->ql", self.vectors[chosen], self.vectors[one])
            between[chosen < 0] = -np.inf
            # the nearest quarter is always taken, so that tight groups hold together
            take = np.isfinite(similar[:, i]) & (count < LINKS) & ((between.max(axis=1) < similar[:, i]) | (count < LINKS // 4))
            take &= ~(chosen == one[:, None]).any(axis=1)
            chosen[take, count[take]] = one[take]
            count += take
        source, target = np.repeat(batch, LINKS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        old_from, slot = np.nonzero(links >= 0)
        pairs = np.unique(
            np.concatenate([np.stack([source, target], 1), np.stack([target, source], 1), np.stack([old_from, links[old_from, slot]], 1)]),
            axis=0,
        )
        close = np.einsum("pd,pd->p", self.vectors[pairs[:, 0]], self.vectors[pairs[:, 1]])
        order = np.lexsort((-close, pairs[:, 0]))
        pairs = pairs[order]
        rank = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
        pairs, rank = pairs[rank < links.shape[1]], rank[rank < links.shape[1]]
        links[:] = -1
        links[pairs[:, 0], rank] = pairs[:, 1]

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The beam of each query on the lowest layer so far: vectors (-1 for none) and similarities."""
        parts = [self._search_some(queries[i : i + QUERIES_AT_ONCE], beam) for i in range(0, len(queries), QUERIES_AT_ONCE)]
        return tuple(map(np.vstack, zip(*parts, strict=True)))

    def _search_some(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        similar = queries @ self.vectors[self.top].T
        n = min(4, len(self.top))
        best = np.argpartition(-similar, n - 1, axis=1)[:, :n]
        found, similar = self.top[best], np.take_along_axis(similar, best, axis=1)
        for i, (_, links) in enumerate(self.layers):
            width = beam if i == len(self.layers) - 1 else LINKS
            found, similar = self._widen(queries, links, found, similar, width)
        return found, similar

    def _widen(self, queries, links, found, similar, beam) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        pad = max(0, beam - found.shape[1])
        found = np.hstack([found, np.full((len(queries), pad), -1)])
        similar = np.hstack([similar, np.full((len(queries), pad), -np.inf)])
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True
        seen[rows, found] = True
        left = found >= 0  # whose links have not been followed
        while left.any():
            step = min(4, found.shape[1])
            best = np.argpartition(np.where(left, -similar, np.inf), step - 1, axis=1)[:, :step]
            follow = np.take_along_axis(found, best, axis=1)
            follow[~np.take_along_axis(left, best, axis=1)] = -1
            np.put_along_axis(left, best, False, axis=1)
            active = np.flatnonzero((follow >= 0).any(axis=1))
            follow = follow[active]
            new = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(active), -1)
            new[seen[active[:, None], new]] = -1
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[active[:, None], new] = True
            close = np.einsum("qnd,qd->qn", self.vectors[new], queries[active])
            close[new < 0] = -np.inf
            all_found, all_close = np.hstack([found[active], new]), np.hstack([similar[active], close])
            all_left = np.hstack([left[active], new >= 0])
            keep = np.argpartition(-all_close, beam - 1, axis=1)[:, :beam]
            found[active], similar[active] = np.take_along_axis(all_found, keep, 1), np.take_along_axis(all_close, keep, 1)
            left[active] = np.take_along_axis(all_left, keep, 1)
        return found, similar

    def _planted(self, least: float) -> np.ndarray:
        """Queries whose cosine with one stored vector each lies a tenth of the way from ``least`` to 1."""
        near = self.vectors[np.unique(np.linspace(0, len(self.vectors) - 1, AUDITED).astype(int))]
        away = np.random.default_rng(len(near)).normal(size=near.shape)
        away -= (away * near).sum(axis=1, keepdims=True) * near
        length = np.linalg.norm(away, axis=1, keepdims=True)
        cosine = least + (1 - least) / 10
        planted = cosine * near + np.sqrt(1 - cosine**2) * away / np.where(length > 0, length, 1)
        return planted / np.linalg.norm(planted, axis=1, keepdims=True)

    def within(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) with a cosine of ``least`` or more, in blocks.

        The beam starts small and doubles until it finds the links of evenly
        spread queries. As links may be too rare to tell, as many queries are
        planted just within reach of stored vectors. A query whose whole beam
        is similar enough may have more such vectors, so it is compared in full.
        """
        sample = queries[np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))]
        sample = np.vstack([sample, self._planted(least)])
        truth = (sample @ self.vectors.T >= least).sum(axis=1)
        beam = 2 * LINKS
        while self.layers and WIDE * beam < len(self.vectors):
            hits = (self._search(sample, beam)[1] >= least).sum(axis=1)
            if np.where(hits == beam, truth, hits).sum() >= RECALL * truth.sum():
                break
            beam *= 2
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[first : first + QUERIES_AT_ONCE]
            full = np.arange(len(some))
            if self.layers and WIDE * beam < len(self.vectors):
                found, similar = self._search(some, beam)
                linked = similar >= least
                full = np.flatnonzero(linked.all(axis=1))
                linked[full] = False
                query, slot = np.nonzero(linked)
                yield first + query, found[query, slot]
            query, vector = np.nonzero(some[full] @ self.vectors.T >= least)
            yield first + full[query], vector
