"""The threshold algorithm of Fagin, Lotem and Naor (2001) for inner products, over one block of candidates.

Each dimension has a list of the candidates sorted by that component. A query scans a list from the top if its own
component is positive and from the bottom if it is negative, and computes the full score of every candidate it sees.
The values at the current depth give an upper bound on the score of any unseen candidate, so the query stops once
that bound falls below its kth best score. Queries scan in lockstep and share the candidates that any of them sees.
"""

from __future__ import annotations

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min
# Below this limit, doubles represent integers exactly, and their matrix product is many times faster.
_MAX_EXACT_DOUBLE = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


class SortedLists:
    """Candidate vectors and ``ids``, with the descending sort ``order`` and sorted ``values`` of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(-np.ascontiguousarray(vectors.T), axis=1).T
        self.values = np.take_along_axis(vectors, self.order, axis=0).astype(float)
        self.longest = np.linalg.norm(vectors, axis=1).max(initial=0)

    def bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any candidate not seen before ``depth``."""
        terms = queries * np.where(
            queries > 0, self.values[depth], self.values[-1 - depth]
        )
        return terms.sum(axis=1) + _ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1)

    def read(self, queries: np.ndarray, depths: slice) -> np.ndarray:
        """Return the candidates at ``depths`` in the lists that the queries need (sorted access)."""
        scan_descending = (queries > 0).any(axis=0)
        scan_ascending = (queries < 0).any(axis=0)
        # Always scan one list, so that an all-zero query still sees every candidate eventually.
        scan_descending[0] = True
        return np.append(
            self.order[depths, scan_descending],
            self.order[::-1][depths, scan_ascending],
        )


class TopKRankings:
    """Running top-``k`` ``scores`` and ``ids`` for a batch of queries, with ties broken by the smaller id.

    If ``own_ids`` is given, each query skips candidates that share its id. ``scored`` counts the pairs scored.
    """

    def __init__(
        self, queries: np.ndarray, k: int, own_ids: np.ndarray | None = None
    ) -> None:
        self._queries, self._own_ids = queries, own_ids
        self._longest = np.linalg.norm(queries, axis=1).max(initial=0)
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0

    def search(self, lists: SortedLists) -> None:
        """Search another block of candidates, using the results of earlier blocks for early termination."""
        is_exact = self._longest * lists.longest < _MAX_EXACT_DOUBLE
        queries = self._queries.astype(float) if is_exact else self._queries
        active = np.arange(len(queries))
        unseen = np.ones(len(lists.ids), bool)
        depth = 0
        while unseen.any():
            # If the bound equals the kth score, a candidate with a smaller id could still win the tie.
            active = active[
                lists.bounds(queries[active], depth) >= self.scores[active, -1]
            ]
            if not len(active):
                return
            depths = slice(depth, depth + depth // 2 + 1)
            scanned = np.zeros_like(unseen)
            scanned[lists.read(queries[active], depths)] = True
            newly_seen = np.flatnonzero(scanned & unseen)
            self._offer(
                active,
                lists.ids[newly_seen],
                queries[active] @ lists.vectors[newly_seen].astype(queries.dtype).T,
            )
            unseen[newly_seen], depth = False, depths.stop

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.scored += scores.size
        rows, columns = np.nonzero(
            scores >= self.scores[query_indices, -1:].astype(scores.dtype)
        )
        query_indices = query_indices[rows]
        ids = ids[columns]
        scores = scores[rows, columns].astype(np.int64)
        qualifies = (scores > self.scores[query_indices, -1]) | (
            ids < self.ids[query_indices, -1]
        )
        if self._own_ids is not None:
            qualifies &= ids != self._own_ids[query_indices]
        changed = np.unique(query_indices[qualifies])
        k = self.ids.shape[1]
        query_indices = np.append(np.repeat(changed, k), query_indices[qualifies])
        ids = np.append(self.ids[changed], ids[qualifies])
        scores = np.append(self.scores[changed], scores[qualifies])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.ids[changed], self.scores[changed] = ids[top_k], scores[top_k]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of each result."""
        has_score = self.scores != _NO_SCORE
        return np.nonzero(has_score)[0], self.ids[has_score], self.scores[has_score]
