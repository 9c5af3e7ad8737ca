"""Streaming top-k selection by inner product for a batch of queries."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, positions_in_run

_TILE_SIZE = 512


class TopKInnerProducts:
    """Tracks the top `k` vectors per query, deduplicated by id. Ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self._queries, self._k = queries, k
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the top k of the queries at `query_rows` with `vectors`. `ids` must be unique."""
        for query_start in range(0, len(query_rows), _TILE_SIZE):
            for vector_start in range(0, len(ids), _TILE_SIZE):
                tile = slice(vector_start, vector_start + _TILE_SIZE)
                self._offer_tile(
                    query_rows[query_start : query_start + _TILE_SIZE],
                    ids[tile],
                    vectors[tile],
                )

    def _offer_tile(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        # Matrix multiplication may round the scores of identical vectors differently, so it only
        # selects candidates. Their scores are then recomputed by summing in component order.
        queries = self._queries[query_rows]
        approx_scores = queries @ vectors.T
        thresholds = self._scores[query_rows, -1]
        if len(ids) > self._k:
            unfilled = np.isinf(thresholds)
            thresholds[unfilled] = np.partition(approx_scores[unfilled], -self._k)[
                :, -self._k
            ]
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        query_idx, vector_idx = np.nonzero(
            approx_scores >= (thresholds - tolerance)[:, None]
        )
        is_duplicate = (self._ids[query_rows[query_idx]] == ids[vector_idx, None]) & (
            self._scores[query_rows[query_idx]] > -np.inf
        )
        query_idx, vector_idx = (
            query_idx[~is_duplicate.any(axis=1)],
            vector_idx[~is_duplicate.any(axis=1)],
        )
        if len(query_idx):
            scores = sum(
                q[query_idx] * v[vector_idx] for q, v in zip(queries.T, vectors.T)
            )
            self._merge(query_rows[query_idx], ids[vector_idx], scores)

    def _merge(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_rows = query_rows[run_start_mask(query_rows)]
        query_rows = np.append(query_rows, affected_rows.repeat(self._k))
        ids = np.append(ids, self._ids[affected_rows])
        scores = np.append(scores, self._scores[affected_rows])
        order = np.lexsort((ids, -scores, query_rows))
        ranks = positions_in_run(run_start_mask(query_rows[order]))
        top_k = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        self._ids[query_rows[top_k], ranks], self._scores[query_rows[top_k], ranks] = (
            ids[top_k],
            scores[top_k],
        )

    def found(self, query_ids: np.ndarray) -> list[np.ndarray]:
        """Return the current results as query id, vector id and score columns."""
        filled = self._scores > -np.inf
        return [
            query_ids.repeat(filled.sum(axis=1)),
            self._ids[filled],
            self._scores[filled],
        ]
