"""Exact top-k cosine search over sparse vectors using a block-max inverted index.

Vectors get sequential ids and are partitioned into blocks. Each term's posting list stores its
maximum weight per block, so the sum of those maxima is an upper bound on any score in the block.
Search scans blocks by descending upper bound and stops when no remaining block can affect the top k
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011).
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_run_ids,
    concat_ranges,
    run_starts_and_lengths,
)

BLOCK_SIZE = 64


class BlockMaxIndex:
    """Inverted index built from flattened `terms`, positive `weights` and per-vector `lengths`."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
        term_count: int,
    ) -> None:
        order = np.argsort(terms, kind="stable")
        blocks, slots = np.divmod(lengths_to_run_ids(lengths)[order], BLOCK_SIZE)
        self._slots = slots.astype(np.uint8)
        self._weights = weights[order]
        self._block_count = len(lengths) // BLOCK_SIZE + 1

        # A section holds the postings for one (term, block) pair.
        self._starts, self._sizes = run_starts_and_lengths(
            run_start_mask(terms[order], blocks)
        )
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_section = np.searchsorted(
            terms[order][self._starts], np.arange(term_count + 1)
        )

    def _scores(
        self, blocks: np.ndarray, sections: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors in `blocks` that contain a query term.

        `blocks` must be sorted in ascending order.
        """
        block_mask = np.zeros(self._block_count, bool)
        block_mask[blocks] = True
        section_mask = block_mask[self._blocks[sections]]
        sections, sizes = sections[section_mask], self._sizes[sections[section_mask]]
        postings = concat_ranges(self._starts[sections], sizes)
        offsets = np.repeat(
            np.searchsorted(blocks, self._blocks[sections]) * BLOCK_SIZE, sizes
        )
        products = np.repeat(weights[section_mask], sizes) * self._weights[postings]
        scores = np.bincount(offsets + self._slots[postings], products)
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE, scores[hits]

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` vector ids and scores by positive dot product, breaking ties by id."""
        counts = self._first_section[terms + 1] - self._first_section[terms]
        sections = concat_ranges(self._first_section[terms], counts)
        weights = np.repeat(weights, counts)
        upper_bounds = np.bincount(
            self._blocks[sections], weights * self._maxima[sections]
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 8
        while len(pending):
            hit_ids, hit_scores = self._scores(
                np.sort(pending[:batch_size]), sections, weights
            )
            top_ids = np.append(top_ids, hit_ids)
            scores = np.append(scores, hit_scores)
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * BLOCK_SIZE < top_ids[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | can_win_tie]
        return top_ids, scores
