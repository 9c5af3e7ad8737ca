"""Suffix sorting for a block of text: a fixed-depth radix sort and a searchable suffix array."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, positions_in_run, in_multi_row_run

DIGIT_BYTES = 8

# Sentinel token id that no match can extend across.
SEPARATOR_ID = 0


def radix_digits(data: np.ndarray, width: int = DIGIT_BYTES) -> np.ndarray:
    """Read `width` bytes at each position as a big-endian integer, zero-padded past the end."""
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digits = np.ndarray(len(data), ">u8", padded, strides=1)
    return digits if width == DIGIT_BYTES else digits >> 8 * (DIGIT_BYTES - width)


def sort_to_depth(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes using a most-significant-digit radix sort.

    The suffixes at `starts` are already grouped, as marked by `is_group_start`. Each pass reads the
    next digit of the suffixes that are still tied and splits the groups in which it differs.
    Returns the sort order and the final group-start mask; each group holds one window's occurrences.
    """
    width = min(DIGIT_BYTES, depth)
    digits = radix_digits(data, width).astype(np.uint64)
    order = np.arange(len(starts))
    is_group_start = is_group_start.copy()
    tied = np.flatnonzero(in_multi_row_run(is_group_start))
    positions = starts[tied]
    is_first = is_group_start[tied]
    for offset in range(0, depth, width):
        digit = digits[min(offset, depth - width) :].take(positions)
        digit_differs = run_start_mask(digit) & ~is_first
        if not digit_differs.any():
            continue
        group_ids = np.cumsum(is_first)
        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[group_ids[digit_differs]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        sorted_idx = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
        positions[to_sort], order[tied[to_sort]] = (
            positions[sorted_idx],
            order[tied[sorted_idx]],
        )
        is_group_start[tied[to_sort]] = is_first[to_sort] = is_first[
            to_sort
        ] | run_start_mask(digit[sorted_idx])
        still_tied = in_multi_row_run(is_first)
        tied = tied[still_tied]
        positions = positions[still_tied]
        is_first = is_first[still_tied]
    return order, is_group_start


class SuffixArray:
    """Suffix array over positive token ids, where each suffix ends at the next `SEPARATOR_ID`."""

    def __init__(self, tokens: np.ndarray) -> None:
        """Build by prefix doubling, re-sorting only ties. `tokens` must end with `SEPARATOR_ID`."""
        self.tokens = tokens
        order = (
            np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens))) & 0xFFFFFFFF
        )
        is_group_start = run_start_mask(tokens[order]) | (tokens[order] == SEPARATOR_ID)
        rank = np.empty_like(order)
        tied = np.arange(len(order))
        prefix_length = 1
        while len(tied):
            rank[order[tied]] = tied - positions_in_run(is_group_start)
            tied = tied[in_multi_row_run(is_group_start)]
            positions = order[tied]
            keys = rank[positions] << 32 | rank[positions + prefix_length]
            sorted_idx = np.argsort(keys)
            order[tied], is_group_start, prefix_length = (
                positions[sorted_idx],
                run_start_mask(keys[sorted_idx]),
                2 * prefix_length,
            )
        self.order = order[np.count_nonzero(tokens == SEPARATOR_ID) :]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first row whose token at `depth` is at least `target`."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < target[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of `patterns`, return the first row with that prefix and the match count."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        active, depth = np.arange(len(starts)), 0
        while len(
            active := active[(low[active] < high[active]) & (depth < lengths[active])]
        ):
            token = patterns[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, token)
            high[active] = self._bisect(low[active], high[active], depth, token + 1)
            depth += 1
        return low, high - low
