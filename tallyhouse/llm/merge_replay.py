"""Vectorized byte-level BPE encoding that applies the vocabulary's merges in rank order.

Each word's tokens are stored as a doubly linked list. An inverted index maps the rank of each
mergeable pair to its positions across all words. Each step pops the lowest rank, merges those
positions in one batch, and re-indexes only the adjacent pairs.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_run_ids,
    pack_lists,
    positions_in_run,
    run_starts_and_lengths,
    unpack_bytes,
)

NO_TOKEN = -1


class Vocabulary:
    """BPE vocabulary whose ranks are also token ids. A pair merges if its concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (2**63 - 1, NO_TOKEN)]
        ).T.copy()

    @classmethod
    def parse(cls, content: str) -> Vocabulary:
        """Parse the `.tiktoken` format: one Base64-encoded token and its rank per line."""
        entries = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, or `NO_TOKEN` if it has none or either side is `NO_TOKEN`."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], NO_TOKEN
        )


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Stale entries are skipped on pop."""

    def __init__(self, size: int) -> None:
        self._rank_at = np.full(size, NO_TOKEN, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def forget(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NO_TOKEN

    def record(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts, counts = run_starts_and_lengths(run_start_mask(ranks))
        for rank, start, count in zip(
            ranks[starts].tolist(), starts.tolist(), counts.tolist()
        ):
            if rank == NO_TOKEN:
                continue
            if rank not in self._postings:
                heapq.heappush(self._ranks, rank)
            self._postings.setdefault(rank, []).append(positions[start : start + count])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its still-valid positions in ascending order."""
        rank = heapq.heappop(self._ranks)
        positions = np.sort(np.concatenate(self._postings.pop(rank)))
        return (
            rank,
            positions[(self._rank_at[positions] == rank) & run_start_mask(positions)],
        )


class _MergeReplay:
    """Words as linked lists of tokens. Both ends of each link to a shared `NO_TOKEN` sentinel."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = unpack_bytes(words)
        self._vocabulary = vocabulary
        self.word = lengths_to_run_ids(np.diff(offsets))
        self.token = np.append(vocabulary.byte_ids[data], np.int32(NO_TOKEN))
        positions = np.arange(len(self.token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = len(data)
        self._index = _PairIndex(len(self.token))
        self._look_up(positions)

    def _look_up(self, positions: np.ndarray) -> None:
        next_tokens = self.token[self._after[positions]]
        self._index.record(
            positions, self._vocabulary.merged(self.token[positions], next_tokens)
        )

    def _due(self, rank: int, left_pos: np.ndarray) -> np.ndarray:
        """Return a mask of this rank's pairs that a sequential encoder would merge consecutively.

        For overlapping pairs, as in "aaa", every other pair is selected from the left. If a merge
        creates a lower-ranked pair, that pair takes priority over the word's remaining pairs.
        """
        should_merge = (
            positions_in_run(
                self._before[left_pos] != np.append(NO_TOKEN, left_pos[:-1])
            )
            % 2
            == 0
        )
        merge_pos = left_pos[should_merge]
        new_tokens = np.full(len(merge_pos), rank)
        right_pos = self._after[merge_pos]
        follows_merge = self._before[merge_pos] == np.append(NO_TOKEN, right_pos[:-1])
        prev_tokens = np.where(follows_merge, rank, self.token[self._before[merge_pos]])
        new_ranks = self._vocabulary.merged(
            np.stack([prev_tokens, new_tokens]),
            np.stack([new_tokens, self.token[self._after[right_pos]]]),
        )
        lower_rank_pos = merge_pos[
            ((new_ranks != NO_TOKEN) & (new_ranks < rank)).any(axis=0)
        ]
        if len(lower_rank_pos):
            prev_idx = np.searchsorted(lower_rank_pos, left_pos) - 1
            should_merge &= (prev_idx < 0) | (
                self.word[lower_rank_pos[prev_idx]] != self.word[left_pos]
            )
        return should_merge

    def run(self) -> None:
        while self._index:
            rank, candidates = self._index.pop()
            if not len(candidates):
                continue
            one_per_word = run_start_mask(self.word[candidates]).all()
            left_pos = (
                candidates if one_per_word else candidates[self._due(rank, candidates)]
            )
            right_pos = self._after[left_pos]
            next_pos = self._after[right_pos]
            self.token[left_pos], self.token[right_pos] = rank, NO_TOKEN
            self._after[left_pos], self._before[next_pos] = next_pos, left_pos
            self._index.forget(right_pos)
            self._look_up(np.concatenate([self._before[left_pos], candidates]))


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each binary word as a list of token ids. In-vocabulary words map directly to one id."""
    word_token_ids = (
        pc.index_in(words, vocabulary.tokens).fill_null(NO_TOKEN).to_numpy()
    )
    needs_bpe = word_token_ids == NO_TOKEN
    replay = _MergeReplay(words.filter(needs_bpe), vocabulary)
    replay.run()
    has_token = replay.token[:-1] != NO_TOKEN
    lengths = np.ones(len(words), np.int64)
    lengths[needs_bpe] = np.bincount(
        replay.word[has_token], minlength=np.count_nonzero(needs_bpe)
    )
    token_ids = np.repeat(word_token_ids, lengths)
    token_ids[token_ids == NO_TOKEN] = replay.token[:-1][has_token]
    return pack_lists(token_ids, lengths)
