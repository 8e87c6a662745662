"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

All words are stored in one flat symbol array. Each round merges the lowest-ranked pair in every word, breaking ties
by leftmost position. The array is then compacted, dropping words that have no mergeable pair.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from aerolens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets

# A word needs roughly one round per symbol, so the cost is quadratic in its length. Words above this limit use a
# priority queue, which applies the same merges in the same order.
MAX_SYMBOLS_IN_ROUNDS = 256

_NO_RANK = 2**31 - 1


class MergeTable:
    """BPE merge rules, given as ``{(left, right): (rank, merged symbol)}``. Lower ranks are applied first."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._merges = merges
        rows = sorted(
            (left << 32 | right, *rule) for (left, right), rule in merges.items()
        )
        self._none = len(rows)
        self._keys, self._ranks, self._merged = np.array(
            [*rows, (2**63 - 1, _NO_RANK, -1)], np.int64
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs until no rule applies, and return the resulting symbols and word offsets."""
        word_ids = offsets_to_segment_ids(offsets)
        is_long = np.diff(offsets) > MAX_SYMBOLS_IN_ROUNDS
        in_short_word = ~is_long[word_ids]
        results = self._merge_in_rounds(
            symbols[in_short_word].astype(np.int64), word_ids[in_short_word]
        )
        for word_id in np.flatnonzero(is_long):
            merged = self._merge_by_queue(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            results.append((merged, np.full(len(merged), word_id)))
        symbols, word_ids = map(np.concatenate, zip(*results))
        return symbols[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(is_long))
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        results = [(symbols[:0], word_ids[:0])]
        rule_ids = self._pairs_at(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            offsets = run_offsets(word_ids)
            best_pairs = np.minimum.reduceat(
                self._ranks[rule_ids] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            is_active = np.repeat(can_merge, np.diff(offsets))
            results.append((symbols[~is_active], word_ids[~is_active]))

            merge_positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self._merged[rule_ids[merge_positions]]
            is_active[merge_positions + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            rule_ids = rule_ids[remaining]

            merge_positions = np.searchsorted(remaining, merge_positions)
            changed = np.concatenate(
                [merge_positions, merge_positions[merge_positions > 0] - 1]
            )
            rule_ids[changed] = self._pairs_at(symbols, word_ids, changed)
        return results

    def _pairs_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge table row for the pair starting at each position."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_pos]
        rows = np.searchsorted(self._keys, keys)
        return np.where(
            (self._keys[rows] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions),
            rows,
            self._none,
        )

    def _merge_by_queue(self, word: list[int]) -> np.ndarray:
        symbols = [None, *word, None]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rule(position: int) -> tuple[int, int] | None:
            return self._merges.get((symbols[position], symbols[next_pos[position]]))

        queue = [
            (rule[0], position, rule)
            for position in range(1, len(word))
            if (rule := get_rule(position))
        ]
        heapq.heapify(queue)
        while queue:
            _, position, rule = heapq.heappop(queue)
            if get_rule(position) == rule:
                right_pos = next_pos[position]
                symbols[position], symbols[right_pos] = rule[1], None
                next_pos[position], prev_pos[next_pos[right_pos]] = (
                    next_pos[right_pos],
                    position,
                )
                for changed in (prev_pos[position], position):
                    if rule := get_rule(changed):
                        heapq.heappush(queue, (rule[0], changed, rule))
        return np.array([symbol for symbol in symbols if symbol is not None], np.int64)
