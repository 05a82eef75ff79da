"""A suffix array over the words of one shard of documents (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from forecourt.llm.batches import concat_ranges

# Maximum symbols compared directly between binary searches, shared across all active searches.
MAX_LOOKAHEAD = 2**14


class SuffixArray:
    """All suffixes of ``symbols`` in sorted order.

    Symbols are non-negative integers. Each text ends with a unique sentinel, so matches cannot
    cross text boundaries.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)
        self._before = symbols[self.order - 1]
        self._changes = np.cumsum(np.diff(self._before, prepend=-1) != 0)

    def maximal_matches(
        self, pattern: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return all maximal matches as rows of (start in ``pattern``, start in symbols, length).

        A match is maximal if it cannot be extended in either direction. ``min_lengths`` gives the
        minimum match length for each start position. Negative symbols never match, and the
        pattern must end with one.

        The search is vectorised over all suffixes of the pattern. Each step narrows their suffix
        array ranges by one more symbol; suffixes that leave a range match up to exactly the
        current depth. A search stops early once its whole range is left-extendable, so a long
        match is only scanned from its first word.
        """
        results = [np.empty((0, 3), np.int64)]
        starts = np.flatnonzero(pattern >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = np.zeros_like(starts)
        while len(starts):
            targets = pattern[starts + depth]
            next_low = self._first_at_least(low, high, depth, targets)
            next_high = self._first_at_least(next_low, high, depth, targets + 1)
            for begin, end in ((low, next_low), (next_high, high)):
                counts = np.where(min_lengths[starts] <= depth, end - begin, 0)
                pattern_pos = np.repeat(starts, counts)
                text_pos = self.order[concat_ranges(begin, counts)]
                matches = np.column_stack(
                    [pattern_pos, text_pos, np.repeat(depth, counts)]
                )
                results.append(
                    matches[pattern[pattern_pos - 1] != self.symbols[text_pos - 1]]
                )
            searches = np.stack([starts, next_low, next_high, depth + 1])[
                :, next_low < next_high
            ]
            starts, low, high, depth = searches[
                :, ~self._extends_left(pattern, *searches[:3])
            ]
            depth = depth + self._agreement(pattern, starts, low, high, depth)
        return np.concatenate(results)

    def _extends_left(
        self, pattern: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Check, per range, whether all suffixes share the pattern suffix's preceding symbol."""
        is_uniform = self._changes[low] == self._changes[high - 1]
        return is_uniform & (self._before[low] == pattern[starts - 1])

    def _agreement(
        self,
        pattern: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive lookahead symbols matching both ends of each range, hence all of it."""
        offsets = depth[:, None] + np.arange(MAX_LOOKAHEAD // max(len(starts), 1))
        targets = pattern.take(starts[:, None] + offsets, mode="clip")
        endpoints = self.symbols.take(
            self.order[np.stack([low, high - 1]), None] + offsets, mode="clip"
        )
        return np.logical_and.accumulate(
            (endpoints == targets).all(axis=0), axis=1
        ).sum(axis=1)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = (
                self.symbols[self.order[middle] + depth[active]] < targets[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the tied suffixes in each round."""
    size = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    depth = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= bits
        keys[: size - shift] |= symbols[shift:]

    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        starts = order[tied[sort_indices]]
        keys = keys[sort_indices]
        order[tied] = starts
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + depth]
        depth *= 2
    return order
