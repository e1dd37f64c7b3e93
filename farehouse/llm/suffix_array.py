"""Build a suffix array for one shard of training text and search it for test set suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from farehouse.llm.arrays import run_start_mask, concat_ranges


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``tokens``. Tokens must be non-negative and the last one must be unique.

    Uses prefix doubling: the first sort packs as many tokens as fit into one key, and each later
    round re-sorts only the suffixes that are still tied, using a prefix twice as long.
    """
    size = len(tokens)
    bits_per_token = max(int(tokens.max()).bit_length(), 1)
    prefix_len = 63 // bits_per_token
    keys = tokens.astype(np.int64)
    for shift in range(1, prefix_len):
        keys <<= bits_per_token
        keys[:-shift] |= tokens[shift:]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order


def maximal_matches(
    tokens: np.ndarray, query: np.ndarray, min_lengths: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the maximal exact matches as rows of ``(position in tokens, position in query, length)``.

    A match needs at least ``min_lengths[position in query]`` tokens, which equals ``window`` except for
    the first suffix of a short text. Every text in ``query`` must end with a negative sentinel token.

    For each query suffix, the matching range of the suffix array is narrowed by binary search one
    token at a time. Entries that drop out of a range are matches that end at that token.
    """
    order = suffix_array(tokens)
    suffixes = np.flatnonzero(query >= 0)
    low = np.zeros(len(suffixes), np.int64)
    high = np.full(len(suffixes), len(order))
    for depth in count():
        if not len(suffixes):
            return
        targets = query[suffixes + depth]
        new_low = _lower_bound(tokens[depth:], order, targets, low, high)
        new_high = _lower_bound(tokens[depth:], order, targets + 1, new_low, high)
        is_candidate = np.ones(len(suffixes), bool)
        if depth == window:
            # Prune a suffix if all its occurrences continue a match of the previous suffix, as none can be maximal.
            is_candidate[1:] = (np.diff(suffixes) > 1) | (
                (high - low)[1:] > (new_high - new_low)[:-1]
            )
        long_enough = is_candidate & (min_lengths[suffixes] <= depth)
        if long_enough.any():
            for start, stop in ((low, new_low), (new_high, high)):
                sizes = (stop - start)[long_enough]
                token_positions = order[concat_ranges(start[long_enough], sizes)]
                query_positions = np.repeat(suffixes[long_enough], sizes)
                matches = np.stack(
                    [
                        token_positions,
                        query_positions,
                        np.full(len(token_positions), depth),
                    ],
                    axis=1,
                )
                yield matches[tokens[token_positions - 1] != query[query_positions - 1]]
        is_active = is_candidate & (new_low < new_high)
        suffixes = suffixes[is_active]
        low = new_low[is_active]
        high = new_high[is_active]


def _lower_bound(
    tokens: np.ndarray,
    order: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range of ``order`` for the first index whose token is not less than the target."""
    low, high = low.copy(), high.copy()
    active_ranges = np.flatnonzero(low < high)
    while len(active_ranges):
        middle = (low[active_ranges] + high[active_ranges]) >> 1
        is_less = tokens[order[middle]] < targets[active_ranges]
        low[active_ranges[is_less]] = middle[is_less] + 1
        high[active_ranges[~is_less]] = middle[~is_less]
        active_ranges = active_ranges[low[active_ranges] < high[active_ranges]]
    return low
