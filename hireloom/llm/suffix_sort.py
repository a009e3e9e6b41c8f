"""Sparse suffix sorting with logarithmic-time comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the longest common prefix
(LCP) of two suffixes, and the next byte determines their order. The mergesort below vectorizes these comparisons.
"""

from itertools import count

import numpy as np

from hireloom.llm.arrays import run_start_mask, find_runs

MODULUS = 2**31 - 1


class HashedText:
    """A text with precomputed polynomial prefix hashes. Each suffix is defined by a start and an end offset."""

    def __init__(self, text: bytes, base: int, modulus: int):
        self._modulus = modulus
        self._bytes = np.frombuffer(text + b"\0", np.uint8)
        self._powers = np.ones(len(self._bytes), np.uint32)
        num_computed = 1
        while num_computed < len(self._powers):
            next_powers = self._powers[num_computed : 2 * num_computed]
            next_powers[:] = (
                self._powers[: len(next_powers)]
                * np.uint64(pow(base, num_computed, modulus))
                % modulus
            )
            num_computed *= 2
        self._sums = np.zeros(len(self._bytes), np.uint64)
        np.multiply(
            self._bytes[:-1], self._powers[:-1], out=self._sums[1:], dtype=np.uint64
        )
        np.cumsum(self._sums, out=self._sums)

    def _look_equal(
        self, a: np.ndarray, b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        sums = self._sums
        powers = self._powers
        modulus = self._modulus
        left = (sums[a + length] - sums[a]) % modulus * powers[b]
        right = (sums[b + length] - sums[b]) % modulus * powers[a]
        return (left - right).view(np.int64) % modulus == 0

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length at offsets ``a`` and ``b``, up to ``limit``. Hash collisions can only inflate it."""
        low = np.where(self._look_equal(a, b, limit), limit, 0)
        high = limit - 1
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active] + 1) // 2
            is_equal = self._look_equal(a[active], b[active], middle)
            low[active[is_equal]] = middle[is_equal]
            high[active[~is_equal]] = middle[~is_equal] - 1
            active = active[low[active] < high[active]]
        return low

    def compare(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of suffixes, return whether the first sorts at or before the second, and their LCP length."""
        a, b = starts[first], starts[second]
        length_a = ends[first] - a
        length_b = ends[second] - b
        lcp = self.common_extension(a, b, np.minimum(length_a, length_b))
        is_less = (lcp < length_b) & (self._bytes[a + lcp] < self._bytes[b + lcp])
        return (lcp == length_a) | is_less, lcp


def sort_suffixes(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``text[start:end]`` within each run of equal ``groups``.

    Returns the sort order and the LCP array: each string's common prefix length with its predecessor, or -1 for the
    first in a group. Both are verified against the bytes. On a hash collision, the sort retries with a new base.
    """
    is_group_start = run_start_mask(groups)
    non_start_indices = np.flatnonzero(~is_group_start)
    for attempt in count():
        hashed = HashedText(
            text, int(np.random.default_rng(attempt).integers(2, modulus)), modulus
        )
        order = _mergesort(hashed, starts, ends, is_group_start)
        previous = order[non_start_indices - 1]
        current = order[non_start_indices]
        is_ordered, pair_lcp = hashed.compare(starts, ends, previous, current)
        hash_matches = zip(
            starts[previous].tolist(),
            starts[current].tolist(),
            pair_lcp.tolist(),
            strict=True,
        )
        if is_ordered.all() and all(
            text[a : a + length] == text[b : b + length]
            for a, b, length in hash_matches
        ):
            lcp = np.full(len(order), -1)
            lcp[non_start_indices] = pair_lcp
            return order, lcp


def _mergesort(
    hashed: HashedText, starts: np.ndarray, ends: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, inserting each suffix of a right run into the left run by binary search."""
    group_starts, group_sizes = find_runs(heads)
    order = np.arange(len(starts))
    index_in_group = order - np.repeat(group_starts, group_sizes)
    width = 1
    while width < group_sizes.max(initial=0):
        right = np.flatnonzero(index_in_group & width)
        high = right - index_in_group[right] % width
        low = high - width
        active = np.arange(len(right))
        while len(active):
            middle = (low[active] + high[active]) // 2
            sorts_after, _ = hashed.compare(
                starts, ends, order[middle], order[right[active]]
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
            active = active[low[active] < high[active]]
        merge_keys = 2 * np.arange(len(order)) + 1
        merge_keys[right] = 2 * low
        order = order[np.argsort(merge_keys, kind="stable")]
        width *= 2
    return order
