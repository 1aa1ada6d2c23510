"""Suffix sorting using polynomial hashes, with byte-by-byte verification of the result."""

from collections.abc import Iterable
from itertools import count

import numpy as np

from linkpace.llm.arrays import offsets_to_segment_ids, concat_ranges

_PRIME = 2**31 - 1


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes `data[start : start + length]` within each group delimited by `group_offsets`.

    Returns the sort order and each sorted suffix's longest common prefix (LCP) length with its predecessor in the
    group. If a hash collision makes either incorrect, the sort is retried with the next value in `bases`.
    """
    non_first = np.setdiff1d(np.arange(len(starts)), group_offsets, assume_unique=True)
    for base in bases or count(1_000_003, 104_729):
        suffixes = _HashedSuffixes(data, starts, lengths, base)
        order = suffixes.mergesort(group_offsets)
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first] = suffixes.extension(order[non_first - 1], order[non_first])
        if np.bincount(order).max() == 1 and suffixes.verified(
            order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return order, lcp
    raise ValueError("the hashes collided under every base")


def _mod_prime(values: np.ndarray) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    return values - values // _PRIME * _PRIME


class _HashedSuffixes:
    """Suffixes hashed for constant-time prefix comparison. Methods take arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = lengths
        powers = np.ones(len(data) + 1, np.int64)
        num_computed = 1
        while num_computed < len(powers):
            next_powers = powers[num_computed : 2 * num_computed]
            next_powers[:] = _mod_prime(
                powers[: len(next_powers)] * pow(base, num_computed, _PRIME)
            )
            num_computed *= 2
        self.scales = powers[starts]
        self.sums = np.concatenate(([0], np.cumsum(_mod_prime(powers[:-1] * data))))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair using binary search on the prefix hashes."""
        max_lcp = np.minimum(self.lengths[a], self.lengths[b])
        a_start = self.starts[a]
        b_start = self.starts[b]
        a_scale = self.scales[a]
        b_scale = self.scales[b]
        a_sum = self.sums[a_start]
        b_sum = self.sums[b_start]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            # Each sum is scaled by base**start, so multiply by the other suffix's scale to make them comparable.
            a_hash = _mod_prime(self.sums[a_start + candidate_lcp] - a_sum) * b_scale
            b_hash = _mod_prime(self.sums[b_start + candidate_lcp] - b_sum) * a_scale
            lcp = np.where(_mod_prime(a_hash - b_hash) == 0, candidate_lcp, lcp)
        return lcp

    def difference(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Compare suffixes given their `lcp`: negative if `a` sorts first, zero if equal, positive otherwise."""
        a_byte, b_byte = (
            np.where(
                lcp < self.lengths[idx],
                self.data[self.starts[idx] + lcp].astype(np.int16),
                -1,
            )
            for idx in (a, b)
        )
        return a_byte - b_byte

    def mergesort(self, group_offsets: np.ndarray) -> np.ndarray:
        """Merge sort all groups at once, bottom-up, ranking each suffix by binary search in the opposite run."""
        positions = np.arange(len(self.starts))
        group_ids = offsets_to_segment_ids(group_offsets)
        group_start = group_offsets[group_ids]
        group_end = group_offsets[group_ids + 1]
        order = positions.copy()
        for level in range(int(np.diff(group_offsets).max() - 1).bit_length()):
            width = 1 << level
            pair_start = group_start + ((positions - group_start) & -(2 * width))
            middle = np.minimum(pair_start + width, group_end)
            pair_end = np.minimum(pair_start + 2 * width, group_end)
            is_left = positions < middle
            low = np.where(is_left, middle, pair_start)
            high = np.where(is_left, pair_end, middle)
            while len(active := np.flatnonzero(low < high)):
                probe = (low[active] + high[active]) // 2
                a, b = order[active], order[probe]
                sorts_after = (
                    self.difference(a, b, self.extension(a, b)) >= is_left[active]
                )
                low[active[sorts_after]] = probe[sorts_after] + 1
                high[active[~sorts_after]] = probe[~sorts_after]
            order[positions + low - middle] = order.copy()
        return order

    def verified(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair has exactly the given `lcp` and `a` does not sort after `b`."""
        in_order = (self.difference(a, b, lcp) < 0) | (lcp == self.lengths[a])
        positions = concat_ranges(self.starts[a], lcp)
        shifts = np.repeat(self.starts[b] - self.starts[a], lcp)
        return bool(in_order.all()) and np.array_equal(
            self.data[positions], self.data[positions + shifts]
        )
