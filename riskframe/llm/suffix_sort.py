"""Sparse suffix sorting of a byte string using hash comparisons, with byte-level verification of the result."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm.ragged import concat_ranges

MODULUS = 2**31 - 1

_HASH_BATCH_ROWS = 4096


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array (``order``) and its longest common prefix (LCP) array (``common``), computed within each group."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class ID per suffix. IDs are equal iff suffixes share a group and their first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> SuffixArray:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, within each group.

    ``group_offsets`` holds the group boundaries in ``starts``. The data is zero-padded at the end, and the sort is
    stable. A hash collision can misplace a suffix, so adjacent suffixes are verified by comparing their bytes, and the
    sort is retried with a new hash base until the order is correct.
    """
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[starts]
    positions = concat_ranges(0, np.diff(group_offsets))
    rng = np.random.default_rng(0)
    while True:
        order = _merge_sort(
            _HashedPrefixes.of(prefixes, int(rng.integers(2, modulus)), modulus),
            positions,
        )
        previous = prefixes[np.roll(order, 1)]
        current = prefixes[order]
        first_mismatch = np.arange(len(order)), (previous != current).argmax(axis=1)
        previous_byte = previous[first_mismatch]
        current_byte = current[first_mismatch]
        if np.all((previous_byte <= current_byte) | (positions == 0)):
            lcp = np.where(previous_byte == current_byte, depth, first_mismatch[1])
            return SuffixArray(order, np.where(positions == 0, -1, lcp))


@dataclass(frozen=True)
class _HashedPrefixes:
    """The leading bytes of one suffix per row; ``hashes[row, n - 1]`` is the polynomial hash of the first ``n``."""

    prefixes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, prefixes: np.ndarray, base: int, modulus: int) -> "_HashedPrefixes":
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(prefixes.shape[1])],
            np.uint64,
        )
        hashes = np.empty(prefixes.shape, np.uint32)
        for start in range(0, len(prefixes), _HASH_BATCH_ROWS):
            rows = slice(start, start + _HASH_BATCH_ROWS)
            hashes[rows] = np.cumsum(prefixes[rows] * powers, axis=1) % np.uint64(
                modulus
            )
        return cls(prefixes, hashes)

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left <= right`` for each pair of suffixes.

        Binary search on the hashes finds the longest common extension, excluding the last byte. The byte after it
        determines the order.
        """
        depth = self.prefixes.shape[1]
        hashes = self.hashes.ravel()
        prefixes = self.prefixes.ravel()
        left = left * depth
        right = right * depth
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            probe = np.minimum(lcp + ((1 << bit) - 1), depth - 2)
            lcp = np.where(
                hashes[left + probe] == hashes[right + probe], probe + 1, lcp
            )
        return prefixes[left + lcp] <= prefixes[right + lcp]


def _merge_sort(suffixes: _HashedPrefixes, positions: np.ndarray) -> np.ndarray:
    """Sort all groups at once with a bottom-up merge sort. ``positions`` holds the 0-based index within each group.

    Each merge uses binary search to find the insertion point of every right-run suffix in the left run, then fills the
    remaining slots with the left run.
    """
    order = np.arange(len(positions))
    for level in range(int(positions.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = positions & width != 0
        right_suffixes = order[is_right]
        offsets = positions[is_right] % width
        target = np.flatnonzero(is_right) - offsets - width
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            target += step * suffixes.in_order(
                order[target + (step - 1)], right_suffixes
            )
        # A hash collision can make the targets non-monotonic, which would drop a suffix.
        target = np.maximum.accumulate(target) + offsets
        is_free = np.ones(len(order), bool)
        is_free[target] = False
        order[is_free], order[target] = order[~is_right], right_suffixes
    return order
