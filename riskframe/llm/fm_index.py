"""An FM-index over one shard's symbols, with batched pattern search (Ferragina and Manzini, 2000)."""

from dataclasses import dataclass

import numpy as np

from riskframe.llm.ragged import lengths_to_offsets, run_offsets

# Left-pads shorter patterns to a common width.
NO_SYMBOL = -1
SAMPLE_STEP = 8


@dataclass(frozen=True)
class BitVector:
    """A bit vector packed into 64-bit words, with the cumulative popcount before each word for rank queries."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Pack an array of booleans."""
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        return cls(words, lengths_to_offsets(np.bitwise_count(words)))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


@dataclass(frozen=True)
class WaveletTree:
    """A wavelet tree that stores each level as a single bit vector and its zero count.

    Each level stably partitions the symbols on one bit, zeros first, starting from the least significant bit. After
    the last level the symbols are therefore stably sorted.
    """

    levels: tuple[tuple[BitVector, int], ...]

    @classmethod
    def of(cls, symbols: np.ndarray, alphabet_size: int) -> "WaveletTree":
        """Build the tree from symbols in ``[0, alphabet_size)``."""
        levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            levels.append((BitVector.of(bits), len(bits) - np.count_nonzero(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(tuple(levels))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. ``symbols`` defaults to those at ``positions``."""
        for level, (bits, num_zeros) in enumerate(self.levels):
            is_set = bits[positions] if symbols is None else symbols & (1 << level) != 0
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, num_zeros + ones_before, positions - ones_before
            )
        return positions


@dataclass(frozen=True)
class FmIndex:
    """An FM-index made of the Burrows-Wheeler transform (``preceding``) and a sampled suffix array."""

    size: int
    preceding: WaveletTree
    is_sampled: BitVector
    samples: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, alphabet_size: int, sample_step: int = SAMPLE_STEP
    ) -> "FmIndex":
        """Build the index from symbols in ``[1, alphabet_size)``, appending 0 as a sentinel."""
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text, alphabet_size)
        is_sampled = suffixes % sample_step == 0
        bwt = WaveletTree.of(text[suffixes - 1], alphabet_size)
        return cls(len(text), bwt, BitVector.of(is_sampled), suffixes[is_sampled])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of matching ``patterns``, and the start and length of each one's suffix array range.

        Runs backward search over the columns, dropping a pattern as soon as its range is empty.
        """
        active = np.arange(len(patterns))
        ranges = np.repeat([[0], [self.size]], len(patterns), axis=1)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[active, column]
            ranges = np.where(
                symbols == NO_SYMBOL,
                ranges,
                self.preceding.sorted_rank(ranges, symbols),
            )
            has_match = ranges[0] < ranges[1]
            active = active[has_match]
            ranges = ranges[:, has_match]
        return active, ranges[0], ranges[1] - ranges[0]

    def locate(self, sa_indices: np.ndarray) -> np.ndarray:
        """Resolve suffix array indices to text positions by applying the LF mapping until each reaches a sample."""
        positions = np.empty(len(sa_indices), np.int64)
        pending = np.arange(len(sa_indices))
        steps = 0
        while len(pending):
            at_sample = self.is_sampled[sa_indices]
            positions[pending[at_sample]] = (
                self.samples[self.is_sampled.rank(sa_indices[at_sample])] + steps
            )
            pending = pending[~at_sample]
            sa_indices = self.preceding.sorted_rank(sa_indices[~at_sample])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel, using prefix doubling.

    The first sort compares as many symbols as fit in an int64. Each later round doubles that and re-sorts only the ties.
    """
    bits_per_symbol = max(1, (alphabet_size - 1).bit_length())
    prefix_len = 63 // bits_per_symbol
    keys = np.zeros(len(text), np.int64)
    padded = np.append(text, np.zeros(prefix_len, text.dtype))
    for offset in range(prefix_len):
        keys = keys << bits_per_symbol | padded[offset : offset + len(text)]
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        rank[reordered] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = rank[suffixes[tied]] << 32 | rank[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes
