"""A wavelet matrix (Claude, Navarro and Ordóñez 2015) with vectorized rank and select queries.

Each level is a bit vector for one bit of the symbols, built after stably partitioning the sequence by the previous bit.
A rank query maps its position through the levels in constant time per level, regardless of the sequence length.
"""

import numpy as np

from recoup.llm.columns import lengths_to_offsets


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        prefix_masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & prefix_masks
        )


class WaveletMatrix:
    """A rank/select index over a sequence of single-byte symbols that use ``depth`` bits each."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._levels = {}
        for bit in reversed(range(depth)):
            is_set = symbols & (1 << bit) > 0
            self._levels[bit] = BitVector(is_set)
            if bit:
                symbols = np.concatenate(
                    [symbols.compress(~is_set), symbols.compress(is_set)]
                )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position. The symbols must be distinct."""
        level_positions = np.append(positions, 0)
        for bit, level in self._levels.items():
            ones = level.rank(level_positions)
            level_positions = np.where(
                symbols[:, None] >> bit & 1, level.zeros + ones, level_positions - ones
            )
        return (level_positions[:, :-1] - level_positions[:, -1:]).sum(axis=0)

    def select(
        self,
        symbols: np.ndarray,
        ordinals: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the position of the n-th occurrence of ``symbols`` in each range, or the range's stop if there is none.

        ``ordinals`` gives the zero-based n for each range. Occurrences of different symbols interleave, so this runs a
        binary search on their combined rank.
        """
        target_ranks = self.rank(symbols, starts) + ordinals
        low = starts
        high = stops
        while (low < high).any():
            middle = (low + high + 1) // 2
            exceeds_target = self.rank(symbols, middle) > target_ranks
            low = np.where(exceeds_target, low, middle)
            high = np.where(exceeds_target, middle - 1, high)
        return low
