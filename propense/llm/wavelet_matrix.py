"""A wavelet matrix: an id sequence stored as bit-planes that supports access, rank and select without decoding.

Plane 0 holds the most significant bit of every id. Each later plane holds the next bit, after the ids have been stably
partitioned by the previous plane's bit, zeros first.
"""

from collections.abc import Iterator

import numpy as np

# One 32-bit cumulative count per 512-bit block adds 1/16 space overhead to a plane.
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)
# Planes are permuted in runs small enough to fit in the CPU cache.
_RUN_BITS = 1 << 15


class BitPlane:
    """A bit vector, packed LSB first and padded to whole blocks, with a directory for constant-time rank queries."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.uint32)
        self._ones_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.zeros = length - int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(
                packed,
                (0, (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed)),
            ),
            len(bits),
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones = self._ones_before[blocks] + np.bitwise_count(
            self._blocks[blocks] & masks
        ).sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of ``bit`` at each zero-based rank, by directory lookup and in-block binary search."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * _BLOCK_BITS - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, for ids that have ``bit`` in this plane."""
        return self.rank(bit, positions) + bit * self.zeros

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the permutation to the next plane in runs, as (source slice, positions within it, target slice)."""
        target_offsets = [0, self.zeros]
        for start in range(0, self.length, _RUN_BITS):
            size = min(_RUN_BITS, self.length - start)
            bits = np.unpackbits(
                self.packed[start // 8 : (start + _RUN_BITS) // 8],
                count=size,
                bitorder="little",
            )
            for bit in (0, 1):
                positions = np.flatnonzero(bits == bit)
                yield slice(start, start + size), positions, slice(
                    target_offsets[bit], target_offsets[bit] + len(positions)
                )
                target_offsets[bit] += len(positions)


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        reordered = np.empty_like(ids)
        for shift in reversed(range(max_id.bit_length())):
            planes.append(
                BitPlane.of(np.bitwise_and(ids, 1 << shift, out=reordered) != 0)
            )
            for run, positions, target in planes[-1].moves():
                reordered[target] = ids[run][positions]
            ids, reordered = reordered, ids
        return cls(planes)

    def to_array(self) -> np.ndarray:
        """Decode all ids by inverting each plane's permutation, from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        restored = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            for run, positions, source in plane.moves():
                restored[run][positions] = ids[source]
            ids, restored = restored, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        low, high = self._final_range(token, start, self.length if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        positions = np.arange(*self._final_range(token, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, token: int, start: int, end: int) -> list[int]:
        """Map ``[start, end)`` to the range of ``token`` after the last permutation, where equal ids are contiguous."""
        if not 0 <= token < 2 ** len(self.planes):
            return [0, 0]
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(token >> shift & 1, bounds)
        return bounds.tolist()
