"""Bit packing for binned rows: each feature's bin index is a bit field in one of a few 16-bit codes.

Features that share a code are aggregated in one pass, since their histograms can be derived from the code's histogram.
Bulk threshold comparisons use *bit planes*: one row bitmap for each bit of each feature.
"""

import numpy as np

from propense.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum bits in a code shared by several features, chosen so that its histogram fits in the CPU cache.
_CODE_BITS = 11

# Size of one complex weight, measured in 16-bit codes.
_WEIGHT_CODES = 8


class BinPackingLayout:
    """Bit-packing layout for features with the given bin counts. Packed data has shape (codes, rows)."""

    def __init__(self, bin_counts: np.ndarray):
        feature_bits = np.array(
            [int(num_bins - 1).bit_length() for num_bins in bin_counts]
        )
        used_bits = []
        self.widths = bin_counts
        self._masks = ((1 << feature_bits) - 1).astype(np.uint16)
        self._code_of = np.zeros(len(bin_counts), np.intp)
        self._shifts = np.zeros(len(bin_counts), np.uint16)
        for feature in np.argsort(-feature_bits, kind="stable"):
            code = next(
                (
                    code
                    for code, used in enumerate(used_bits)
                    if used + feature_bits[feature] <= _CODE_BITS
                ),
                len(used_bits),
            )
            if code == len(used_bits):
                used_bits.append(0)
            self._code_of[feature], self._shifts[feature] = code, used_bits[code]
            used_bits[code] += feature_bits[feature]
        self._shape = (len(used_bits), 1 << max(used_bits))
        self._first_bins = np.cumsum(bin_counts) - bin_counts
        self._first_planes = [0, *np.cumsum(feature_bits).tolist()]

        # Map each feature bin to the cells of the per-code histograms that contribute to it.
        fields = self.unpack(np.broadcast_to(np.arange(self._shape[1]), self._shape))
        is_valid = np.arange(self._shape[1]) < 1 << np.array(used_bits)[:, None]
        for code, in_range in zip(self._code_of, fields < bin_counts[:, None]):
            is_valid[code] &= in_range
        features, values = np.nonzero(is_valid[self._code_of])
        bins = self._first_bins[features] + fields[features, values]
        order = np.argsort(bins.astype(np.min_scalar_type(bins.max())), kind="stable")
        self._cells = (self._code_of[features] * self._shape[1] + values)[order]
        self._first_cells = np.searchsorted(bins[order], np.arange(bin_counts.sum()))

    def __reduce__(self):
        return BinPackingLayout, (self.widths,)

    @property
    def codes(self) -> int:
        return self._shape[0]

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack a (rows, features) matrix of bin indices into codes."""
        codes = np.zeros((self.codes, len(bins)), np.uint16)
        for code, shift, values in zip(self._code_of, self._shifts, bins.T):
            codes[code] |= values.astype(np.uint16) << shift
        return codes

    def by_row(self, codes: np.ndarray) -> np.ndarray:
        """Return the codes in row-major order, padded to a power of two so that a whole row is fetched in one read.

        The end of each row is reserved for its weight, stored as one complex number.
        """
        rows = np.zeros(
            (codes.shape[1], 1 << (self.codes + _WEIGHT_CODES - 1).bit_length()),
            np.uint16,
        )
        rows[:, : self.codes] = codes.T
        return rows

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        """Unpack codes into a (features, rows) matrix of bin indices."""
        return (codes[self._code_of] >> self._shifts[:, None]) & self._masks[:, None]

    def above(
        self, codes: np.ndarray, feature: int, threshold: float, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask over ``row_indices`` that is true where the feature's bin exceeds the threshold."""
        code = codes[self._code_of[feature]]
        shift = int(self._shifts[feature])
        return code.take(row_indices) & (int(self._masks[feature]) << shift) > (
            int(threshold) << shift
        )

    def planes(self, codes: np.ndarray) -> np.ndarray:
        """Return the bit planes, ordered by feature with the least significant bit first."""
        planes = np.empty((self._first_planes[-1], (codes.shape[1] + 7) // 8), np.uint8)
        for code, shift, feature_planes in zip(
            self._code_of,
            self._shifts.tolist(),
            np.split(planes, self._first_planes[1:-1]),
        ):
            for bit, plane in enumerate(feature_planes, shift):
                plane[:] = np.packbits(codes[code] & (1 << bit) != 0)
        return planes

    def bitmap_above(
        self, planes: np.ndarray, feature: int, threshold: float
    ) -> np.ndarray:
        """Return a bitmap of all rows where the feature's bin exceeds the threshold."""
        bitmap = np.zeros(planes.shape[1], np.uint8)
        for bit, plane in enumerate(
            planes[self._first_planes[feature] : self._first_planes[feature + 1]]
        ):
            if int(threshold) >> bit & 1:
                bitmap &= plane
            else:
                bitmap |= plane
        return bitmap

    def tally(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a histogram of summed row weights per bin, with the bins of all features concatenated."""
        if len(weights) < self._shape[1] // 2:
            histogram = np.zeros(len(self._first_cells), weights.dtype)
            bins = self.unpack(codes).T + self._first_bins
            np.add.at(histogram, bins.ravel(), weights.repeat(len(self.widths)))
            return histogram
        code_histograms = np.zeros(self._shape, weights.dtype)
        for histogram, values in zip(code_histograms, codes):
            np.add.at(histogram, values.astype(np.intp), weights)
        return np.add.reduceat(code_histograms.take(self._cells), self._first_cells)
