"""Prefix, length, positional and suffix filtering (Xiao et al., 2008) and verification for a few hundred sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propense.llm.texts import lengths_to_offsets, lengths_to_segment_ids, concat_ranges

_SUFFIX_PARTS = 8


class PrefixIndex:
    """Inverted index over sets, each given as a row of its ``size`` and trailing ``tokens`` in ascending order.

    The omitted leading tokens match no other set. An *entry* is an index into the flattened tokens of all rows.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self._least, self._of = threshold.as_integer_ratio()
        self._sizes = sets["size"].to_numpy()
        lengths = pc.list_value_length(sets["tokens"]).to_numpy()
        self._offsets = lengths_to_offsets(lengths)
        self._owners = lengths_to_segment_ids(lengths)
        distinct_tokens, self._ranks = np.unique(
            pc.list_flatten(sets["tokens"]).to_numpy(), return_inverse=True
        )
        self._is_probed = np.zeros(len(distinct_tokens), bool)
        self._by_owner = self._owners << 32 | self._ranks
        self._remaining = self._offsets[self._owners + 1] - np.arange(len(self._ranks))
        # Prefix filter: similar sets must share a token whose suffix covers at least the threshold fraction of each set.
        self._in_prefix = (
            self._remaining * self._of >= self._sizes[self._owners] * self._least
        )
        posting_keys = (self._ranks << 32 | self._owners)[self._in_prefix]
        order = np.argsort(posting_keys)
        self._by_token, self._postings = (
            posting_keys[order],
            np.flatnonzero(self._in_prefix)[order],
        )

    def similar_to(self, row: int, before: int) -> np.ndarray:
        """Return the row indices less than ``before`` whose Jaccard similarity with ``row`` meets the threshold."""
        probe_entries, candidate_entries = self._first_common_entries(row, before)
        for overlap_bound in (
            self._length_bound,
            self._positional_bound,
            self._suffix_bound,
            self._overlap,
        ):
            if len(probe_entries):
                size_sums = (
                    self._sizes[row] + self._sizes[self._owners[candidate_entries]]
                )
                mask = (
                    overlap_bound(row, probe_entries, candidate_entries)
                    * (self._least + self._of)
                    >= size_sums * self._least
                )
                probe_entries = probe_entries[mask]
                candidate_entries = candidate_entries[mask]
        return self._owners[candidate_entries]

    def _first_common_entries(
        self, row: int, before: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each set sharing a prefix token with ``row``, return both sets' entries for the rarest shared token."""
        start, end = self._offsets[row : row + 2]
        prefix = start + np.flatnonzero(self._in_prefix[start:end])
        low, high = (
            np.searchsorted(self._by_token, self._ranks[prefix] << 32 | bound)
            for bound in (0, before)
        )
        candidate_entries = self._postings[concat_ranges(low, high - low)]
        _, first_indices = np.unique(self._owners[candidate_entries], return_index=True)
        return (
            np.repeat(prefix, high - low)[first_indices],
            candidate_entries[first_indices],
        )

    def _length_bound(
        self, row: int, probe_entries: np.ndarray, candidate_entries: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            self._sizes[row], self._sizes[self._owners[candidate_entries]]
        )

    def _positional_bound(
        self, row: int, probe_entries: np.ndarray, candidate_entries: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            self._remaining[probe_entries], self._remaining[candidate_entries]
        )

    def _suffix_bound(
        self, row: int, probe_entries: np.ndarray, candidate_entries: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivot tokens and summing each part's minimum size."""
        start = probe_entries.max()
        end = self._offsets[row + 1]
        candidate_rows = self._owners[candidate_entries, None]
        pivots = start + (end - start) * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
        candidate_pivots = np.searchsorted(
            self._by_owner, candidate_rows << 32 | self._ranks[pivots]
        )
        probe_part_sizes = np.diff(
            np.tile(np.append(pivots, end), (len(probe_entries), 1)),
            prepend=probe_entries[:, None],
        )
        candidate_part_sizes = np.diff(
            np.hstack(
                [
                    candidate_entries[:, None],
                    candidate_pivots,
                    self._offsets[candidate_rows + 1],
                ]
            )
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _overlap(
        self, row: int, probe_entries: np.ndarray, candidate_entries: np.ndarray
    ) -> np.ndarray:
        probe_ranks = self._ranks[self._offsets[row] : self._offsets[row + 1]]
        lengths = self._remaining[candidate_entries]
        self._is_probed[probe_ranks] = True
        is_common = self._is_probed[
            self._ranks[concat_ranges(candidate_entries, lengths)]
        ]
        self._is_probed[probe_ranks] = False
        return np.add.reduceat(is_common, lengths_to_offsets(lengths)[:-1])
