"""Byte-level BPE tokenizer based on a table of merge ranks.

As a fast path, a minimal perfect hash looks up pre-tokens that are already in the vocabulary. Only the remaining
pre-tokens go through BPE merging.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from propense.llm.perfect_hash import PerfectHash
from propense.llm.segments import SPLIT_PATTERN, SegmentEncoder
from propense.llm.texts import (
    to_binary_array,
    to_struct_array,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
)


class ByteBpe:
    """A byte-level BPE tokenizer that uses each token's rank as its id. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must rank each of the 256 single bytes"
            )
        self._ranks = dict(ranks)
        self._hash = PerfectHash.of(list(ranks))
        self._rank_in_slot = np.zeros(len(ranks), np.int32)
        self._rank_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a file with one base64-encoded token and its rank per line. Executors do not need access to it."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array."""
        return map_texts(SegmentEncoder(self._encode_segments), text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode, batches)

        return decode_batches(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` (as in :meth:`encode`) and ``decoded`` bytes."""
        encoder = SegmentEncoder(self._encode_segments)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return to_struct_array({"ids": ids, "decoded": self._decode(ids)})

        return map_texts(encode_and_decode, text, "ids array<int>, decoded binary")

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        matches_per_segment = list(map(regex.compile(SPLIT_PATTERN).findall, segments))
        pretokens = [
            pretoken.encode() for matches in matches_per_segment for pretoken in matches
        ]
        candidate_ids = self._rank_in_slot[self._hash.slots(pretokens)]
        in_vocab_mask = pc.equal(
            self._tokens.take(candidate_ids), pa.array(pretokens, pa.binary())
        ).to_numpy(zero_copy_only=False)
        packed_ids = (
            array(
                "i", [candidate_id] if in_vocab else merge_bytes(pretoken, self._ranks)
            )
            for pretoken, candidate_id, in_vocab in zip(
                pretokens, candidate_ids.tolist(), in_vocab_mask.tolist()
            )
        )
        return [
            b"".join(islice(packed_ids, len(matches)))
            for matches in matches_per_segment
        ]

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, offsets = flatten_to_bytes(tokens)
        decoded = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_valid[
                lengths_to_segment_ids(lengths)[
                    tokens.is_null().to_numpy(zero_copy_only=False)
                ]
            ] = False
        return pc.if_else(is_valid, decoded, None)


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, until no adjacent pair forms a token: O(n log n).

    Parts form a doubly linked list indexed by start offset. The heap holds candidate merges as
    (rank, start, middle, end); stale entries are skipped when popped.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if start and (rank := get_rank(pretoken[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids
