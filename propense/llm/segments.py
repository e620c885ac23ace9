"""Cached tokenization that encodes each distinct text segment once.

A byte-level BPE tokenizer encodes each match of its split pattern independently. Texts can therefore be split at any
guaranteed match boundary, and most of the resulting *segments* are cache hits.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from propense.llm.texts import to_binary_array, to_list_array, flatten_to_bytes

# The pre-tokenization pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# In UTF-8, every whitespace character starts with a control code, a space or one of these four lead bytes.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes texts to token ids using ``encode_fn``, which returns each segment's ids as packed 32-bit integers.

    Each worker caches up to ``capacity`` segments. Frequent segments tend to appear early, so eviction is LIFO.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], list[bytes]], capacity: int = 280_000
    ):
        self._encode_new = encode_fn
        self._capacity = capacity
        # Python workers reuse their copy of a broadcast value, so cached entries persist across tasks.
        self._memory = SparkSession.active().sparkContext.broadcast({})

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(texts)
        boundaries = _find_segment_boundaries(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_offsets = flatten_to_bytes(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        return to_list_array(
            id_bytes.view(np.int32),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        cache = self._memory.value
        while len(cache) > 0.99 * self._capacity:
            cache.popitem()
        packed_ids = list(map(cache.get, segments))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            miss_indices, self._encode_new([segments[i].decode() for i in miss_indices])
        ):
            packed_ids[i] = ids
            # Long segments rarely recur, and caching them would make memory usage unbounded.
            if len(cache) < self._capacity and len(segments[i]) <= 32:
                cache[segments[i]] = ids
        return packed_ids


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no match spans: text boundaries, a word's leading space and the end of an ASCII word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_alphanumeric = _IS_ALPHANUMERIC[data]
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
    is_boundary[1:-1] |= is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
