"""Shared helpers for operators that process text as flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices with about ``chunk_bytes`` of text each. A text is never split."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of two chunks, unless the session already sets a byte limit.

    By default Spark sends 10,000 rows per batch, and both the JVM and Python hold several off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. It never receives nulls and must return one value per text."""
    configure_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield func(batch[chunk])

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a filter and evaluate it twice.
    return map_chunks.asNondeterministic()(sanitize_text(column))


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` as a zero-copy binary array whose values are delimited by the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, with the total length as the last offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    if not len(binary) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_strings(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sliding_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each window of ``window_size`` consecutive hashes. The result is indexed by window start."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = splitmix64(combined) + hashes[offset : offset + num_windows]
    return combined


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order, split on ASCII whitespace.

    Word ``i`` is ``distinct[ids[i]]`` and belongs to text ``owners[i]``; text ``t`` has ``counts[t]`` words.
    """

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split_texts = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(split_texts.flatten()), 0)
        text_indices = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
        encoded = split_texts.flatten().filter(is_word).dictionary_encode()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy().astype(np.intp),
            text_indices,
            counts,
        )

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit hash, which is stable across tasks."""
        return hash_strings(self.distinct.to_numpy(zero_copy_only=False))[self.ids]
