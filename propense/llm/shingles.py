"""Per-document word shingle sets, ordered by ascending document frequency across the corpus.

Exploding to one row per shingle would shuffle several times the corpus size. Instead, documents are hash-partitioned
into *blocks* and shingles into *buckets*. Each block sends each bucket one *packet* of pre-aggregated counts, keyed by
four-byte shingle fingerprints, and receives a one-byte frequency class per shingle. A frequent shingle is therefore
shuffled once per block instead of once per document.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.llm.texts import (
    Words,
    to_binary_array,
    to_list_array,
    flatten_to_bytes,
    lengths_to_offsets,
    splitmix64,
    hash_sliding_windows,
)

_HASH_BITS = 56


def build_frequency_ordered_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, num_blocks: int
) -> DataFrame:
    """Return (doc_id, size, tokens, anchor) for ``docs`` (doc_id, text). Rows sharing an id must be exact duplicates.

    ``size`` is the number of distinct shingles. Shingles unique to one document sort first and cannot match, so
    ``tokens`` lists only the shared ones, in ascending order. A token is a shingle's frequency class followed by its
    hash. ``tokens`` is empty if too few shingles are shared to reach ``threshold``. ``anchor`` is the minimum hash in
    ``tokens``, which similar documents tend to have in common.

    Shingles whose fingerprints collide within a bucket are counted together. This can only overestimate a frequency,
    and does so consistently across documents, so no similar pair is missed.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        unique_hashes, counts = np.unique(
            _hash_shingles(block, shingle_size)[2], return_counts=True
        )
        buckets, bucket_starts = np.unique(
            (unique_hashes >> 32) * num_blocks >> 32, return_index=True
        )
        offsets = 4 * np.append(bucket_starts, len(unique_hashes))
        shuffle_keys = {
            "block": np.full(len(buckets), block["block"][0].as_py()),
            "bucket": buckets.astype(np.int64),
        }
        fingerprints, counts = (
            to_binary_array(values.astype(np.uint32), offsets)
            for values in (unique_hashes, counts)
        )
        return pa.table(shuffle_keys | {"names": fingerprints, "counts": counts})

    def build_token_sets(block: pa.Table, block_classes: pa.Table) -> pa.Table:
        doc_ids, doc_indices, hashes = _hash_shingles(block, shingle_size)
        classes, _ = flatten_to_bytes(
            block_classes.sort_by("bucket")["classes"].combine_chunks()
        )
        is_shared, (unique_hashes, _) = classes > 0, np.unique(
            hashes, return_counts=True
        )
        tokens = classes[is_shared].astype(np.uint64) << _HASH_BITS | unique_hashes[
            is_shared
        ] >> (64 - _HASH_BITS)
        token_indices = pd.Index(unique_hashes[is_shared]).get_indexer(hashes)
        sizes, n_shared = (
            np.bincount(indices, minlength=len(doc_ids))
            for indices in (doc_indices, doc_indices[token_indices >= 0])
        )
        n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0
        tokens = _sort_within_segments(
            tokens[
                token_indices[(token_indices >= 0) & (n_shared > 0)[doc_indices]]
            ].view(np.int64),
            n_shared,
        )
        anchors = np.zeros(len(doc_ids), np.int64)
        anchors[n_shared > 0] = np.minimum.reduceat(
            tokens % 2**_HASH_BITS, lengths_to_offsets(n_shared)[:-1][n_shared > 0]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "tokens": to_list_array(tokens, n_shared),
                "anchor": anchors,
            }
        )

    docs_by_block = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).alias("block"), "doc_id", "text"
    ).groupBy("block")
    packets = docs_by_block.applyInArrow(
        count_shingles, "block bigint, bucket bigint, names binary, counts binary"
    )
    frequency_classes = packets.groupBy("bucket").applyInArrow(
        _compute_frequency_classes, "block bigint, bucket bigint, classes binary"
    )
    schema = "doc_id bigint, size bigint, tokens array<bigint>, anchor bigint"
    return docs_by_block.cogroup(frequency_classes.groupBy("block")).applyInArrow(
        build_token_sets, schema
    )


def _compute_frequency_classes(packets: pa.Table) -> pa.Table:
    """Return the frequency class of each packet's shingles: ``ceil(3 * log2(document frequency))``, so 0 if unique."""
    (fingerprints, offsets), (counts, _) = (
        flatten_to_bytes(packets[name].combine_chunks()) for name in ("names", "counts")
    )
    codes, _ = pd.factorize(fingerprints.view(np.uint32))
    classes = np.ceil(3 * np.log2(np.bincount(codes, counts.view(np.uint32)))).astype(
        np.uint8
    )
    return packets.select(["block", "bucket"]).append_column(
        "classes", to_binary_array(classes[codes], offsets // 4)
    )


def _hash_shingles(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document ids, plus the document index and hash of each distinct shingle per document."""
    doc_ids, row_indices = np.unique(block["doc_id"].to_numpy(), return_index=True)
    words = Words.of(pc.ascii_lower(block["text"].take(row_indices).combine_chunks()))
    # Pad non-empty texts that are shorter than one shingle so they produce exactly one.
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    pad_positions = np.repeat(np.cumsum(words.counts), padding)
    doc_indices = np.insert(
        words.owners, pad_positions, words.owners[pad_positions - 1]
    )
    window_hashes = hash_sliding_windows(
        np.insert(words.hashes(), pad_positions, 0), shingle_size
    )
    is_within_doc = doc_indices[: len(window_hashes)] == doc_indices[shingle_size - 1 :]
    doc_indices = doc_indices[: len(window_hashes)][is_within_doc]
    hashes = _sort_within_segments(
        splitmix64(window_hashes[is_within_doc]), np.bincount(doc_indices)
    )
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return doc_ids, doc_indices[is_first], hashes[is_first]


def _sort_within_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    for start, end in pairwise(lengths_to_offsets(lengths[lengths > 0]).tolist()):
        values[start:end].sort()
    return values
