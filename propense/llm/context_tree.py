"""Byte-level context-tree weighting (CTW), fitted from counts (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by the bits before it, has a context tree
over the preceding bytes, most recent first. A node's *weighted* probability of its training bits is the mean of their
Krichevsky-Trofimov (KT) probability and the product of its children's weighted probabilities. This mixes over all
prunings of the tree and depends only on counts, so training is an aggregation.

An *n-gram* is a byte and its context, packed into an integer with the predicted byte lowest. Node ids use the same
encoding, with the older bytes cleared and the lowest byte holding a 1 followed by the bits already decided.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.llm.texts import flatten_to_bytes, concat_ranges
from propense.sources.workspace import store

# This byte never occurs in UTF-8. It pads the context before a text and is predicted as the end-of-text symbol.
BOUNDARY_BYTE = 0xFF
SUPPORTED_DEPTHS = range(2, 7)

_GRAMS_PER_GROUP = 100_000


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text symbol, and the number of n-grams per text."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets) + 1
    padded = np.concatenate(
        [
            np.full(7, BOUNDARY_BYTE, np.uint8),
            np.insert(data, offsets[1:], BOUNDARY_BYTE),
        ]
    )
    ngrams = np.ndarray(lengths.sum(), ">i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    # Mask the context of each text's leading n-grams so that it excludes bytes from the previous text.
    starts = offsets[:-1] + np.arange(len(texts))
    n_leading = np.minimum(lengths, depth)
    ngrams[concat_ranges(starts, n_leading)] |= 256 ** (
        depth + 1
    ) - 256 ** concat_ranges(np.ones_like(starts), n_leading)
    return ngrams, lengths


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return (key, total, bits) with the code length of each n-gram in ``counts`` (key, total, learned).

    N-grams unseen in training are scored too. The subtrees under two-byte contexts are independent and are weighted
    on the executors; their size is bounded by the alphabet, regardless of n-gram frequency. The two levels above them
    have at most 257 * 255 nodes and are sent to every task.
    """
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(
            f"depth must be from {SUPPORTED_DEPTHS[0]} to {SUPPORTED_DEPTHS[-1]} bytes"
        )
    n_groups = counts.count() // _GRAMS_PER_GROUP + 1
    group_id = F.pmod(F.xxhash64(F.col("key").bitwiseAND(0xFFFF00)), F.lit(n_groups))
    subtrees = (
        counts.withColumn("group", group_id)
        .repartition(n_groups, "group")
        .groupBy("group")
    )

    def summarize_subtrees(ngrams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            roots.as_table() for roots, *_ in _compute_subtree_weights(ngrams, depth)
        )

    sums = (
        subtrees.applyInArrow(
            summarize_subtrees,
            "node bigint, zeros double, ones double, log_weighted double",
        )
        .groupBy(F.col("node").bitwiseAND(0xFFFF).alias("node"))
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("log_weighted"))
        .toArrow()
        .sort_by("node")
    )
    ids, zeros, ones, log_children = (column.to_numpy() for column in sums.columns)
    depth_one = _Level.of(ids, np.array([zeros, ones]), log_children)
    depth_zero, parent_indices = depth_one.parents(0)

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(ngrams))
        for roots, indices, bits, probability in _compute_subtree_weights(
            ngrams, depth
        ):
            indices = np.searchsorted(depth_one.ids, roots.ids & 0xFFFF)[indices]
            code_lengths -= np.log2(
                depth_zero.mix(
                    parent_indices[indices],
                    bits,
                    depth_one.mix(indices, bits, probability),
                )
            )
        return ngrams.select(["key", "total"]).append_column(
            "bits", pa.array(code_lengths)
        )

    return store(
        subtrees.applyInArrow(score_ngrams, "key bigint, total bigint, bits double"),
        "code-lengths",
    )


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth. ``own_share`` is the posterior weight of a node's KT estimate versus its children's."""

    ids: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None = None
    ) -> "_Level":
        log_kt = (
            _log_gamma(counts + 0.5).sum(axis=0)
            - _log_gamma(counts.sum(axis=0) + 1)
            - 2 * math.lgamma(0.5)
        )
        if log_children is None:
            return cls(ids, counts, log_kt, np.ones(len(ids)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(ids, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def parents(self, depth: int) -> tuple["_Level", np.ndarray]:
        """Return the parent level, whose contexts have ``depth`` bytes, and the index of each node's parent in it."""
        ids, indices = np.unique(
            self.ids & (256 ** (depth + 1) - 1), return_inverse=True
        )
        counts = np.array(
            [np.bincount(indices, bit_counts) for bit_counts in self.counts]
        )
        return _Level.of(ids, counts, np.bincount(indices, self.log_weighted)), indices

    def mix(
        self,
        indices: np.ndarray,
        bits: np.ndarray,
        child_probability: np.ndarray | float,
    ) -> np.ndarray:
        """Return each bit's probability at its node, mixing the KT estimate with that of the child on its path."""
        kt_estimate = (self.counts[bits, indices] + 0.5) / (
            self.counts.sum(axis=0)[indices] + 1
        )
        return (
            self.own_share[indices] * kt_estimate
            + (1 - self.own_share[indices]) * child_probability
        )

    def as_table(self) -> pa.Table:
        zeros, ones = self.counts
        return pa.table(
            {
                "node": self.ids,
                "zeros": zeros,
                "ones": ones,
                "log_weighted": self.log_weighted,
            }
        )


def _compute_subtree_weights(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits, yield the depth-two level and each n-gram's node index, bit and probability there."""
    keys = ngrams["key"].to_numpy()
    train_counts = ngrams["learned"].to_numpy()
    for remaining_bits in range(8, 0, -1):
        bits = keys >> (remaining_bits - 1) & 1
        ids, indices = np.unique(
            keys & ~0xFF | (keys & 0xFF | 0x100) >> remaining_bits, return_inverse=True
        )
        level = _Level.of(
            ids,
            np.array(
                [np.bincount(indices, train_counts * (bits == bit)) for bit in (0, 1)]
            ),
        )
        probability = level.mix(indices, bits, 0.0)
        for parent_depth in range(depth - 1, 1, -1):
            level, parent_indices = level.parents(parent_depth)
            indices = parent_indices[indices]
            probability = level.mix(indices, bits, probability)
        yield level, indices, bits, probability


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values.ravel(), return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[
        inverse
    ].reshape(values.shape)
