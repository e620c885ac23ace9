"""Quality filtering with two heuristic rules and gradient-boosted trees over full-text statistics."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.llm.monotone_trees import FlatTrees, fit_monotone_trees
from propense.llm.texts import (
    Words,
    to_list_array,
    to_struct_array,
    flatten_to_bytes,
    map_texts,
    splitmix64,
    hash_sliding_windows,
)
from propense.sources.workspace import store

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Model features and their monotone constraints on the score: -1 non-increasing, 1 non-decreasing, 0 unconstrained.
MONOTONE_CONSTRAINTS = {
    "n_words": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
    "short_word_share": 0,
    "punctuation_share": 0,
    "letter_share": 1,
    "capital_share": -1,
    "digit_share": -1,
    "symbol_share": -1,
    "exclamation_share": -1,
    "duplicate_line_share": -1,
    "repeat_word_share": -1,
    "top_word_share": -1,
}

# Character classes, determined by the first byte of the UTF-8 encoding.
_BYTE_CLASSES = {
    "symbol": b"#*$%&|<>",
    "capital": ascii_uppercase.encode(),
    "small": ascii_lowercase.encode(),
    "digit": digits.encode(),
    "exclamation": b"!?",
    "punctuation": b".,;:",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "uncounted": b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)

_REPORTED_COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_QUALITY_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _REPORTED_COUNTS),
        "base_failed boolean",
        "kept boolean",
        "quality_score double",
    ]
)


@dataclass(frozen=True)
class QualityModel:
    trees: FlatTrees

    def judge(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return a struct of full-text statistics and the filter decision.

        - ``n_words``; ``word_chars``: code points in those words; ``n_symbols``: characters in ``#*$%&|<>``;
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words inside any five-word window that occurs more than once;
        - ``base_failed``: the text has fewer than ten words, or more than 20% of them are repeated;
        - ``kept``: not ``base_failed``, and the model's ``quality_score`` is at least ``min_score``.

        Null text is treated as empty: all counts are 0 and it fails. Identical texts get identical results.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            counts = compute_text_statistics(texts)
            n_words = counts["n_words"]
            scores = self.trees.probability(build_feature_matrix(counts))
            base_failed = (n_words < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
            )
            result = {
                "base_failed": base_failed,
                "kept": ~base_failed & (scores >= min_score),
                "quality_score": scores,
            }
            return to_struct_array(
                {name: counts[name] for name in _REPORTED_COUNTS} | result
            )

        return map_texts(score_batch, text, _QUALITY_RESULT_SCHEMA)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``max_training_rows`` labelled documents are sampled by id hash, and only their features are collected
    to the driver. Null ids and labels are ignored, rows are deduplicated, and conflicting labels resolve to bad.
    Without labelled documents, the model keeps every text that passes the heuristic rules.
    """
    labels_df = labels.filter(F.col("quality").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels_df = store(
        labels_df.groupBy("doc_id").agg(
            F.min(F.col("quality").cast("double") > 0).alias("is_good")
        ),
        "labels",
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels_df.count(), 1)))
    sampled_labels_df = (
        labels_df.filter(hash_bucket < max_training_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_training_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            "doc_id",
            "is_good",
            map_texts(_extract_feature_arrays, "text", "array<double>").alias(
                "features"
            ),
        )
        .groupBy("doc_id", "is_good")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(MONOTONE_CONSTRAINTS))
    )
    is_good = sample["is_good"].to_numpy().astype(float)
    return QualityModel(
        fit_monotone_trees(features, is_good, list(MONOTONE_CONSTRAINTS.values()))
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return character, line and word counts for each text."""
    return (
        _count_characters(texts) | _count_lines(texts) | _count_words(Words.of(texts))
    )


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per text and columns in the order of :data:`MONOTONE_CONSTRAINTS`."""
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    features = {
        "n_words": counts["n_words"],
        "mean_word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "distinct_word_share": counts["n_distinct_words"] / n_words,
        "short_word_share": counts["n_short_words"] / n_words,
        "punctuation_share": counts["punctuation"] / n_chars,
        "letter_share": (counts["capital"] + counts["small"] + counts["beyond_ascii"])
        / n_chars,
        "capital_share": counts["capital"] / n_chars,
        "digit_share": counts["digit"] / n_chars,
        "symbol_share": counts["n_symbols"] / n_chars,
        "exclamation_share": counts["exclamation"] / n_chars,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "top_word_share": counts["n_top_word"] / n_words,
    }
    return np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return to_list_array(
        build_feature_matrix(compute_text_statistics(texts)).ravel(),
        np.full(len(texts), len(MONOTONE_CONSTRAINTS)),
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, lengths) + _BYTE_CLASS_LOOKUP[data]
    )
    class_counts = dict(
        zip(
            _BYTE_CLASSES,
            np.bincount(flat_indices, minlength=len(texts) * n_classes)
            .reshape(-1, n_classes)
            .T[1:],
        )
    )
    return class_counts | {
        "word_chars": lengths - class_counts["uncounted"],
        "n_symbols": class_counts["symbol"],
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines, n_distinct = (
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, np.unique(text_ids << 32 | line_ids) >> 32)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_words(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    text_word_keys, frequencies = np.unique(
        words.owners << 32 | words.ids, return_counts=True
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_word_keys >> 32, frequencies)
    is_short = (pc.binary_length(words.distinct).to_numpy() <= 3)[words.ids]
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(text_word_keys >> 32, minlength=n_texts),
        "n_top_word": top_word_counts,
        "n_short_words": np.bincount(words.owners[is_short], minlength=n_texts),
        "n_repeat_words": np.bincount(
            words.owners[_flag_repeated_words(words)], minlength=n_texts
        ),
    }


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words inside a window that occurs more than once in the same text."""
    window_hashes = hash_sliding_windows(
        splitmix64((words.owners << 32 | words.ids).astype(np.uint64) + 1),
        REPEAT_WINDOW,
    )
    starts = np.flatnonzero(
        words.owners[: len(window_hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(window_hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[starts]) == 0)
    repeated_starts = starts[np.append(duplicate_indices, duplicate_indices + 1)]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
