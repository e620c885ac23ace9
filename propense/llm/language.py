"""Language identification with a linear softmax classifier over mean-pooled hashed subword embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from propense.llm.texts import (
    Words,
    to_struct_array,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from propense.operators.joins import broadcast_if_small

UNDETERMINED = "und"

_SUBWORD_NGRAM_SIZES = (2, 3, 4)
_NUM_BUCKETS = 1 << 18
_EMBEDDING_DIM = 16
_LETTER_PATTERN = r"\p{L}"

# Each SGD mini-batch samples a few documents and, from each, about as many subwords as a short sentence contains.
_BATCH_DOCUMENTS = 32
_BATCH_SUBWORDS = 64
_EMBEDDING_LEARNING_RATE = 1.0
_OUTPUT_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """``embeddings`` has shape (dimensions, buckets); ``weights`` is (dimensions, languages) and temperature-scaled."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language ``lang_pred``, its probability ``score``, and ``rejected``.

        A prediction is rejected if its score is below ``min_score``. Texts that are null or contain no letters are
        labelled ``und``, scored 0 and rejected. Texts are never truncated, and ties are broken by language sort order.
        """
        return map_texts(
            self._predict, text, "lang_pred string, score double, rejected boolean"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probabilities = _softmax(
                self._embed(texts.filter(has_letter)) @ self.weights
            )
            lang_ids[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            {
                "lang_pred": names.take(lang_ids),
                "score": scores,
                "rejected": scores < self.min_score,
            }
        )

    def _embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text. Subwords are summed only once per distinct word."""
        words = Words.of(pc.utf8_lower(texts))
        buckets, subword_counts = _hash_subwords(words.distinct)
        word_starts = lengths_to_offsets(subword_counts)[:-1]
        text_starts = lengths_to_offsets(words.counts)[:-1]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values.astype(float)[words.ids], text_starts)

        sums = [
            sum_per_text(np.add.reduceat(dimension[buckets], word_starts))
            for dimension in self.embeddings
        ]
        return np.column_stack(sums) / sum_per_text(subword_counts)[:, None]


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = 3_000,
    steps: int = 2_000,
    target_precision: float = 0.98,
    seed: int = 42,
) -> LanguageModel:
    """Train on deduplicated ``docs`` (text, lang), skipping rows with a null language or no letters.

    At most ``max_training_rows`` texts are sampled by hash, roughly balanced across languages. A fifth of the sample
    is held out to calibrate the softmax temperature and the lowest score threshold (at least 0.5) at which
    predictions reach ``target_precision``. Without training data, every text is predicted as undetermined.
    """
    sample = _sample_training_rows(docs, max_training_rows)
    if not sample:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), 1.0)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    bags = _SubwordCounts(sample)
    rng = np.random.default_rng(seed)
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    embeddings, weights = _train_sgd(
        bags, labels, np.flatnonzero(~is_holdout), steps, rng
    )

    calibration_rows = (
        np.flatnonzero(is_holdout) if is_holdout.any() else np.arange(len(labels))
    )
    doc_logits = (
        np.array([bags.mean(row, embeddings) for row in calibration_rows]) @ weights
    )
    # Full documents are rarely misclassified, so sampled excerpts provide the errors needed to fit the temperature.
    excerpt_logits = embeddings[bags.draw(calibration_rows, rng)].mean(axis=1) @ weights
    temperature = _fit_temperature(
        np.vstack([doc_logits, excerpt_logits]), np.tile(labels[calibration_rows], 2)
    )
    min_score = _find_confidence_threshold(
        _softmax(doc_logits / temperature), labels[calibration_rows], target_precision
    )
    if len(languages) < _EMBEDDING_DIM:
        # Mean pooling is linear, so the output layer can be folded into the embeddings to reduce their size.
        embeddings, weights = embeddings @ weights.astype(np.float32), np.eye(
            len(languages)
        )
    return LanguageModel(
        languages.tolist(),
        np.ascontiguousarray(embeddings.T),
        weights / temperature,
        min_score,
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash buckets of each space-padded word's byte n-grams, and the n-gram count per word."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(b" ", words, b" ", b"")
    )
    lengths = np.diff(offsets)
    ngram_sizes = np.array(_SUBWORD_NGRAM_SIZES)
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(3, np.uint8)), strides=(1,)
    )
    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    ngrams = (byte_windows[:, None] & (256**ngram_sizes - 1).astype(np.uint32))[
        remaining_bytes[:, None] >= ngram_sizes
    ]
    buckets = ngrams * np.uint32(0x9E3779B1) // (2**32 // _NUM_BUCKETS)
    return buckets.astype(np.intp), np.maximum(
        lengths[:, None] - ngram_sizes + 1, 0
    ).sum(axis=1)


def _pack_subword_counts(texts: pa.Array) -> pa.Array:
    """Serialize each text's distinct buckets, followed by their cumulative counts, as unsigned 32-bit integers."""
    words = Words.of(pc.utf8_lower(texts))
    buckets, subword_counts = _hash_subwords(words.distinct)
    starts = lengths_to_offsets(subword_counts)
    bags = []
    for ids in np.split(words.ids, lengths_to_offsets(words.counts)[1:-1]):
        unique_buckets, counts = np.unique(
            buckets[concat_ranges(starts[ids], subword_counts[ids])], return_counts=True
        )
        bags.append(np.array([unique_buckets, np.cumsum(counts)], np.uint32).tobytes())
    return pa.array(bags, pa.binary())


def _sample_training_rows(docs: DataFrame, limit: int) -> list[Row]:
    """Collect (lang, draw, bag) rows for at most ``limit`` distinct texts, sorted by language."""
    text = F.col("text").cast("string")
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        F.col("lang").cast("string"),
        text.alias("text"),
        F.pmod(F.xxhash64(text), F.lit(2**62)).alias("draw"),
    )
    lang_counts_df = broadcast_if_small(
        docs.groupBy(F.col("lang").cast("string").alias("lang")).count()
    )
    # Scaling a uniform hash by the language's row count estimates the rank within that language without a sort.
    rank = F.col("draw") / 2**62 * F.col("count")
    candidates_df = (
        labelled_df.select("lang", "draw")
        .distinct()
        .join(lang_counts_df, "lang")
        .filter(rank < limit)
    )
    sampled_keys_df = candidates_df.orderBy(rank, "lang", "draw").limit(limit)
    sample_df = labelled_df.join(
        F.broadcast(sampled_keys_df), ["lang", "draw"], "left_semi"
    ).distinct()
    return sorted(
        sample_df.select(
            "lang",
            "draw",
            map_texts(_pack_subword_counts, "text", "binary").alias("bag"),
        ).collect()
    )


class _SubwordCounts:
    """Zero-copy view of the sampled documents' subword counts."""

    def __init__(self, sample: list[Row]):
        self._bags = [
            np.frombuffer(row.bag, np.uint32).reshape(2, -1) for row in sample
        ]

    def draw(self, rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        sampled_buckets = np.empty((len(rows), _BATCH_SUBWORDS), np.intp)
        for i, quantiles in enumerate(rng.random(sampled_buckets.shape)):
            buckets, cum_counts = self._bags[rows[i]]
            sampled_buckets[i] = buckets[
                cum_counts.searchsorted(
                    (quantiles * cum_counts[-1]).astype(np.uint32), "right"
                )
            ]
        return sampled_buckets

    def mean(self, row: int, embeddings: np.ndarray) -> np.ndarray:
        buckets, cum_counts = self._bags[row]
        return np.average(
            embeddings[buckets], axis=0, weights=np.diff(cum_counts, prepend=0)
        )


def _train_sgd(
    bags: _SubwordCounts,
    labels: np.ndarray,
    train_rows: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights with SGD on cross-entropy loss, sampling languages uniformly.

    Embeddings are initialized to zero, so subwords unseen in training favour no language and only lower confidence.
    """
    class_counts = np.bincount(labels[train_rows])
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(class_counts)))
    for decay in np.linspace(1, 0, steps, endpoint=False):
        targets = rng.integers(len(class_counts), size=_BATCH_DOCUMENTS)
        buckets = bags.draw(
            train_rows[
                lengths_to_offsets(class_counts)[targets]
                + rng.integers(class_counts[targets])
            ],
            rng,
        )
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ weights) - np.eye(len(class_counts))[targets]
        update = (
            -decay * _EMBEDDING_LEARNING_RATE / _BATCH_SUBWORDS * errors @ weights.T
        ).astype(np.float32)
        flat_indices = buckets[:, :, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        np.add.at(
            embeddings.reshape(-1),
            flat_indices.ravel(),
            np.repeat(update, _BATCH_SUBWORDS, axis=0).ravel(),
        )
        weights -= decay * _OUTPUT_LEARNING_RATE * hidden.T @ errors
    return embeddings, weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy. Label smoothing keeps it away from zero."""
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    return min(
        np.geomspace(0.1, 10, 81),
        key=lambda t: -(targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )


def _find_confidence_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, at which accepted predictions reach ``target_precision``."""
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    for threshold in [
        0.5,
        *np.sort(scores[(scores > 0.5) & (scores < target_precision)]),
    ]:
        if (
            is_correct[scores >= threshold].sum()
            >= target_precision * (scores >= threshold).sum()
        ):
            return float(threshold)
    return max(target_precision, 0.5)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
