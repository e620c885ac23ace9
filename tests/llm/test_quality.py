from collections import Counter

import numpy as np
import pytest

from propense.llm import queries
from propense.llm.monotone_trees import fit_monotone_trees
from propense.llm.quality import fit_quality_model
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def predict_quality(model, docs):
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def test_edge_case_statistics_and_rule_fallback_without_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "x x x x x x",
        "a b\n \n \na b\na b \na b",
        "a b c d e",
        "a b c d e",
        generate_text(1, 30),
    ]
    docs = with_extra_columns(
        documents(spark, texts), "n_words kept features is_good quality"
    )
    predictions_df = predict_quality(
        fit_quality_model(docs, table(spark, LABELS_SCHEMA)), docs
    )
    expected = [
        (doc_id, *counts, not counts[-1])
        for doc_id, counts in enumerate(map(counted, texts))
    ]
    assert_rows_equal(predictions_df.select("doc_id", *COUNT_COLUMNS, "kept"), expected)


def test_empty_input_returns_no_predictions(spark):
    docs = table(spark, DOCUMENT_SCHEMA)
    assert (
        predict_quality(
            fit_quality_model(docs, table(spark, LABELS_SCHEMA, (1, 1))), docs
        ).count()
        == 0
    )


def test_trees_detect_low_quality_docs_missed_by_rules_despite_noisy_labels(spark):
    texts = [
        generate_text(seed, 60).replace(" ", " | " if seed % 3 == 0 else " ")
        for seed in range(90)
    ]
    docs = documents(spark, texts)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] * 2 + [
        (None, 1),
        (1, None),
        (0, 1),
        (500, 0),
    ]
    model = fit_quality_model(
        docs.union(docs), table(spark, LABELS_SCHEMA, *labels), max_training_rows=45
    )
    assert_rows_equal(
        predict_quality(model, docs).select("doc_id", "kept"),
        [(doc_id, doc_id % 3 > 0) for doc_id in range(90)],
    )


@pytest.mark.parametrize("direction", [-1, 1])
def test_monotonic_constraints_hold_on_non_monotonic_data(direction):
    rng = np.random.default_rng(0)
    features = rng.random((2000, 2))
    labels = (
        np.sin(9 * features[:, 0])
        + 3 * direction * (features[:, 0] - 0.5)
        + features[:, 1]
        > 0.5
    ).astype(float)
    grid = np.stack(np.meshgrid(np.linspace(0, 1, 80), np.linspace(0, 1, 20)), axis=-1)

    def compute_slopes(constraints: list[int]) -> np.ndarray:
        scores = fit_monotone_trees(
            features, labels, constraints, trees=20
        ).probability(grid.reshape(-1, 2))
        return direction * np.diff(scores.reshape(20, 80))

    assert compute_slopes([0, 0]).min() < -0.05
    assert (
        compute_slopes([direction, 0]).min() >= -1e-12
        and compute_slopes([direction, 0]).max() > 0.05
    )


def test_corpus_statistics_match_reference_and_rule_failures_are_rejected(
    spark, data_dir, database
):
    predictions_df = queries.quality_verdicts(spark, data_dir).checkpoint()
    texts = database.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows_equal(
        predictions_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counted(text)) for doc_id, text in texts],
    )
    assert predictions_df.filter("base_failed AND kept").count() == 0


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs = queries.documents(spark, data_dir)
    labels = queries.load(spark, data_dir, "labels")
    predictions_df = predict_quality(
        fit_quality_model(docs, labels.filter(queries.in_fold(0, 2))), docs
    ).filter("NOT base_failed")
    pairs = collect_tuples(
        predictions_df.join(
            labels.filter(queries.in_fold(1, 2)).dropna(), "doc_id"
        ).select("kept", "quality")
    )
    assert np.mean([predicted == label for predicted, label in pairs]) >= 0.97
