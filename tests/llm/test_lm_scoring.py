import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from propense.llm import queries
from propense.llm.lm_scoring import score_documents
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_extra_columns,
    split_words,
)

BASELINE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def expected_word_baseline(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [[*split_words(lower_ascii(text)), None] for _, _, text in rows]
    counts = Counter(
        token
        for (_, held_out, _), tokens in zip(rows, tokenized_docs)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    scores = [
        sum(
            math.log10((counts[token] + 0.5) / (total + (len(counts) + 1) / 2))
            for token in tokens
        )
        for tokens in tokenized_docs
    ]
    known_counts = [
        sum(token in counts for token in tokens) for tokens in tokenized_docs
    ]
    return [
        (*row[:2], len(tokens), n_known, total, score)
        for row, tokens, n_known, score in zip(
            rows, tokenized_docs, known_counts, scores
        )
    ]


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (path, bit) for each bit, where the path pairs the byte's preceding bits with each context, longest to empty."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield [
                (bits[:bit_index], data[offset - length : offset])
                for length in range(depth, -1, -1)
            ], int(bits[bit_index])


class SequentialContextTree:
    """Reference implementation of context-tree weighting that processes one bit at a time, from leaf to root."""

    def __init__(self):
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def log10_probability(self, path: list, bit: int, learn: bool) -> float:
        delta = None
        for node in path:
            counts, log_kt, log_children, log_weighted = self.nodes[node]
            log_kt += math.log10((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = log_kt if delta is None else log_children + delta
            new_log_weighted = max(log_kt, log_children) + math.log10(
                (1 + 10 ** -abs(log_kt - log_children)) / 2
            )
            delta = new_log_weighted - log_weighted
            if learn:
                self.nodes[node] = (
                    (counts[0] + 1 - bit, counts[1] + bit),
                    log_kt,
                    log_children,
                    new_log_weighted,
                )
        return delta


@pytest.mark.parametrize("depth, frequent_keys", [(2, 0), (4, 40), (6, 100_000)])
def test_scores_match_sequential_context_tree(spark, depth, frequent_keys, monkeypatch):
    monkeypatch.setattr("propense.llm.context_tree._GRAMS_PER_GROUP", 300)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(seed, 25) for seed in range(9)),
        generate_text(0, 25),
    ]
    rows = [(doc_id, doc_id % 3 == 0, text) for doc_id, text in enumerate(texts)]
    rows += [(None, False, "x"), (1, False, "y")]
    docs = table(spark, DOCUMENT_SCHEMA, *[(doc_id, text) for doc_id, _, text in rows])
    scored_df = score_documents(
        with_extra_columns(docs, "learn key row"),
        F.col("doc_id") % 3 == 0,
        depth,
        frequent_keys,
    )

    tree = SequentialContextTree()
    for _, held_out, text in rows:
        for path, bit in [] if held_out else iter_bit_contexts(text, depth):
            tree.log10_probability(path, bit, learn=True)
    scores = [
        sum(
            tree.log10_probability(*step, learn=False)
            for step in iter_bit_contexts(row[2], depth)
        )
        for row in rows
    ]
    assert_rows_equal(
        scored_df.select(*BASELINE_COLUMNS, "score"),
        [
            (*baseline, score)
            for baseline, score in zip(expected_word_baseline(rows), scores)
        ],
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        documents(spark, [None, LONG_TEXT]), held_out=F.lit(True)
    )
    assert_rows_equal(
        scored_df.drop("score"),
        [(0, True, 1, 0, 0, 0.0, 8.0), (1, True, 400_001, 0, 0, 0.0, 8.0)],
        1e-6,
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0


def test_corpus_baseline_scores_and_bits_per_byte(spark, data_dir, database):
    texts = database.sql("SELECT doc_id, text FROM documents").fetchall()
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text in texts
    ]
    scored_df = queries.context_tree_scores(spark, data_dir).checkpoint()
    assert_rows_equal(scored_df.select(BASELINE_COLUMNS), expected_word_baseline(rows))
    median_bits = dict(
        collect_tuples(scored_df.groupBy("held_out").agg(F.median("bits_per_byte")))
    )
    assert median_bits[False] < median_bits[True] < 3
