import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propense.llm import queries
from propense.llm.components import connected_components
from propense.llm.jaccard import JaccardJoin
from propense.llm.pair_filters import PrefixIndex
from tests.helpers import assert_rows_equal, table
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


def brute_force_components(
    rows: list[tuple], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    """Compute (doc_id, n_shingles, component_id, n_links) by comparing every pair of documents."""
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if (overlap := len(left_set & right_set)) and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            degrees.update([left_id, right_id])
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicates(count: int) -> list[str]:
    """Generate texts within one word edit of an earlier text, so that many pairs fall near any threshold."""
    rng = random.Random(0)
    texts = [
        f"{generate_text(0, 20)} {generate_text(seed, 10 * seed)}".split()
        for seed in range(1, 7)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            generate_text(len(texts), 1)
        ] * rng.randrange(2)
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 14), min_size=1), st.integers(0, 2)),
        min_size=1,
    ),
    st.integers(1, 10),
)
def test_prefix_index_finds_all_similar_pairs(token_sets, threshold_tenths):
    sizes = [len(tokens) + n_unshared for tokens, n_unshared in token_sets]
    rows = pa.table(
        {"size": sizes, "tokens": [sorted(tokens) for tokens, _ in token_sets]}
    )
    index = PrefixIndex(rows, Fraction(threshold_tenths, 10))
    for row, (tokens, _) in enumerate(token_sets):
        overlaps = [len(tokens & other) for other, _ in token_sets[:row]]
        expected = [
            i
            for i, overlap in enumerate(overlaps)
            if 10 * overlap >= threshold_tenths * (sizes[row] + sizes[i] - overlap)
        ]
        assert index.similar_to(row, before=row).tolist() == expected


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = table(
        spark,
        "one bigint, other bigint",
        *zip(nodes, nodes[1:]),
        (50, 51),
        (51, 50),
        (60, 60),
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 40)), (51, 50)],
    )


def test_join_with_small_blocks_and_tiles_matches_brute_force(spark, setting):
    setting("spark.sql.execution.arrow.maxBytesPerBatch", 1000)
    texts = [
        *make_near_duplicates(150),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        " One\ntwo ",
    ]
    docs = with_extra_columns(
        documents(spark, texts), "digest size tile block component_id"
    )
    join = JaccardJoin(
        docs, shingle_words=4, threshold=0.85, block_bytes=9000, tile_documents=16
    )
    expected = brute_force_components(list(enumerate(texts)), 4, 85)
    assert_rows_equal(join.documents(), expected)
    assert_rows_equal(
        join.components(),
        [(doc_id, component_id) for doc_id, _, component_id, _ in expected],
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, LONG_TEXT),
        (3, LONG_TEXT + " more"),
        (7, "twice"),
        (7, "twice"),
        (8, "twice"),
        (None, "twice"),
    ]
    rows += [(9, None), (10, None), (11, "a"), (11, "b")]
    docs = with_extra_columns(table(spark, DOCUMENT_SCHEMA, *rows), "digest rows")
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "digest"),
        [(doc_id, "extra") for doc_id in (3, 7, None, 9, 10, 11)],
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).documents().count() == 0


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), threshold=0)


def test_corpus_near_duplicates_match_brute_force(spark, data_dir, database):
    rows = database.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir), brute_force_components(rows, 4, 85)
    )
