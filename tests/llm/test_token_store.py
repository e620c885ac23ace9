import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from propense.llm import queries
from propense.llm.segments import resolve_tokenizer_path
from propense.llm.token_store import Shard, TokenStore
from propense.llm.wavelet_matrix import WaveletMatrix
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

ROWS = [
    (50 - 3 * index, text)
    for index, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(n, 4**n) for n in range(9))]
    )
]


def expected_token_layout(
    rows: list[tuple], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[tuple]:
    """Return the expected (doc_id, start, n_tokens, ids) rows by encoding each full text with `tokenizers`."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    start = 0
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return expected


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    return expected_token_layout([*ROWS, ROWS[3]])


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    docs_df = with_extra_columns(
        table(spark, DOCUMENT_SCHEMA, *ROWS, ROWS[3], (None, "no id")),
        "start file part ids",
    )
    store_dir = str(tmp_path_factory.mktemp("tokens") / "a store")
    return TokenStore.write(
        docs_df,
        store_dir,
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        end_id=2,
        shard_tokens=100,
    )


@pytest.mark.parametrize(
    "length, alphabet",
    [(0, 5), (1, 1), (511, 2), (512, 300), (70_000, 50_257), (900, 200_000)],
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    ids = (np.random.default_rng(length).random(length) ** 4 * alphabet).astype(int)
    matrix = WaveletMatrix.of(ids)
    start = length // 3
    end = length // 2
    assert np.array_equal(matrix.to_array(), ids) and np.array_equal(
        matrix.access(np.arange(length)), ids
    )
    for token in [0, -1, alphabet, 2**20, *ids[:5].tolist()]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token, start, end) == np.count_nonzero(
            ids[start:end] == token
        )


def test_documents_are_stored_in_id_order_across_shards(store, expected):
    assert store.manifest().count() > 3
    assert_rows_equal(store.documents(), expected)


def test_token_lookup_counts_and_occurrences(spark, store, expected):
    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    doc_ids = [doc_id for doc_id, _, length, _ in expected for _ in range(length)]
    valid_positions = [0, 99, 100, len(ids) - 1]
    positions_df = table(
        spark,
        "position bigint",
        *[(pos,) for pos in [*valid_positions, 0, -1, len(ids), None]],
    )
    assert_rows_equal(
        store.tokens_at(positions_df),
        [(pos, doc_ids[pos], ids[pos]) for pos in valid_positions],
    )
    assert_rows_equal(
        store.counts([2, ids[0], 50_256]),
        [(token, ids.count(token)) for token in (2, ids[0], 50_256)],
    )
    assert_rows_equal(
        store.occurrences(2),
        [(pos, doc_ids[pos]) for pos, token in enumerate(ids) if token == 2],
    )


def test_ignores_orphan_files_and_detects_corruption(store, expected):
    # Copy a shard and deliberately corrupt one byte.
    data = bytearray(next(Path(store.folder).glob("*.wmx")).read_bytes())
    orphan_path = Path(store.folder, "stray.wmx")
    data[-10] ^= 1
    orphan_path.write_bytes(data)
    assert store.documents().count() == len(expected)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(str(orphan_path))


def test_tokenizer_with_different_rules_encodes_unsegmented_text(
    spark, tmp_path, as_on_a_cluster
):
    tokenizer_file = "word_bpe_49k.json"
    rows = ROWS[:12]
    store = TokenStore.write(
        table(spark, DOCUMENT_SCHEMA, *rows),
        str(tmp_path / "store"),
        resolve_tokenizer_path(tokenizer_file),
        end_id=2,
    )
    assert_rows_equal(store.documents(), expected_token_layout(rows, tokenizer_file))


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        2,
    )
    assert collect_tuples(TokenStore.write(*args).documents()) == []
    with pytest.raises(FileExistsError):
        TokenStore.write(*args)


def test_corpus_round_trips_through_store(spark, data_dir, database):
    expected = expected_token_layout(
        database.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows_equal(
        queries.stored_tokens(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
