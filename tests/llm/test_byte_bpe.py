import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from propense.llm import queries
from propense.llm.byte_bpe import ByteBpe, merge_bytes
from propense.llm.perfect_hash import PerfectHash
from propense.llm.segments import SPLIT_PATTERN, SegmentEncoder, resolve_tokenizer_path
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, with_extra_columns

EDGE_CASE_CHARACTERS = st.sampled_from(
    "ast'lv1. \n\t\x1c\x85\xa0\u2003\u3000é—日٣"
) | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(resolve_tokenizer_path(queries.RANK_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(ranks) -> ByteBpe:
    return ByteBpe(ranks)


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    assert sorted(PerfectHash.of(list(keys)).slots(list(keys))) == list(
        range(len(keys))
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS)))
def test_segmentation_never_splits_a_regex_match(spark, texts):
    def match_lengths(text: str) -> list[int]:
        return [len(match) for match in regex.findall(SPLIT_PATTERN, text)]

    def pack_match_lengths(segments: list[str]) -> list[bytes]:
        return [
            b"".join(length.to_bytes(4, "little") for length in match_lengths(segment))
            for segment in segments
        ]

    encoder = SegmentEncoder(pack_match_lengths, capacity=4)
    for _ in range(2):
        assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
            map(match_lengths, texts)
        )


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"aaa": 4}
    assert (
        merge_bytes(b"aaab", ranks),
        merge_bytes(b"aaaaa", ranks),
        merge_bytes(b"", ranks),
    ) == ([3, 2], [3, 4], [])


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})


def test_whole_pre_token_matches_even_if_unreachable_by_merges(spark):
    tokenizer = ByteBpe({bytes([byte]): byte for byte in range(256)} | {b"abc": 300})
    assert collect_tuples(
        documents(spark, ["abc.abcd"]).select(tokenizer.encode("text"))
    ) == [([300, *b".abcd"],)]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    encoded_df = with_extra_columns(documents(spark, texts), "ids decoded").withColumn(
        "ids", tokenizer.encode("text")
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            collect_tuples(encoded_df.select("doc_id", "ids", tokenizer.decode("ids")))
        )
        == expected
    )


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, tokenizer):
    ids_df = table(
        spark,
        "ids array<int>",
        (None,),
        ([],),
        ([0, None],),
        ([-1],),
        ([10**6, 0],),
        ([0],),
    ).coalesce(1)
    assert collect_tuples(ids_df.select(tokenizer.decode("ids"))) == [
        (None,),
        (b"",),
        (None,),
        (None,),
        (None,),
        (b"!",),
    ]
    assert (
        collect_tuples(documents(spark, []).select(tokenizer.round_trip("text"))) == []
    )


def test_corpus_encoding_matches_tiktoken(spark, data_dir, database, library):
    expected = []
    for doc_id, text in database.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = library.encode_ordinary(text)
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)
