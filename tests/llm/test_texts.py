"""Property-based tests of the array kernels on small mixes of words and whitespace, as in a partition's last chunk."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from propense.llm.context_tree import extract_byte_ngrams
from propense.llm.quality import compute_text_statistics
from propense.llm.texts import Words, iter_chunks
from tests.llm.corpus import split_words
from tests.llm.test_quality import COUNT_COLUMNS, counted

TEXTS = st.lists(
    st.text(st.sampled_from("aaé#   \n\n\v\x1c\xa0"), max_size=40),
    min_size=1,
    max_size=5,
)


def make_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 60))
def test_chunks_contain_each_text_exactly_once(texts, chunk_size):
    assert [
        text
        for row_slice in iter_chunks(make_sliced_array(texts), chunk_size)
        for text in texts[row_slice]
    ] == texts


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(make_sliced_array(texts))
    actual = list(
        zip(words.owners.tolist(), words.distinct.take(words.ids).to_pylist())
    )
    assert actual == [
        (row_index, word.encode())
        for row_index, text in enumerate(texts)
        for word in split_words(text)
    ]
    assert len(np.unique(words.hashes())) == len(words.distinct)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_statistics_do_not_cross_text_boundaries(texts):
    counts = compute_text_statistics(make_sliced_array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS[:-1]))) == [
        counted(text)[:-1] for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(2, 6))
def test_ngrams_do_not_cross_text_boundaries(texts, depth):
    padded = [b"\xff" * depth + text.encode() + b"\xff" for text in texts]
    expected = [
        int.from_bytes(data[i : i + depth + 1])
        for data in padded
        for i in range(len(data) - depth)
    ]
    assert extract_byte_ngrams(make_sliced_array(texts), depth)[0].tolist() == expected
