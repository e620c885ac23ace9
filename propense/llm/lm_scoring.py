"""Document likelihood scoring with a byte-level context-tree model and a word unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.llm.context_tree import extract_byte_ngrams, compute_code_lengths
from propense.llm.key_counts import (
    MAX_FREQUENT_KEYS,
    KeyValueTable,
    count_keys,
    sum_lookup_values,
)
from propense.llm.texts import Words, hash_strings, sanitize_text


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with models trained on the rows that are not ``held_out``.

    Both models use the full text with ASCII letters lowercased. Returns doc_id, held_out and:

    - ``n_tokens``: word count plus one end token; ``n_known``: tokens seen in training; ``train_tokens``: N;
    - ``base_score``: the sum over tokens of log10((count + 0.5) / (N + 0.5 * (V + 1))) for vocabulary size V;
    - ``score``: the log10 probability of the bytes and end marker under context-tree weighting with up to ``depth``
      bytes of context; ``bits_per_byte``: the equivalent code length, counting the end marker as a byte.

    Null text is treated as empty and a null ``held_out`` as false. Rows are scored and counted independently, even
    with duplicate ids. Without training data, every byte costs eight bits. ``max_frequent_keys`` limits the broadcast
    size and does not affect the result. Words are identified by a 64-bit hash.
    """
    is_train = ~F.coalesce(held_out, F.lit(False))
    corpus_df = docs.select(
        "doc_id", is_train.alias("learn"), sanitize_text("text").alias("text")
    )
    extract_ngrams = partial(_extract_lowercase_ngrams, depth=depth)
    ngrams_df = compute_code_lengths(count_keys(corpus_df, extract_ngrams), depth)
    words_df = count_keys(corpus_df, _extract_word_keys)
    is_known = F.col("learned") > 0
    train_tokens, vocab_size = words_df.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(is_known)
    ).first()
    word_columns = {
        "one": F.lit(1.0),
        "known": is_known.cast("double"),
        "log_count": F.log10(F.col("learned") + 0.5),
    }

    lookups = [
        KeyValueTable(
            _extract_word_keys, words_df.withColumns(word_columns), list(word_columns)
        ),
        KeyValueTable(extract_ngrams, ngrams_df, ["bits"]),
    ]
    return sum_lookup_values(
        corpus_df.withColumn("n_bytes", F.octet_length("text")),
        lookups,
        max_frequent_keys,
    ).select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        F.col("one").cast("bigint").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("one") * math.log10(train_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _extract_lowercase_ngrams(
    texts: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    return extract_byte_ngrams(pc.ascii_lower(texts), depth)


def _extract_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # A space can never be a word, so it is safe to use as the end token.
    words, (end_token_hash,) = Words.of(pc.ascii_lower(texts)), hash_strings([b" "])
    return (
        np.insert(words.hashes(), np.cumsum(words.counts), end_token_hash).view(
            np.int64
        ),
        words.counts + 1,
    )
