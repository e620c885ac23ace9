"""Synthetic test documents and reference implementations of the operators' text preprocessing."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "12 34 !?",
    "It's they'RE  we'll''d 'tis\n\n  x\u00a0y \u2003z \x1c\x1f \x85 ",
    "naïve ÉCOLE 日本語のテキスト 🙂🙂 ٣٤ e\u0301\x00end",
    "<|endoftext|> #*$%&|<> \\1;",
    "a" * 5000,
]


def generate_text(
    seed: int, words: int, syllables: str = "ta ri mon el ush ka po len dri os"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


LONG_TEXT = generate_text(99, 400_000)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, *enumerate(texts))


def with_extra_columns(docs: DataFrame, column_names: str) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in column_names.split()})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
