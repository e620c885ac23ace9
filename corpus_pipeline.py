"""Corpus pipeline: language filtering, quality filtering, near-deduplication, decontamination and BPE tokenization.

Each stage takes the session, the previous stage's output and the directory of the other input tables. All stages except
the last return a subset of their input rows unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.llm.byte_bpe import ByteBpe
from propense.llm.decontamination import find_contamination, drop_contaminated_docs
from propense.llm.jaccard import JaccardJoin
from propense.llm.language import fit_language_model
from propense.llm.quality import fit_quality_model
from propense.llm.queries import RANK_FILE, documents, load
from propense.llm.segments import resolve_tokenizer_path
from propense.llm.texts import sanitize_text
from propense.sources.workspace import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have an uncertain language.

    A null ``lang`` only excludes the row from training.
    """
    return docs.filter(~fit_language_model(docs).predict("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or rejected by a tree model trained on the ``labels`` table."""
    return docs.filter(
        fit_quality_model(docs, load(spark, sf_dir, "labels")).judge("text")["kept"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows with no id or no words are kept."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).deduplicated()


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated_docs(
        docs, find_contamination(docs, load(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, decodes_exactly) for every row. A null text has no tokens."""
    tokenizer = ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE))
    text = sanitize_text("text")
    encoded = docs.select(
        "doc_id",
        text.cast("binary").alias("original"),
        tokenizer.round_trip("text").alias("coded"),
    )
    return encoded.select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == F.col("original")).alias("decodes_exactly"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
