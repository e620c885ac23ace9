"""Queries that run each operator on the full corpus in a data directory, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.llm.byte_bpe import ByteBpe
from propense.llm.decontamination import build_contamination_report, find_contamination
from propense.llm.jaccard import JaccardJoin
from propense.llm.language import fit_language_model
from propense.llm.lm_scoring import score_documents
from propense.llm.quality import fit_quality_model
from propense.llm.segments import resolve_tokenizer_path
from propense.llm.sharding import assign_shards, build_group_links
from propense.llm.texts import sanitize_text
from propense.llm.token_store import TokenStore
from propense.operators.joins import repartition_if_needed
from propense.sources.tables import read_table
from propense.sources.workspace import new_work_folder, store

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 24


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(load(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` cast to a string, modulo ``num_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model trained on ``labels``."""
    docs = documents(spark, data_dir)
    model = fit_quality_model(docs, load(spark, data_dir, "labels"))
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the corpus."""
    return score_documents(documents(spark, data_dir), held_out=in_fold(1, 5))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE))
    encoded_df = documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 25% of the corpus held out."""
    docs = documents(spark, data_dir)
    held_out = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards and read back each document's offset, token count and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    token_store = TokenStore.write(
        load(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.85 on four-word shingles)."""
    return JaccardJoin(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).documents()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items each document contains, verbatim or with different numbers, names and units."""
    matches_df = find_contamination(
        documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return build_contamination_report(load(spark, data_dir, "documents"), matches_df)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one, co-locating identical texts."""
    text = sanitize_text("text")
    size = (F.octet_length(text).cast("bigint") + 8).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    docs = load(spark, data_dir, "documents").select(
        "doc_id", size, checksum, F.sha2(text, 256).alias("digest")
    )
    docs = store(docs, "digests")
    sharded_df = docs.join(
        assign_shards(docs, build_group_links(docs, "digest"), NUM_SHARDS), "doc_id"
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )
