"""Scoring: validate JSON requests and score them with the latest published model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.concurrency import run_concurrently
from propense.contacts import RECOMMENDATIONS, CONTACTS_LAYOUT, REQUEST_RULES
from propense.functions.classification import confidence_tier, predicted_label
from propense.functions.numbers import round_half_even
from propense.functions.reshaping import map_lookup, named
from propense.layout import TableLayout
from propense.models.registry import PublishedModel, ModelRegistry
from propense.operators.encoding import Vocabulary
from propense.operators.joins import repartition_if_needed
from propense.operators.records import MALFORMED, parse_records
from propense.rules import ColumnRule
from propense.sources.documents import write_document
from propense.sources.tables import write_table
from propense.sources.workspace import checkpoint

SCORED = "scored"
UNSEEN = "unseen"
INVALID = "invalid"

RECORD_KEY = ["request_id", "record_no"]


def add_prediction_columns(
    scored: DataFrame,
    layout: TableLayout = CONTACTS_LAYOUT,
    recommendations: Mapping[str, str] = RECOMMENDATIONS,
) -> DataFrame:
    """Add prediction, confidence and recommendation from the unrounded ``probability``, then round it to four decimals."""
    probability = F.col("probability")
    return scored.withColumns(
        {
            "prediction": predicted_label(
                probability, layout.positive, layout.negative
            ),
            "probability": round_half_even(probability, 4),
            "confidence": confidence_tier(probability),
            "recommendation": map_lookup(confidence_tier(probability), recommendations),
        }
    )


def validate_and_encode_records(
    records: DataFrame, vocabulary: Vocabulary, layout: TableLayout = CONTACTS_LAYOUT
) -> DataFrame:
    """Add each parsed record's ``status``, the ``reasons`` if it cannot be scored, and its ``encoded`` features."""
    categorical = [
        name
        for name in layout.features
        if name in layout.categorical or name in vocabulary.first_codes
    ]
    code_columns = {name: f"_code{index}" for index, name in enumerate(categorical)}
    is_invalid = F.col("errors") != ""
    has_unseen = F.col("unseen_columns") != ""
    return vocabulary.encode_checked(records, code_columns).select(
        *map(named, records.columns),
        F.when(is_invalid, INVALID)
        .when(has_unseen, UNSEEN)
        .otherwise(SCORED)
        .alias("status"),
        F.when(is_invalid, F.col("errors"))
        .when(has_unseen, F.col("unseen_columns"))
        .alias("reasons"),
        F.struct(
            *[
                named(code_columns.get(name, name)).alias(name)
                for name in layout.features
            ]
        ).alias("encoded"),
    )


def score_requests(
    requests: DataFrame,
    model: PublishedModel,
    layout: TableLayout = CONTACTS_LAYOUT,
    rules: Sequence[ColumnRule] = REQUEST_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the predictions with their input fields, and the rejected records with their reasons and raw text.

    ``requests`` has a request_id and a JSON payload. Each payload is parsed once, and a bad record does not affect others.
    """
    records = validate_and_encode_records(
        parse_records(repartition_if_needed(requests), rules, ["request_id"]),
        model.vocabulary,
        layout,
    )
    is_scored = F.col("status") == SCORED
    checkpointed = checkpoint(
        records.select(
            *RECORD_KEY,
            "status",
            "reasons",
            F.when(~is_scored, F.col("record_text")).alias("record_text"),
            F.struct(*map(named, layout.features)).alias("fields"),
            "encoded.*",
        )
    )
    scored = model.classifier.score(checkpointed.filter(is_scored)).select(
        *RECORD_KEY, "status", "fields.*", "probability"
    )
    predictions = add_prediction_columns(scored, layout).withColumn(
        "model_version", F.lit(model.version)
    )
    return predictions, checkpointed.filter(~is_scored).select(
        *RECORD_KEY, "status", "reasons", "record_text"
    )


def run_batch_scoring(
    requests: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    layout: TableLayout = CONTACTS_LAYOUT,
    rules: Sequence[ColumnRule] = REQUEST_RULES,
) -> DataFrame:
    """Write predictions, quarantine and summary.json under ``output_dir``, and return the union of both tables."""
    spark = requests.sparkSession
    model = registry.load_latest()
    scored, rejected = score_requests(requests, model, layout, rules)
    predictions, quarantine = run_concurrently(
        spark,
        lambda: write_table(scored, f"{output_dir}/predictions"),
        lambda: write_table(rejected, f"{output_dir}/quarantine"),
    )
    results = predictions.unionByName(quarantine, allowMissingColumns=True)
    status_counts = {SCORED: 0, UNSEEN: 0, INVALID: 0} | dict(
        results.groupBy("status").count().collect()
    )
    summary = {
        "model_version": model.version,
        "records": sum(status_counts.values()),
        **status_counts,
    }
    write_document(spark, f"{output_dir}/summary.json", summary)
    return results


def run_request_validation(
    requests: DataFrame, output_dir: str, rules: Sequence[ColumnRule] = REQUEST_RULES
) -> DataFrame:
    """Write valid records to ``output_dir/valid`` and invalid ones, with errors and raw text, to ``output_dir/quarantine``.

    Returns all records with their ``errors``.
    """
    is_valid = F.col("errors") == ""
    parsed = parse_records(repartition_if_needed(requests), rules, ["request_id"])
    records = checkpoint(
        parsed.withColumn("record_text", F.when(~is_valid, F.col("record_text")))
    )
    valid, quarantine = run_concurrently(
        requests.sparkSession,
        lambda: write_table(
            records.filter(is_valid).drop("errors", "record_text"),
            f"{output_dir}/valid",
        ),
        lambda: write_table(records.filter(~is_valid), f"{output_dir}/quarantine"),
    )
    return valid.withColumn("errors", F.lit("")).unionByName(
        quarantine.drop("record_text")
    )


def rejection_rates(
    requests: DataFrame,
    vocabulary: Vocabulary,
    group_cols: Sequence[str],
    layout: TableLayout = CONTACTS_LAYOUT,
    rules: Sequence[ColumnRule] = REQUEST_RULES,
) -> DataFrame:
    """Count requests and malformed, invalid, unseen and scorable records per group, and compute the rejection rate."""
    records = validate_and_encode_records(
        parse_records(repartition_if_needed(requests), rules, group_cols),
        vocabulary,
        layout,
    )
    verdict = F.when(F.col("errors") == MALFORMED, MALFORMED).otherwise(F.col("status"))
    # Add one row per request with a null verdict, so that requests with no records (an empty array) are still counted.
    combined = records.select(*group_cols, verdict.alias("verdict")).unionByName(
        requests.select(*group_cols), allowMissingColumns=True
    )
    status_by_column = {
        "malformed": MALFORMED,
        "invalid": INVALID,
        "unseen": UNSEEN,
        "scorable": SCORED,
    }
    counts = combined.groupBy(*group_cols).agg(
        F.count_if(F.col("verdict").isNull()).alias("requests"),
        F.count("verdict").alias("records"),
        *[
            F.count_if(F.col("verdict") == status).alias(name)
            for name, status in status_by_column.items()
        ],
    )
    return counts.withColumn(
        "rejected_share", F.try_divide(F.col("records") - F.col("scorable"), "records")
    )
