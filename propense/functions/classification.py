"""Column expressions for predicted labels, confidence tiers and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from propense.functions.numbers import nan_to_null, ratio_or_zero

# A probability strictly above this predicts the positive class.
DECISION_THRESHOLD = 0.5

# Inclusive lower bounds of the High and Medium confidence tiers. Exactly 0.5 is therefore negative but Medium.
HIGH_PROPENSITY_THRESHOLD = 0.7
MEDIUM_PROPENSITY_THRESHOLD = 0.5

# Minimum holdout metrics for a model to be accepted.
MIN_F1 = 0.30
MIN_ROC_AUC = 0.70

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def is_probability(value: Column) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return value.isNotNull() & value.between(0.0, 1.0)


def predicts_positive(probability: Column) -> Column:
    return probability > DECISION_THRESHOLD


def predicted_label(
    probability: Column, positive: str = "yes", negative: str = "no"
) -> Column:
    return F.when(predicts_positive(probability), positive).when(
        probability.isNotNull(), negative
    )


def confidence_tier(
    probability: Column,
    high_from: float = HIGH_PROPENSITY_THRESHOLD,
    medium_from: float = MEDIUM_PROPENSITY_THRESHOLD,
) -> Column:
    return (
        F.when(probability >= high_from, "High")
        .when(probability >= medium_from, "Medium")
        .when(probability.isNotNull(), "Low")
    )


def confusion_cells(target: Column, probability: Column) -> dict[str, Column]:
    """Return a boolean indicator column for each cell of the confusion matrix."""
    actual = target == 1
    predicted = predicts_positive(probability)
    return {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class. Each is 0 when its denominator is 0."""
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": f1_score(tp, fp, fn),
    }


def is_accepted(
    f1: Column,
    roc_auc: Column,
    min_f1: float = MIN_F1,
    min_roc_auc: float = MIN_ROC_AUC,
) -> Column:
    """Check that both metrics meet the acceptance thresholds. A null or NaN metric fails the check."""
    return F.coalesce(
        (nan_to_null(f1) >= min_f1) & (nan_to_null(roc_auc) >= min_roc_auc),
        F.lit(False),
    )
