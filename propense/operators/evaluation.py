"""Exact evaluation metrics and curves for binary classifiers.

Every operator takes a table with a 0/1 ``target`` and the positive-class ``probability``, and evaluates each ``by``
group (such as a model, split or day) separately. Groups can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propense.functions.classification import (
    CONFUSION_CELLS,
    class_metrics,
    confusion_cells,
    f1_score,
    is_accepted,
    predicted_label,
    predicts_positive,
)
from propense.functions.numbers import percentage, ratio_or_zero
from propense.functions.reshaping import explode_rows
from propense.operators.frequencies import quantile_sketch
from propense.operators.ordering import add_running_totals

THRESHOLD_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")
METRICS = (*THRESHOLD_METRICS, "roc_auc")


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts of each group as (``by``, tp, fp, fn, tn)."""
    cells = confusion_cells(F.col("target"), F.col("probability"))
    return scored.groupBy(*by).agg(
        *[F.count_if(condition).alias(cell) for cell, condition in cells.items()]
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1 to confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            **class_metrics(tp, fp, fn),
        }
    )


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_metrics(confusion_counts(scored, by))


def confusion_matrix(
    counts: DataFrame,
    by: Sequence[str] = (),
    positive: str = "yes",
    negative: str = "no",
) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its percentage of the group total."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    cells = [
        (negative, negative, tn),
        (negative, positive, fp),
        (positive, negative, fn),
        (positive, positive, tp),
    ]
    total = tp + fp + fn + tn
    return counts.select(
        *by,
        explode_rows(
            {
                "actual": actual,
                "predicted": predicted,
                "row_count": count,
                "percentage": percentage(count, total),
            }
            for actual, predicted, count in cells
        ),
    )


def classification_report(
    counts: DataFrame,
    by: Sequence[str] = (),
    positive: str = "yes",
    negative: str = "no",
) -> DataFrame:
    """Build a report of per-class metrics, macro and weighted averages, and accuracy from confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    positives = tp + fn
    negatives = tn + fp
    total = tp + fp + fn + tn
    positive_metrics = class_metrics(tp, fp, fn)
    negative_metrics = class_metrics(tn, fn, fp)

    def average_metrics(
        positive_weight: Column, negative_weight: Column
    ) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                positive_metrics[name] * positive_weight
                + negative_metrics[name] * negative_weight,
                positive_weight + negative_weight,
            )
            for name in positive_metrics
        }

    accuracy = {
        "precision_score": None,
        "recall_score": None,
        "f1_score": ratio_or_zero(tp + tn, total),
    }
    report_rows = [
        (negative, negative_metrics, negatives),
        (positive, positive_metrics, positives),
        ("accuracy", accuracy, total),
        ("macro_avg", average_metrics(F.lit(1), F.lit(1)), total),
        ("weighted_avg", average_metrics(positives, negatives), total),
    ]
    return counts.select(
        *by,
        explode_rows(
            {"report_line": name, **metrics, "support": support}
            for name, metrics, support in report_rows
        ),
    )


def prediction_distribution(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the yes and no predictions in each group. The ``target`` column is not required."""
    label = predicted_label(F.col("probability"))
    counts = scored.groupBy(*by).agg(
        *[F.count_if(label == name).alias(name) for name in ("yes", "no")]
    )
    total = F.col("yes") + F.col("no")
    return counts.select(
        *by,
        explode_rows(
            {
                "prediction": name,
                "row_count": F.col(name),
                "percentage": percentage(F.col(name), total),
            }
            for name in ("yes", "no")
        ),
    )


def select_best_candidates(
    scored: DataFrame, candidates: DataFrame, key: str, by: Sequence[str], tried: str
) -> DataFrame:
    """Return (``by``, candidate_count, winner), where ``winner`` is the highest-F1 candidate and its ``f1_score``.

    Ties are broken by the lowest ``tried``, then the lowest ``key``. ``winner`` is null if every F1 in the group is 0.
    """
    candidates_with_f1 = candidates.join(
        binary_metrics(scored, [key]).select(key, "f1_score"), key, "left"
    )
    sort_key = F.when(F.col("f1_score") > 0, F.struct(-F.col("f1_score"), tried, key))
    return candidates_with_f1.groupBy(*by).agg(
        F.count("*").alias("candidate_count"),
        F.min_by(F.struct(*candidates_with_f1.columns), sort_key).alias("winner"),
    )


class ThresholdCurve:
    """Per-group counts of positives and negatives at or above each threshold, with one threshold per distinct score.

    Construction scans the scores and sorts their distinct values once. All curves and AUCs are derived from the result.
    """

    def __init__(self, scored: DataFrame, by: Sequence[str] = ()):
        self._by = list(by)
        threshold_counts = scored.groupBy(
            *by, F.col("probability").alias("threshold")
        ).agg(
            F.count_if(F.col("target") == 1).alias("hits"),
            F.count_if(F.col("target") == 0).alias("misses"),
        )
        with_sort_key = threshold_counts.withColumn("descending", -F.col("threshold"))
        totals = add_running_totals(
            with_sort_key, by, ["descending"], ["hits", "misses"], look_ahead=True
        )
        self._points = totals.withColumnsRenamed(
            {
                "hits_through": "tp",
                "misses_through": "fp",
                "hits_total": "positives",
                "misses_total": "negatives",
            }
        )

    def metrics(self) -> DataFrame:
        """Return confusion counts, ``METRICS`` and ``accepted``.

        ROC-AUC gives ties half weight and is null if only one class is present.
        """
        predicted_positive = predicts_positive(F.col("threshold"))
        positives = F.col("hits")
        negatives = F.col("misses")
        cells = {
            "tp": (predicted_positive, positives),
            "fp": (predicted_positive, negatives),
            "fn": (~predicted_positive, positives),
            "tn": (~predicted_positive, negatives),
        }
        counts = self._points.groupBy(*self._by).agg(
            *[
                F.sum(F.when(condition, count).otherwise(0)).alias(cell)
                for cell, (condition, count) in cells.items()
            ],
            _area_under_roc(positives, negatives, F.col("hits_before")).alias(
                "roc_auc"
            ),
        )
        accepted = is_accepted(F.col("f1_score"), F.col("roc_auc"))
        return with_metrics(counts).select(
            *self._by, *CONFUSION_CELLS, *METRICS, accepted.alias("accepted")
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve as (``by``, threshold, fp, tp, fpr, tpr), starting at the origin.

        Intermediate points between two equal steps are dropped.
        """
        same_step = F.col("hits").eqNullSafe(F.col("hits_next")) & F.col(
            "misses"
        ).eqNullSafe(F.col("misses_next"))
        return self._with_origin(
            self._points.filter(self._is_first() | ~same_step)
        ).select(
            *self._by,
            "threshold",
            "fp",
            "tp",
            F.try_divide("fp", "negatives").alias("fpr"),
            F.try_divide("tp", "positives").alias("tpr"),
        )

    def pr_curve(self) -> DataFrame:
        """Return precision and recall at every threshold, plus the endpoint with precision 1 and recall 0."""
        predicted_positives = F.col("tp") + F.col("fp")
        return self._with_origin(self._points).select(
            *self._by,
            "threshold",
            predicted_positives.alias("flagged"),
            "tp",
            _precision(F.col("tp"), F.col("fp")).alias("precision_score"),
            F.when(predicted_positives == 0, 0.0)
            .otherwise(F.try_divide("tp", "positives"))
            .alias("recall_score"),
        )

    def pr_auc(self) -> DataFrame:
        """Compute the trapezoidal area under the precision-recall curve, which differs from average precision."""
        height = (
            _precision(F.col("tp"), F.col("fp"))
            + _precision(F.col("hits_before"), F.col("misses_before"))
        ) / 2
        return self._points.groupBy(*self._by).agg(
            F.sum("hits").alias("positives"),
            F.sum("misses").alias("negatives"),
            F.try_divide(F.sum(F.col("hits") * height), F.sum("hits")).alias("pr_auc"),
        )

    def best_f1(self) -> DataFrame:
        """Return the threshold that maximizes F1, along with ``default_f1``, the F1 at the default threshold.

        Ties are broken by the highest threshold.
        """
        tp = F.col("tp")
        fp = F.col("fp")
        fn = F.col("positives") - F.col("tp")
        point = F.struct(
            f1_score(tp, fp, fn).alias("f1_score"), "threshold", tp, fp, fn.alias("fn")
        )
        threshold_if_positive = F.when(
            predicts_positive(F.col("threshold")), F.col("threshold")
        )
        best = self._points.groupBy(*self._by).agg(
            F.max(point).alias("best"),
            F.coalesce(
                F.min_by(f1_score(tp, fp, fn), threshold_if_positive), F.lit(0.0)
            ).alias("default_f1"),
        )
        return best.select(
            *self._by,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1_score",
            "default_f1",
        )

    @staticmethod
    def _is_first() -> Column:
        return F.col("hits_before") + F.col("misses_before") == 0

    def _with_origin(self, points: DataFrame) -> DataFrame:
        """Prepend an origin point to each group, with a null threshold and no predicted positives."""
        is_real = F.col("is_real")
        is_real_flags = F.when(self._is_first(), F.lit([False, True])).otherwise(
            F.lit([True])
        )
        return points.withColumn("is_real", F.explode(is_real_flags)).withColumns(
            {
                "threshold": F.when(is_real, F.col("threshold")),
                "tp": F.when(is_real, F.col("tp")).otherwise(0),
                "fp": F.when(is_real, F.col("fp")).otherwise(0),
            }
        )


def approx_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return (``by``, positives, negatives, roc_auc) using a quantile sketch per class to avoid sorting the scores.

    The combined error of the two sketches is at most 0.0022, regardless of the score distribution.
    """
    sketch = quantile_sketch(scored, "probability", [*by, "target"])

    def sum_for_class(target: int, column: str) -> Column:
        return F.sum(F.when(F.col("target") == target, F.col(column)).otherwise(0))

    threshold_counts = sketch.groupBy(*by, "value").agg(
        sum_for_class(1, "row_count").alias("hits"),
        sum_for_class(0, "row_count").alias("misses"),
        sum_for_class(1, "sample_size").alias("positives"),
        sum_for_class(0, "sample_size").alias("negatives"),
    )
    # Each window partition holds at most two sketches, so a regular window function is safe here.
    positives_before = F.sum("hits").over(
        Window.partitionBy(*by).orderBy(F.desc("value"))
    ) - F.col("hits")
    return (
        threshold_counts.withColumn("hits_before", positives_before)
        .groupBy(*by)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            _area_under_roc(F.col("hits"), F.col("misses"), F.col("hits_before")).alias(
                "roc_auc"
            ),
        )
    )


def _area_under_roc(
    positives: Column, negatives: Column, positives_before: Column
) -> Column:
    """Compute ROC-AUC as the fraction of positive-negative pairs ranked correctly, giving ties half weight."""
    return F.try_divide(
        F.sum(negatives * (positives_before + positives / 2)),
        F.sum(positives).cast("double") * F.sum(negatives),
    )


def _precision(tp: Column, fp: Column) -> Column:
    """Compute precision at a curve point, defined as 1 when there are no predicted positives."""
    return F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))
