"""DuckDB SQL equivalents of the evaluation queries."""

from propense.queries.shared_sql import (
    CONFUSION_COUNTS,
    F1,
    IS_VALID_PROBABILITY,
    METRICS,
    counts_and_roc_auc_sql,
)

_SCORES = f"(SELECT candidate_id, y = 'yes' AS actual, probability FROM holdout_scores WHERE {IS_VALID_PROBABILITY})"

_COUNTS = (
    f"(SELECT candidate_id, {CONFUSION_COUNTS} FROM {_SCORES} GROUP BY candidate_id)"
)

_THRESHOLD_DESC_WINDOW = (
    "WINDOW downward AS (PARTITION BY candidate_id ORDER BY threshold DESC)"
)

_CURVE_POINTS = f"""(
    SELECT *, (sum(hits) OVER downward)::BIGINT AS tp, (sum(misses) OVER downward)::BIGINT AS fp,
        (sum(hits) OVER (PARTITION BY candidate_id))::BIGINT AS positives,
        (sum(misses) OVER (PARTITION BY candidate_id))::BIGINT AS negatives
    FROM (
        SELECT candidate_id, probability AS threshold,
            count(*) FILTER (actual) AS hits, count(*) FILTER (NOT actual) AS misses
        FROM {_SCORES} GROUP BY ALL)
    {_THRESHOLD_DESC_WINDOW})"""

CANDIDATE_METRICS = f"""
    SELECT candidate_id, tp, fp, fn, tn, {METRICS}, roc_auc,
        coalesce(f1_score >= 0.3 AND roc_auc >= 0.7, false) AS accepted
    FROM {counts_and_roc_auc_sql(_SCORES, "candidate_id")}
"""

BEST_COMBINATION = f"""
    WITH winners AS (
        SELECT experiment_id, candidate_id, sampler, model_name, {F1} AS f1_score
        FROM candidates JOIN {_COUNTS} USING (candidate_id) WHERE tp > 0
        QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY f1_score DESC, trial_no, candidate_id) = 1)
    SELECT * FROM (SELECT experiment_id, count(*) AS candidate_count FROM candidates GROUP BY ALL)
    LEFT JOIN winners USING (experiment_id)
"""

CONFUSION_MATRIX = f"""
    SELECT * EXCLUDE (total), 100 * row_count / total AS percentage
    FROM (
        SELECT candidate_id, unnest(['yes', 'no', 'yes', 'no']) AS actual,
            unnest(['yes', 'yes', 'no', 'no']) AS predicted,
            unnest([tp, fp, fn, tn]) AS row_count, tp + fp + fn + tn AS total
        FROM {_COUNTS})
"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT candidate_id, report_line, {METRICS}, tp + fn AS support
        FROM (
            SELECT candidate_id, 'yes' AS report_line, tp, fp, fn, tn FROM {_COUNTS}
            UNION ALL SELECT candidate_id, 'no', tn, fn, fp, tp FROM {_COUNTS}))
    SELECT * EXCLUDE (accuracy) FROM classes
    UNION ALL
    SELECT candidate_id, 'accuracy', NULL, NULL, max(accuracy), sum(support)::BIGINT FROM classes GROUP BY candidate_id
    UNION ALL
    SELECT candidate_id, 'macro_avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes GROUP BY candidate_id
    UNION ALL
    SELECT candidate_id, 'weighted_avg', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY candidate_id
"""

ROC_CURVE = f"""
    SELECT candidate_id, threshold, fp, tp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
    FROM (
        (SELECT * FROM {_CURVE_POINTS} {_THRESHOLD_DESC_WINDOW}
        QUALIFY row_number() OVER downward = 1 OR hits IS DISTINCT FROM lead(hits) OVER downward
            OR misses IS DISTINCT FROM lead(misses) OVER downward)
        UNION ALL BY NAME SELECT DISTINCT candidate_id, 0 AS tp, 0 AS fp, positives, negatives FROM {_CURVE_POINTS})
"""

PR_CURVE = f"""
    SELECT candidate_id, threshold, tp + fp AS flagged, tp, tp / (tp + fp) AS precision_score,
        tp / nullif(positives, 0) AS recall_score
    FROM {_CURVE_POINTS} UNION ALL SELECT candidate_id, NULL, 0, 0, 1, 0 FROM {_COUNTS}
"""

PR_AUC = f"""
    SELECT candidate_id, positives, negatives, sum(hits * height) / nullif(positives, 0) AS pr_auc
    FROM (SELECT *, (tp / (tp + fp) + lag(tp / (tp + fp), 1, 1) OVER downward) / 2 AS height FROM {_CURVE_POINTS} {_THRESHOLD_DESC_WINDOW})
    GROUP BY candidate_id, positives, negatives
"""

BEST_F1_THRESHOLD = f"""
    SELECT candidate_id, threshold, tp, fp, positives - tp AS fn, {F1} AS f1_score, default_f1
    FROM {_CURVE_POINTS} JOIN (SELECT candidate_id, {F1} AS default_f1 FROM {_COUNTS}) USING (candidate_id)
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY f1_score DESC, threshold DESC) = 1
"""
