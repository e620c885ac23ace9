"""DuckDB SQL equivalents of the model push report and prediction lineage queries."""

PUSH_REPORT = """
    SELECT run_id, published,
        if(published, 'v_' || strftime(finished_at, '%Y%m%d_%H%M%S') || printf('_f1_%.4f', f1),
            'not_pushed') AS model_version,
        published AND row_number() OVER (PARTITION BY published ORDER BY finished_at DESC, run_id DESC) = 1
            AS is_latest,
        list_avg(folds) AS cv_f1_mean, list_stddev_pop(folds) AS cv_f1_std
    FROM (
        SELECT *, test_metrics.f1_score AS f1, [score FOR score IN cv_f1_scores IF NOT isnan(score)] AS folds,
            coalesce(f1 >= 0.3 AND test_metrics.roc_auc >= 0.7
                AND NOT isnan(f1 + test_metrics.roc_auc), false) AS published
        FROM training_runs)
"""

PREDICTION_LINEAGE = f"""
    WITH runs AS (FROM training_runs JOIN ({PUSH_REPORT}) USING (run_id)),
    predictions AS (
        SELECT *, (
            SELECT list(run_id ORDER BY finished_at DESC, run_id DESC) FROM runs
            WHERE published AND finished_at <= scored_at) AS newest_first
        FROM (SELECT DISTINCT prediction_id, scored_at, run_id FROM prediction_log))
    SELECT prediction_id, scored_at, run_id, model_name, hyperparameters, model_version,
        newest_first[1] AS latest_run_id,
        CASE WHEN published IS NULL THEN 'unknown' WHEN NOT published THEN 'rejected'
            WHEN scored_at < finished_at THEN 'early' WHEN run_id = latest_run_id THEN 'current'
            ELSE 'stale' END AS status,
        list_position(newest_first, run_id)::BIGINT - 1 AS runs_behind
    FROM predictions LEFT JOIN runs USING (run_id)
"""
