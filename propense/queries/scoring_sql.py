"""DuckDB SQL equivalents of the scoring queries that read the prediction log."""

from propense.contacts import RECOMMENDATIONS
from propense.queries.shared_sql import LATEST_OUTCOMES, PREDICTIONS

_TIERED_PREDICTIONS = f"""(
    SELECT *,
        CASE WHEN probability >= 0.7 THEN 'High' WHEN probability >= 0.5 THEN 'Medium' ELSE 'Low' END AS confidence
    FROM {PREDICTIONS})"""

CONFIDENCE_TIERS = f"""
    SELECT prediction_id, if(probability > 0.5, 'yes', 'no') AS prediction,
        printf('%.4f', probability)::DOUBLE AS probability, confidence, (MAP {RECOMMENDATIONS})[confidence] AS recommendation
    FROM {_TIERED_PREDICTIONS}
"""

TIER_CONVERSION = f"""
    SELECT run_id, confidence, count(*) AS predictions, avg(probability) AS mean_probability, count(actual) AS answered,
        count(*) FILTER (actual) AS converted, converted / nullif(answered, 0) AS conversion_rate
    FROM {_TIERED_PREDICTIONS} LEFT JOIN {LATEST_OUTCOMES} USING (prediction_id) GROUP BY run_id, confidence
"""

PRIORITY_CALL_LIST = f"""
    SELECT customer_id, prediction_id, branch_id, probability,
        row_number() OVER (PARTITION BY branch_id ORDER BY probability DESC, customer_id) AS call_rank
    FROM (
        SELECT * FROM {PREDICTIONS} WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, prediction_id DESC) = 1)
    WHERE probability >= 0.7
"""
