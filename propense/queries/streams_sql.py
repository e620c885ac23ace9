"""DuckDB SQL queries that reproduce the final output of the streaming jobs."""

from propense.queries.ingestion_sql import CLEAN_LINES
from propense.queries.shared_sql import (
    CONFUSION_COUNTS,
    FIELDS,
    IS_VALID_PROBABILITY,
    METRICS,
    LABELLED_PREDICTIONS,
    VALUES_WITH_RULES,
)

DATED_CLEAN_TABLE = (
    f"SELECT line_id, delivered_at::DATE AS delivery_date, {FIELDS} FROM {CLEAN_LINES}"
)

DAILY_RULE_VIOLATIONS = f"""
    SELECT observed_at::DATE AS report_date, column_name, count(*) AS row_count,
        count(*) FILTER (fault = 'null') AS null_count, count(*) FILTER (fault <> 'null') AS violation_count,
        if(count(fault) > 0, 'FAIL', 'PASS') AS status
    FROM {VALUES_WITH_RULES} GROUP BY ALL
"""

DAILY_PERFORMANCE = f"""
    SELECT *, {METRICS} FROM (SELECT scored_at::DATE AS report_date, {CONFUSION_COUNTS} FROM {LABELLED_PREDICTIONS} GROUP BY ALL)
"""

HOURLY_TIER_COUNTS = f"""
    SELECT date_trunc('hour', scored_at) AS hour_start, count(*) AS predictions, count(*) - count(score) AS failed,
        count(*) FILTER (score >= 0.7) AS high_count, count(*) FILTER (score >= 0.5 AND score < 0.7) AS medium_count,
        count(*) FILTER (score < 0.5) AS low_count, count(*) FILTER (score > 0.5) AS predicted_yes
    FROM (SELECT DISTINCT *, if({IS_VALID_PROBABILITY}, probability, NULL) AS score FROM prediction_log) GROUP BY ALL
"""
