"""DuckDB SQL equivalents of the monitoring queries, except those that need exact Kolmogorov-Smirnov p-values."""

from propense.contacts import CONTACTS_LAYOUT
from propense.queries.shared_sql import (
    CONFUSION_COUNTS,
    F1,
    FIELDS,
    METRICS,
    LABELLED_PREDICTIONS,
    PREDICTIONS,
    TEXT_FIELDS,
    unpivot_sql,
    chi_square_p_value_sql,
    counts_and_roc_auc_sql,
)

_NUMERIC_VALUE = (
    f"if(column_name IN {tuple(CONTACTS_LAYOUT.numeric)}, try_cast(value AS INT), NULL)"
)

_BASELINE_AND_CURRENT_CTE = f"""sides AS (
    SELECT 'baseline' AS side, branch_id, NULL AS week_start, {FIELDS} FROM contact_history
    UNION ALL SELECT 'current', branch_id, date_trunc('week', observed_at)::DATE, {FIELDS} FROM recent_contacts)"""

_UNPIVOTED_FIELDS = unpivot_sql(
    "sides", CONTACTS_LAYOUT.fields, "side", "week_start", cast="::VARCHAR"
)

WEEKLY_DISTANCES = f"""
    WITH {_BASELINE_AND_CURRENT_CTE},
    counts AS (SELECT side, week_start, column_name, value, count(*) AS size FROM {_UNPIVOTED_FIELDS} GROUP BY ALL),
    deviations AS (
        SELECT column_name, greatest(stddev_pop({_NUMERIC_VALUE}), 0.001) AS deviation
        FROM {_UNPIVOTED_FIELDS} WHERE side = 'baseline' GROUP BY ALL),
    sizes AS (
        SELECT weeks.week_start, column_name, value, {_NUMERIC_VALUE}::DOUBLE AS number,
            sum(if(side = 'baseline', size, 0)) AS n, sum(if(side = 'current', size, 0)) AS m
        FROM (SELECT DISTINCT week_start FROM counts WHERE side = 'current') weeks
        JOIN counts ON side = 'baseline' OR counts.week_start = weeks.week_start WHERE value IS NOT NULL GROUP BY ALL),
    shares AS (
        SELECT *, n / nullif(sum(n) OVER whole, 0) AS p, m / nullif(sum(m) OVER whole, 0) AS q
        FROM sizes WINDOW whole AS (PARTITION BY week_start, column_name)),
    steps AS (
        SELECT *, abs(sum(p - q) OVER upward) * (lead(number) OVER upward - number) AS area,
            p * ln(if(p > 0, 2 * p / (p + q), 1)) + q * ln(if(q > 0, 2 * q / (p + q), 1)) AS divergence
        FROM shares WINDOW upward AS (PARTITION BY week_start, column_name ORDER BY number)),
    distances AS (
        SELECT week_start, column_name, if(count(number) > 5, 'wasserstein', 'jensen_shannon') AS measure,
            if(count(number) > 5, sum(area / deviation), sqrt(abs(sum(divergence)) / 2)) AS distance,
            coalesce(distance >= 0.1, false) AS drifted
        FROM steps JOIN deviations USING (column_name) GROUP BY week_start, column_name)
    SELECT *, 2 * count(*) FILTER (drifted) OVER (PARTITION BY week_start) >= 17 AS table_drifted FROM distances
"""

BRANCH_CATEGORY_TESTS = f"""
    WITH {_BASELINE_AND_CURRENT_CTE},
    counts AS (
        SELECT branch_id, column_name, value,
            count(*) FILTER (side = 'baseline') AS a, count(*) FILTER (side = 'current') AS b
        FROM {unpivot_sql("sides", TEXT_FIELDS, "side", "branch_id")}
        WHERE branch_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
    sized AS (
        SELECT *, sum(a) OVER whole AS n, sum(b) OVER whole AS m
        FROM counts WINDOW whole AS (PARTITION BY branch_id, column_name) QUALIFY n > 0 AND m > 0),
    statistics AS (
        SELECT branch_id, column_name, count(*) AS categories,
            CASE WHEN count(*) = 1 THEN 0
                WHEN count(*) = 2 THEN max((a / n - b / m) ** 2 / ((a + b) * (n + m - a - b) / (n + m) / n / m))
                WHEN min(a) = 0 THEN 1e100
                ELSE sum((b - a * m / n) ** 2 / (a * m / n)) END AS statistic
        FROM sized GROUP BY branch_id, column_name)
    SELECT *, p_value < 0.05 AS drifted
    FROM (
        SELECT branch_id, column_name, categories, if(categories > 2, 'chi_square', 'z') AS test_name,
            {chi_square_p_value_sql("statistic", "categories - 1")} AS p_value
        FROM statistics)
"""

QUALITY_REPORT = f"""
    WITH {_BASELINE_AND_CURRENT_CTE}, numbered AS (SELECT *, {_NUMERIC_VALUE} AS number FROM {_UNPIVOTED_FIELDS}),
    commonest AS (
        SELECT side, column_name, value AS most_common, count(*) AS size
        FROM numbered WHERE value IS NOT NULL GROUP BY side, column_name, value, number
        QUALIFY row_number() OVER (PARTITION BY side, column_name ORDER BY size DESC, number, value) = 1)
    SELECT side, column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count, most_common, coalesce(size, 0) AS most_common_count,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean, stddev_samp(number) AS std
    FROM numbered LEFT JOIN commonest USING (side, column_name) GROUP BY ALL
"""

_NULLS_IN_ROW = " + ".join(f"({name} IS NULL)::INT" for name in CONTACTS_LAYOUT.fields)

QUALITY_OVERVIEW = f"""
    WITH {_BASELINE_AND_CURRENT_CTE}
    SELECT side, count(*) AS row_count, count(*) - count(DISTINCT row({FIELDS})) AS duplicate_rows,
        sum({_NULLS_IN_ROW})::BIGINT AS null_cells, count(*) FILTER ({_NULLS_IN_ROW} > 0) AS rows_with_nulls,
        {" + ".join(f"(count({name}) = 0)::INT" for name in CONTACTS_LAYOUT.fields)} AS empty_columns,
        {" + ".join(f"(count(DISTINCT {name}) = 1)::INT" for name in CONTACTS_LAYOUT.fields)} AS constant_columns
    FROM sides GROUP BY side
"""

PERFORMANCE_BY_TERRITORY = f"""
    SELECT *, {METRICS}
    FROM (
        SELECT territory, date_trunc('week', scored_at)::DATE AS week_start, {CONFUSION_COUNTS}
        FROM {LABELLED_PREDICTIONS} LEFT JOIN branches USING (branch_id) GROUP BY ALL)
"""

PERFORMANCE_DEGRADATION = f"""
    SELECT run_id, report_date, tp + fp + fn + tn AS pairs, nullif(test_metrics.f1_score, 'NaN'::DOUBLE) AS baseline_f1,
        {F1} AS current_f1, baseline_f1 - current_f1 AS f1_drop,
            100 * f1_drop / nullif(baseline_f1, 0) AS drop_percentage,
        coalesce(f1_drop > 0.05::DOUBLE, false) AS degraded
    FROM (SELECT run_id, scored_at::DATE AS report_date, {CONFUSION_COUNTS} FROM {LABELLED_PREDICTIONS} GROUP BY ALL)
    LEFT JOIN training_runs USING (run_id)
"""

LIVE_ACCEPTANCE = f"""
    SELECT run_id, tp + fn AS positives, fp + tn AS negatives, {F1} AS f1_score, roc_auc,
        coalesce(f1_score >= 0.3 AND roc_auc >= 0.7, false) AS accepted
    FROM {counts_and_roc_auc_sql(LABELLED_PREDICTIONS, "run_id")}
"""

PREDICTION_DISTRIBUTION = f"""
    SELECT run_id, report_date, unnest(['yes', 'no']) AS prediction, unnest([above, total - above]) AS row_count,
        100 * unnest([above, total - above]) / total AS percentage
    FROM (
        SELECT run_id, scored_at::DATE AS report_date, count(*) FILTER (probability > 0.5) AS above, count(*) AS total
        FROM {PREDICTIONS} GROUP BY ALL)
"""
