"""DuckDB SQL equivalents of the profiling queries."""

from propense.contacts import CONTACTS_LAYOUT
from propense.queries.shared_sql import unpivot_sql, chi_square_p_value_sql

_ROLES = dict.fromkeys(CONTACTS_LAYOUT.numeric, "numeric") | {
    CONTACTS_LAYOUT.label: "target"
}

_FIELD_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS field_no, '{data_type}' AS data_type,
        '{_ROLES.get(name, "categorical")}' AS column_role,
            count(*) - count({name}) AS null_count, count(*) AS row_count
    FROM recent_contacts"""
    for position, (name, data_type) in enumerate(CONTACTS_LAYOUT.types.items(), 1)
)

TABLE_PROFILE = f"SELECT *, (sum(null_count) OVER ())::BIGINT AS total_nulls FROM ({_FIELD_PROFILES})"

_NUMERIC_VALUES = f"""(
    SELECT branch_id, column_name AS feature, value FROM {unpivot_sql("recent_contacts", CONTACTS_LAYOUT.numeric, "branch_id")})"""


def _iqr_fences_sql(partition_by: str) -> str:
    return f"""(
        SELECT *, q25 - 1.5 * (q75 - q25) AS lower_fence, q75 + 1.5 * (q75 - q25) AS upper_fence
        FROM (
            SELECT *, quantile_cont(value::DOUBLE, 0.25) OVER whole AS q25, median(value::DOUBLE) OVER whole AS median,
                quantile_cont(value::DOUBLE, 0.75) OVER whole AS q75, value - avg(value) OVER whole AS deviation
            FROM {_NUMERIC_VALUES} WINDOW whole AS (PARTITION BY {partition_by})))"""


NUMERIC_SUMMARY = f"""
    SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, q25, median, q75, max(value) AS max_value,
        CASE WHEN value_count < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(deviation) END AS skewness,
        CASE WHEN value_count < 4 THEN NULL WHEN min_value = max_value THEN 0 ELSE kurtosis(deviation) END AS kurtosis
    FROM {_iqr_fences_sql("feature")} GROUP BY feature, q25, median, q75
"""

IQR_OUTLIERS = f"""
    SELECT feature, lower_fence, upper_fence,
        count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
        100 * outlier_count / count(*) AS outlier_percentage
    FROM {_iqr_fences_sql("feature")} GROUP BY feature, lower_fence, upper_fence
"""

BOX_STATS = f"""
    SELECT feature, lower_whisker, q25, median, q75, upper_whisker,
        count(*) FILTER (value < lower_whisker) AS below_count, count(*) FILTER (value > upper_whisker) AS above_count
    FROM (
        SELECT *, least(q25, min(value) FILTER (value >= lower_fence) OVER (PARTITION BY feature)) AS lower_whisker,
            greatest(q75, max(value) FILTER (value <= upper_fence) OVER (PARTITION BY feature)) AS upper_whisker
        FROM {_iqr_fences_sql("feature")} WHERE value IS NOT NULL)
    GROUP BY ALL
"""

BRANCH_PROFILE = f"""
    SELECT branch_id, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
        avg(value) AS mean, stddev_samp(value) AS std, q25, median, q75,
        count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
    FROM {_iqr_fences_sql("branch_id, feature")} GROUP BY ALL
"""

HISTOGRAM = f"""
    WITH ranges AS (
        SELECT feature, avg(value) AS mean, median(value::DOUBLE) AS median,
            min(value)::DOUBLE - if(min(value) = max(value), 0.5, 0) AS lo,
            max(value)::DOUBLE + if(min(value) = max(value), 0.5, 0) AS hi
        FROM {_NUMERIC_VALUES} WHERE value IS NOT NULL GROUP BY feature),
    counts AS (
        SELECT feature, least((100 * (value - lo))::BIGINT // (2 * (hi - lo))::BIGINT, 49) AS bin_no, count(*) AS size
        FROM {_NUMERIC_VALUES} JOIN ranges USING (feature) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT feature, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
        lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, coalesce(size, 0) AS value_count, mean, median
    FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)
"""

CLASS_BALANCE = """
    SELECT *, 100 * row_count / sum(row_count) OVER () AS percentage,
        max(row_count) OVER () / min(row_count) OVER () AS imbalance_ratio, imbalance_ratio > 1.5 AS is_imbalanced
    FROM (SELECT y, count(*) AS row_count FROM contact_history GROUP BY y)
"""

_ENCODED_FIELDS = ", ".join(
    (
        f"{name}::DOUBLE"
        if name in CONTACTS_LAYOUT.numeric
        else f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name}))"
    )
    for name in CONTACTS_LAYOUT.fields
)

CORRELATION_MATRIX = f"""
    WITH coded AS (SELECT [{_ENCODED_FIELDS}] AS codes FROM recent_contacts),
    firsts AS (SELECT codes, unnest({CONTACTS_LAYOUT.fields}) AS column_a, unnest(codes) AS a FROM coded),
    pairs AS (SELECT column_a, a, unnest({CONTACTS_LAYOUT.fields}) AS column_b, unnest(codes) AS b FROM firsts)
    SELECT column_a, column_b, count(a + b) AS pair_count, if(isnan(corr(a, b)), NULL, corr(a, b)) AS correlation
    FROM pairs GROUP BY column_a, column_b
"""

CROSSTAB = f"""
    WITH observed AS (
        SELECT column_name AS feature, value AS category, y, count(*) AS size
        FROM {unpivot_sql("recent_contacts", CONTACTS_LAYOUT.categorical, "y")} WHERE value IS NOT NULL GROUP BY ALL)
    SELECT feature, category, y, coalesce(size, 0) AS row_count
    FROM (SELECT DISTINCT feature, category FROM observed)
    JOIN (SELECT DISTINCT feature, y FROM observed) USING (feature)
    LEFT JOIN observed USING (feature, category, y)
"""

CHI_SQUARE = f"""
    WITH observed AS (
        SELECT column_name AS feature, value AS category, y, count(*) AS size
        FROM {unpivot_sql("contact_history", CONTACTS_LAYOUT.categorical, "y")} GROUP BY ALL),
    table_cells AS (
        SELECT feature, row_total * column_total / sum(size) OVER whole AS expected,
            abs(coalesce(size, 0) - expected) AS gap,
            (count(DISTINCT category) OVER whole - 1) * (count(DISTINCT y) OVER whole - 1) AS dof
        FROM (SELECT feature, category, sum(size) AS row_total FROM observed GROUP BY ALL)
        JOIN (SELECT feature, y, sum(size) AS column_total FROM observed GROUP BY ALL) USING (feature)
        LEFT JOIN observed USING (feature, category, y) WINDOW whole AS (PARTITION BY feature)),
    statistics AS (
        SELECT feature, sum(greatest(gap - if(dof = 1, 0.5, 0), 0) ** 2 / expected) AS chi2, dof
        FROM table_cells GROUP BY ALL)
    SELECT *, p_value < 0.05 AS significant,
        CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*'
            ELSE '' END AS stars
    FROM (SELECT *, {chi_square_p_value_sql("chi2", "dof")} AS p_value FROM statistics)
"""
