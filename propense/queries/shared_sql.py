"""DuckDB SQL fragments shared across the query modules."""

from propense.contacts import CONTACTS_LAYOUT

FIELDS = ", ".join(CONTACTS_LAYOUT.fields)
TEXT_FIELDS = [*CONTACTS_LAYOUT.categorical, CONTACTS_LAYOUT.label]


def unpivot_sql(table: str, columns: list[str], *id_cols: str, cast: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into (``id_cols``, column_name, value) rows."""
    id_cols_sql = "".join(f"{expression}, " for expression in id_cols)
    selects = [
        f"SELECT {id_cols_sql}'{name}' AS column_name, {name}{cast} AS value FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Build a SQL expression for the chi-square p-value.

    Computed as one minus the series for the regularised lower incomplete gamma function. Values below 1e-12 become 0.
    """
    shape, x = f"({dof}) / 2", f"({statistic}) / 2"
    term = f"exp(({shape} + k) * ln(greatest({x}, 1e-300)) - {x} - lgamma({shape} + k + 1))"
    upper_tail = f"1 - list_sum([{term} FOR k IN range(400 + 2 * ({dof})::BIGINT)])"
    return f"""CASE WHEN {dof} = 0 THEN 1.0 WHEN {statistic} > 200 + 2 * ({dof}) THEN 0.0
        WHEN {upper_tail} < 1e-12 THEN 0.0 ELSE {upper_tail} END"""


CONFUSION_COUNTS = """
    count(*) FILTER (actual AND probability > 0.5) AS tp,
    count(*) FILTER (NOT actual AND probability > 0.5) AS fp,
    count(*) FILTER (actual AND probability <= 0.5) AS fn,
    count(*) FILTER (NOT actual AND probability <= 0.5) AS tn
"""

F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

METRICS = f"""
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    {F1} AS f1_score
"""


def counts_and_roc_auc_sql(scores_table: str, group_by: str) -> str:
    """Build a subquery of confusion counts and ROC-AUC per group, using the Mann-Whitney rank-sum formula for AUC."""
    return f"""(
        SELECT {group_by}, {CONFUSION_COUNTS},
            (sum(mean_rank) FILTER (actual) - (tp + fn) * (tp + fn + 1) / 2)
                / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
                + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS mean_rank
            FROM {scores_table})
        GROUP BY {group_by})"""


# Check for NaN explicitly: Parquet statistics ignore it, so DuckDB may optimise away the range filter as always true.
IS_VALID_PROBABILITY = "(probability BETWEEN 0 AND 1 AND NOT isnan(probability))"

PREDICTIONS = f"(SELECT DISTINCT * FROM prediction_log WHERE {IS_VALID_PROBABILITY})"

LATEST_OUTCOMES = """(
    SELECT prediction_id, y = 'yes' AS actual FROM outcomes WHERE y IN ('yes', 'no')
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY reported_at DESC, y DESC) = 1)"""

LABELLED_PREDICTIONS = (
    f"(SELECT * FROM {PREDICTIONS} JOIN {LATEST_OUTCOMES} USING (prediction_id))"
)

VOCABULARY = f"""(
    SELECT column_name, value AS category,
        (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
    FROM (SELECT DISTINCT * FROM {unpivot_sql("contact_history", TEXT_FIELDS)}))"""

_ENCODED_FEATURES = ", ".join(
    (
        f"(dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}"
        if name in CONTACTS_LAYOUT.categorical
        else name
    )
    for name in CONTACTS_LAYOUT.features
)

ENCODED_HISTORY = f"(SELECT contact_id, {_ENCODED_FEATURES}, (y = 'yes')::INT AS target FROM contact_history)"

# Unpivoted recent contacts joined to their column rules. `fault` holds the violation type, or NULL for a valid value.
VALUES_WITH_RULES = f"""(
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM recent_contacts)
    SELECT *, CASE
        WHEN value IS NULL THEN 'null'
        WHEN column_name IN {tuple(CONTACTS_LAYOUT.numeric)}
            THEN CASE WHEN try_cast(value AS BIGINT) < min_value OR try_cast(value AS BIGINT) > max_value
                THEN 'range' END
        WHEN NOT list_contains(allowed_values, value) THEN 'category' END AS fault
    FROM {unpivot_sql("numbered", CONTACTS_LAYOUT.fields, "row_no", "contact_id", "observed_at", "arrived_at", cast="::VARCHAR")}
    JOIN column_rules USING (column_name))"""
