"""The validation queries in DuckDB SQL."""

from propense.contacts import CONTACTS_LAYOUT
from propense.queries.shared_sql import VALUES_WITH_RULES, TEXT_FIELDS, unpivot_sql

SCHEMA_CHECK = """
    WITH nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM recent_contacts) ON COLUMNS(*)
        INTO NAME column_name VALUE null_count),
    actual AS (
        SELECT column_name, null_count,
            CASE WHEN column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'integer'
                WHEN column_type = 'VARCHAR' THEN 'string' ELSE 'other' END AS actual_type
        FROM (DESCRIBE recent_contacts) JOIN nulls USING (column_name))
    SELECT column_name, data_type AS expected_type, actual_type, null_count,
        CASE WHEN data_type IS NULL THEN 'WARNING' WHEN data_type = actual_type AND null_count = 0 THEN 'PASS'
            ELSE 'FAIL' END AS status
    FROM column_rules FULL JOIN actual USING (column_name)
    WHERE data_type IS NOT NULL OR column_name NOT IN ('contact_id', 'branch_id', 'observed_at', 'arrived_at')
"""

RANGE_CHECK = f"""
    SELECT column_name, min_value, max_value,
        count(*) FILTER (value < min_value) AS below_min, count(*) FILTER (value > max_value) AS above_max,
        if(below_min + above_max > 0, 'FAIL', 'PASS') AS status
    FROM {unpivot_sql("recent_contacts", CONTACTS_LAYOUT.numeric)} JOIN column_rules USING (column_name)
    WHERE data_type = 'integer' GROUP BY column_name, min_value, max_value
"""

INVALID_CATEGORIES = f"""
    SELECT column_name, value AS invalid_value, count(*) AS row_count,
        count(*) OVER (PARTITION BY column_name) AS distinct_invalid
    FROM {unpivot_sql("recent_contacts", TEXT_FIELDS)} JOIN column_rules USING (column_name)
    WHERE allowed_values IS NOT NULL AND (value IS NULL OR NOT list_contains(allowed_values, value))
    GROUP BY column_name, value
"""

DAILY_CHECKS = f"""
    SELECT observed_at::DATE AS report_date, count(DISTINCT row_no) AS row_count,
        count(*) FILTER (fault = 'null') AS null_cells,
        count(*) FILTER (fault = 'range') AS out_of_range_cells,
        count(*) FILTER (fault = 'category') AS bad_category_cells,
        if(count(fault) > 0, 'FAIL', 'PASS') AS values_status,
        CASE WHEN row_count < 1000 THEN 'FAIL' WHEN row_count > 50000 THEN 'WARNING' ELSE 'PASS' END AS size_status,
        if(values_status = 'FAIL', 'FAIL', size_status) AS status
    FROM {VALUES_WITH_RULES} GROUP BY report_date
"""

QUARANTINED_CONTACTS = f"""
    SELECT contact_id, arrived_at, count(*)::INT AS fault_count,
        string_agg(column_name || ':' || fault, ',' ORDER BY list_position({CONTACTS_LAYOUT.fields}, column_name)) AS faults
    FROM {VALUES_WITH_RULES} WHERE fault IS NOT NULL GROUP BY row_no, contact_id, arrived_at
"""
