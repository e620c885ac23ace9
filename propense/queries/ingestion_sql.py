"""DuckDB SQL equivalents of the ingestion queries."""

from propense.contacts import CONTACTS_LAYOUT
from propense.queries.shared_sql import FIELDS


def _parse_field_sql(position: int, name: str) -> str:
    field_sql = f"""replace(trim(pieces[{position}], ' '), '"', '')"""
    if name not in CONTACTS_LAYOUT.numeric:
        return f"{field_sql} AS {name}"
    return rf"""CASE WHEN regexp_full_match({field_sql}, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
        THEN try_cast(regexp_extract({field_sql}, '[+-]') || '0' || regexp_extract({field_sql}, '^[^.\d]*(\d*)', 1) AS INT)
        END AS {name}"""


PARSED_LINES = f"""(
    SELECT line_id, file_name, delivered_at, is_header, len(pieces) AS width,
        {", ".join(_parse_field_sql(position, name) for position, name in enumerate(CONTACTS_LAYOUT.fields, 1))}
    FROM (
        SELECT *, string_split(line_text, ';') AS pieces,
            bool_or(line_no = 1) OVER (PARTITION BY file_name, line_text) AS is_header
        FROM contact_lines))"""

CLEAN_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE NOT is_header AND age IS NOT NULL AND y IS NOT NULL)"

CLEAN_TABLE = f"SELECT line_id, {FIELDS} FROM {CLEAN_LINES}"

CLEAN_PREVIEW = f"{CLEAN_TABLE} ORDER BY line_id LIMIT 5"

LINES_PER_FILE = f"""
    SELECT file_name, count(*) AS total_lines,
        count(*) FILTER (is_header) AS header_lines,
        count(*) FILTER (NOT is_header AND width < 17) AS short_lines,
        count(*) FILTER (NOT is_header AND width >= 17 AND age IS NULL) AS bad_age_lines,
        count(*) FILTER (NOT is_header AND width >= 17 AND age IS NOT NULL) AS kept_lines,
        count(*) FILTER (NOT is_header AND width > 17 AND age IS NOT NULL) AS extra_field_lines
    FROM {PARSED_LINES} GROUP BY file_name
"""

NULL_CAUSES = (
    f"WITH lines AS (SELECT * FROM {PARSED_LINES} WHERE NOT is_header) "
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(*) AS line_count, count(*) FILTER (width < {position}) AS missing,
        count(*) FILTER (width >= {position} AND {name} IS NULL) AS unparsable, missing + unparsable AS null_count
    FROM lines"""
        for position, name in enumerate(CONTACTS_LAYOUT.fields, 1)
    )
)

EXPORTED_CONTACTS = f"SELECT contact_id, {FIELDS}, agent_note FROM recent_contacts"

STORED_BASELINE = f"SELECT contact_id, {FIELDS} FROM contact_history"
