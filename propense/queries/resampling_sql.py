"""DuckDB SQL equivalents of the exact nearest-neighbour queries. They compare all pairs, so only suit small tables."""

from propense.contacts import CONTACTS_LAYOUT
from propense.queries.shared_sql import ENCODED_HISTORY

_SQUARED_DISTANCE = " + ".join(
    f"(a.{name}::DOUBLE - b.{name}) * (a.{name}::DOUBLE - b.{name})"
    for name in CONTACTS_LAYOUT.features
)

_MINORITY = "(SELECT (2 * sum(target) <= count(*))::INT FROM encoded)"

MINORITY_NEIGHBOURS = f"""
    WITH encoded AS MATERIALIZED {ENCODED_HISTORY}, minority AS (SELECT * FROM encoded WHERE target = {_MINORITY})
    SELECT a.contact_id,
        (row_number() OVER (PARTITION BY a.contact_id ORDER BY {_SQUARED_DISTANCE}, b.contact_id))::INT
            AS neighbour_rank,
        b.contact_id AS neighbour_id, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM minority a JOIN minority b ON a.contact_id <> b.contact_id QUALIFY neighbour_rank <= 5
"""

TOMEK_LINKS = f"""
    WITH encoded AS MATERIALIZED {ENCODED_HISTORY},
    distances AS NOT MATERIALIZED (
        SELECT a.contact_id, b.contact_id AS other_id, {_SQUARED_DISTANCE} AS distance
        FROM encoded a JOIN encoded b ON a.contact_id <> b.contact_id),
    least_distances AS MATERIALIZED (SELECT contact_id, min(distance) AS distance FROM distances GROUP BY contact_id),
    nearest AS MATERIALIZED (
        SELECT * FROM (
            SELECT contact_id, min(other_id) AS other_id
            FROM distances SEMI JOIN least_distances USING (contact_id, distance) GROUP BY contact_id)
        JOIN encoded USING (contact_id))
    SELECT a.contact_id, a.target, b.contact_id AS linked_id,
        b.contact_id IS NOT NULL AND a.target <> {_MINORITY} AS removed
    FROM nearest a
    LEFT JOIN nearest b ON a.other_id = b.contact_id AND b.other_id = a.contact_id AND a.target <> b.target
"""
