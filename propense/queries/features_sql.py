"""DuckDB SQL equivalents of the feature queries."""

from propense.contacts import CONTACTS_LAYOUT
from propense.queries.shared_sql import ENCODED_HISTORY, VOCABULARY

LABEL_VOCABULARY = f"SELECT * FROM {VOCABULARY}"

FEATURE_ARRAYS = f"SELECT contact_id, [{', '.join(CONTACTS_LAYOUT.features)}] AS features, target FROM {ENCODED_HISTORY}"

_ENCODED_COLUMNS = ", ".join(
    f"(SELECT code FROM vocabulary WHERE column_name = '{name}' AND category = recent.{name}) AS {name}"
    for name in CONTACTS_LAYOUT.categorical
)
_UNSEEN_COLUMNS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in CONTACTS_LAYOUT.categorical
)

ENCODED_RECENT_CONTACTS = f"""
    WITH vocabulary AS MATERIALIZED {VOCABULARY}
    SELECT *, concat_ws(',', {_UNSEEN_COLUMNS}) AS unseen_columns FROM (SELECT contact_id, {_ENCODED_COLUMNS} FROM recent_contacts recent)
"""

_SCALED_COLUMNS = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in CONTACTS_LAYOUT.numeric
)

STANDARDIZED_FEATURES = f"SELECT contact_id, {_SCALED_COLUMNS} FROM recent_contacts"

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, avg({name}) OVER ()) AS {name}"
    for name in CONTACTS_LAYOUT.numeric
)

IMPUTED_FEATURES = f"SELECT contact_id, {_IMPUTED_COLUMNS} FROM recent_contacts"

AGE_BALANCE_RATIO = """
    SELECT contact_id, age, balance, age / nullif(balance::BIGINT + 1, 0) AS age_balance_ratio FROM recent_contacts
"""
