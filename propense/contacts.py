"""Schemas and rules for the telemarketing dataset: branches call customers, and a model predicts who will convert."""

from pyspark.sql.types import IntegerType, StringType, StructType

from propense.layout import TableLayout
from propense.rules import INTEGER, STRING, ColumnRule

CONTACTS_LAYOUT = TableLayout(
    schema=StructType()
    .add("age", IntegerType())
    .add("job", StringType())
    .add("marital", StringType())
    .add("education", StringType())
    .add("in_default", StringType())
    .add("balance", IntegerType())
    .add("housing", StringType())
    .add("loan", StringType())
    .add("contact", StringType())
    .add("contact_day", IntegerType())
    .add("contact_month", StringType())
    .add("duration", IntegerType())
    .add("campaign", IntegerType())
    .add("pdays", IntegerType())
    .add("previous", IntegerType())
    .add("poutcome", StringType())
    .add("y", StringType()),
    label="y",
    required=("age", "y"),
)

# Id and timestamp columns of a contact, with their types. They do not require validation rules.
METADATA_COLUMNS = {
    "contact_id": "bigint",
    "line_id": "bigint",
    "branch_id": "bigint",
    "observed_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
}

# Inclusive bounds for the numeric fields of a scoring request. They are looser than the rules for training tables.
REQUEST_BOUNDS = {
    "age": (18, 100),
    "contact_day": (1, 31),
    "duration": (0, None),
    "campaign": (1, None),
    "pdays": (-1, None),
    "previous": (0, None),
}

REQUEST_RULES = tuple(
    ColumnRule(
        name,
        INTEGER if name in CONTACTS_LAYOUT.numeric else STRING,
        *REQUEST_BOUNDS.get(name, ()),
    )
    for name in CONTACTS_LAYOUT.features
)

# Recommended action for each confidence tier.
RECOMMENDATIONS = {
    "High": "Strong candidate for term deposit. Prioritize contact.",
    "Medium": "Moderate interest. Consider targeted campaign.",
    "Low": "Low conversion probability. Deprioritize or skip.",
}

# Schemas of the tables that are also read as streams. Streaming file sources require an explicit schema.
STREAM_SCHEMAS = {
    "contact_lines": "line_id bigint, file_name string, line_no int, delivered_at timestamp_ntz, line_text string",
    "recent_contacts": f"contact_id bigint, observed_at timestamp_ntz, {CONTACTS_LAYOUT.ddl}",
    "score_requests": "request_id bigint, branch_id bigint, received_at timestamp_ntz, payload string",
    "prediction_log": "prediction_id bigint, run_id bigint, scored_at timestamp_ntz, probability double",
    "outcomes": "prediction_id bigint, reported_at timestamp_ntz, y string",
}
