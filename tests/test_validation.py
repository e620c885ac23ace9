import pytest
from propense.rules import ColumnRule, TableRules
from propense.sources.documents import write_document
from tests.helpers import table

EDGE_CASE_RULES = TableRules(
    (
        ColumnRule("size.cm", "integer", 0, None),
        ColumnRule("kind", "string", allowed_values=("a",)),
        ColumnRule("typed", "integer", 0, 9),
        ColumnRule("absent", "integer", 0, 9),
    )
)


@pytest.fixture
def odd(spark):
    rows = [
        (0, "a", "1", 1.5),
        (2**40, "A", "x", float("nan")),
        (-1, None, "1", None),
        (None, "", "1", 0.0),
    ]
    return table(
        spark, "`size.cm` bigint, kind string, typed string, extra double", *rows
    )


def get_check_results(report: dict) -> dict[str, tuple]:
    return {
        check["check_name"]: (check["status"], check["finding"])
        for check in report["checks"]
    }


def test_loads_rules_from_json(spark, tmp_path):
    column_rule = {
        "column_name": "kind",
        "data_type": "string",
        "allowed_values": ["a", None],
    }
    write_document(
        spark, str(tmp_path / "rules.json"), {"columns": [column_rule], "min_rows": 5}
    )
    assert TableRules.load(spark, str(tmp_path / "rules.json")) == TableRules(
        EDGE_CASE_RULES.columns[1:2], min_rows=5
    )
