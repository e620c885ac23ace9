import json
import random

from propense.contacts import REQUEST_RULES
from propense.operators.records import parse_records
from propense.plans.scoring import run_request_validation
from tests import brute_force
from tests.helpers import CUSTOMER, assert_rows_equal, table

RECORD = json.dumps(CUSTOMER)


def with_duplicate_key(key: str, raw_value: str) -> str:
    """Return the JSON record with ``key`` appended, duplicating the key if it is already present."""
    return f'{RECORD[:-1]}, "{key}": {raw_value}}}'


# Synthetic payloads, most of them deliberately invalid.
VALUES = [
    *"35 35.0 3.5e1 35.5 -0 -0.0 1e18 1e19 1e400 1e-400 true null [35] {} NaN 035 +35 .5 '35'".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808 17 18 100 101".split(),
    *"4503599627370497.5 17.99999999999999999 9007199254740993.0 3500E-2 3510e-2 0.035e+3 0e400 0.0e-400".split(),
    *map(
        json.dumps,
        [
            "35",
            "35.0",
            " 35 ",
            "+35",
            "35.5",
            "1e2",
            "",
            "~35",
            "null",
            'a"b\\',
            "é💼\n",
            "9" * 30,
        ],
    ),
    '{"a": 1, "a": 2}',
    '"' + "long \\n " * 20_000 + '"',
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        "[]",
        " [ ] ",
        "[[]]",
        "[,]",
        "[1],[2]",
        "a=b",
        '"end"',
        '1,"end"]',
    ),
    *(
        RECORD,
        f"\n {RECORD} \t",
        RECORD[:-1],
        f"{RECORD} x",
        f"{RECORD}]",
        f"{RECORD},{RECORD}",
        RECORD + RECORD,
    ),
    *(
        f"[{RECORD}",
        f"[{RECORD},]",
        f"[{RECORD}] x",
        f'[{RECORD}, null, 1, "{{}}", {json.dumps(RECORD)}, [{RECORD}]]',
    ),
    *(
        RECORD.replace('"', "'"),
        RECORD.replace("age", "Age"),
        RECORD.replace("age", "\\u0061ge"),
        f"\ufeff{RECORD}",
    ),
    *(
        with_duplicate_key(key, raw_value)
        for key in ("age", "balance", "job", "extra")
        for raw_value in VALUES
    ),
]


def assert_parsed_like_python(spark, payloads: list) -> None:
    requests_df = table(
        spark, "request_id int, payload string", *enumerate(payloads)
    ).repartition(2)
    expected = [
        (id_, *record)
        for id_, payload in enumerate(payloads)
        for record in brute_force.parse_payload(payload)
    ]
    assert_rows_equal(
        parse_records(requests_df, REQUEST_RULES, ["request_id"]).drop("record_text"),
        expected,
    )


def test_edge_case_payloads(spark):
    assert_parsed_like_python(spark, PAYLOADS)


def test_fuzzed_payloads(spark):
    rng, payloads = random.Random(3), []
    for _ in range(3_000):
        text = rng.choice([RECORD, f'[{RECORD}, {{"age": [1, {{"a": "b"}}]}}, "x"]'])
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'"\\{}[],:.-0e~ \n'])
                + text[offset + rng.randrange(3) :]
            )
        payloads.append(text)
    assert_parsed_like_python(spark, payloads)


def test_quarantine_preserves_rejected_record_text(spark, tmp_path):
    payloads = [RECORD, RECORD[:20], f'[{RECORD}, {{"age": "~x"}}, "[a \\"b\\"]"]']
    run_request_validation(
        table(spark, "request_id int, payload string", *enumerate(payloads)),
        str(tmp_path),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "request_id", "record_no", "record_text"
    )
    assert_rows_equal(
        quarantine_df,
        [(1, 1, RECORD[:20]), (2, 2, '{"age":"~x"}'), (2, 3, '"[a \\"b\\"]"')],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "valid")),
        [(id_, 1, *CUSTOMER.values()) for id_ in (0, 2)],
    )
