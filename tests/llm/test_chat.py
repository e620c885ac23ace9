"""Tests for chat formatting. All conversations are synthetic."""

import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest

from propense.llm import queries
from propense.llm.chat import compute_conversation_digests, format_chats
from propense.llm.chat_template import INSTRUCT_TEMPLATE, RoleFormat
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_extra_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return expected


def test_segment_loss_flags_follow_template(spark):
    template = replace(
        INSTRUCT_TEMPLATE,
        roles={
            **INSTRUCT_TEMPLATE.roles,
            "assistant": RoleFormat("<s>", "</s>", True, loss_on_closing=True),
        },
    )
    (chunk,) = format_chats(
        table(spark, TURNS_SCHEMA, (1, 1, "assistant", "a</s>"), (1, 0, "user", "q")),
        template,
    ).collect()
    assert chunk.text == "[INST]q[/INST]<s>a\\6;</s>" and chunk.valid
    assert [segment.text for segment in chunk.segments if segment.loss] == [
        "a\\6;",
        "</s>",
    ]


@pytest.mark.parametrize("piece_turns", [2, 256])
def test_role_order_validation_matches_reference_regex(spark, piece_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles[code], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, code in enumerate(sequence)
    ]
    formatted_df = format_chats(
        table(spark, TURNS_SCHEMA, *rows), piece_turns=piece_turns
    )
    expected = [
        (
            conv_id,
            bool(re.fullmatch("s?(ua)+", sequence)),
            re.match("s?(ua)*u?", sequence).end(),
        )
        for conv_id, sequence in enumerate(sequences)
    ]
    assert_rows_equal(
        formatted_df.select("conv_id", "valid", "n_valid_turns").distinct(), expected
    )


def test_edge_case_rows_and_injected_markers_round_trip(spark):
    injected_markers = [
        *INSTRUCT_TEMPLATE.markers,
        "".join(INSTRUCT_TEMPLATE.markers),
        "\\",
        "\\0;\\6;",
        "<",
        "[/INST",
        "<</s>/s>",
        "\\</s>",
    ]
    messages = product([*EDGE_CASE_TEXTS, *injected_markers], ["user", "assistant"])
    rows = [(1, turn, role, text) for turn, (text, role) in enumerate(messages)]
    rows += [
        (2, 0, "assistant", LONG_TEXT),
        (None, None, None, None),
        (None, -3, "[SAYS]<s>", "x"),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, None, "assistant", "z"),
        (3, 9, "", ""),
    ]
    formatted_df = format_chats(
        with_extra_columns(table(spark, TURNS_SCHEMA, *rows), "key piece segments"),
        piece_turns=4,
    )
    assert_rows_equal(
        compute_conversation_digests(formatted_df).drop("formatted_chars", "valid"),
        expected_digests(rows),
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(format_chats(table(spark, TURNS_SCHEMA))).count()
        == 0
    )


@pytest.mark.parametrize(
    "user",
    [
        RoleFormat("<s>", "[/INST]"),
        RoleFormat("[INST]", "</s>>"),
        RoleFormat("[A]", "][B"),
        RoleFormat("", "x"),
    ],
)
def test_rejects_ambiguous_markers(user):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, roles={**INSTRUCT_TEMPLATE.roles, "user": user})


def test_all_conversations_round_trip_without_python_udfs(spark, data_dir):
    turns_df = queries.load(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    digests_df = compute_conversation_digests(format_chats(turns_df))
    assert "Python" not in digests_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        digests_df.drop("formatted_chars", "valid"),
        expected_digests(collect_tuples(turns_df)),
    )
