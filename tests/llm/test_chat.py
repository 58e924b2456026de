"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Row

from claimloom.llm.chat import (
    CHATML,
    DEFAULT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    format_chats,
    digest_formatted_chats,
    turn_order,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import assert_rows_equal

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = (
    "<turn>",
    "</turn>",
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    "\n",
    "$0",
    "a",
    "😀",
)


def collect_formatted_chats(spark, rows, template=DEFAULT_TEMPLATE) -> dict:
    chats = defaultdict(list)
    for turn in (
        format_chats(make_documents_df(spark, rows, SCHEMA), template)
        .orderBy(turn_order())
        .collect()
    ):
        position = len(chats[turn.conv_id]) // 3
        chats[turn.conv_id] += [
            Row(position=position, **segment.asDict(), fault=turn.fault)
            for segment in turn.segments
        ]
    return chats


def test_formats_segments_with_loss_mask(spark):
    (chat,) = collect_formatted_chats(
        spark, [(1, 9, "assistant", "C:\\ </turn>"), (1, -3, "user", "Hi")]
    ).values()
    assert [(row.position, row.text, row.loss, row.fault) for row in chat] == [
        (0, "<turn>user\n", False, None),
        (0, "Hi", False, None),
        (0, "</turn>\n", False, None),
        (1, "<turn>assistant\n", False, None),
        (1, "C:\\\\ <\\/turn>", True, None),
        (1, "</turn>\n", False, None),
    ]


def test_state_machine_flags_out_of_order_turns(spark):
    expected_faults = {
        ("system", "user", "assistant", "tool", "assistant"): {},
        ("assistant",): {0: "unexpected_role"},
        ("user", "user", "assistant"): {1: "unexpected_role"},
        ("user", "assistant", "system", "user"): {
            2: "unexpected_role",
            3: "unfinished",
        },
        ("user", None, "assistant"): {1: "unexpected_role", 2: "unexpected_role"},
    }
    rows = [
        (conv_id, 200 * turn, role, "x")
        for conv_id, roles in enumerate(expected_faults)
        for turn, role in enumerate(roles)
    ]
    chats = collect_formatted_chats(spark, rows)
    assert [
        {row.position: row.fault for row in chats[conv_id] if row.fault}
        for conv_id in range(5)
    ] == list(expected_faults.values())


def test_template_supports_custom_state_machine(spark):
    template = ChatTemplate(
        transitions={START_STATE: ("q",), "q": ("a",)},
        final_roles=("a",),
        trained_roles=("a",),
    )
    (chat,) = collect_formatted_chats(
        spark, [(1, 0, "q", "?"), (1, 1, "a", "!")], template
    ).values()
    assert [row.text for row in chat if row.loss] == ["!"] and not any(
        row.fault for row in chat
    )


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CHATML])
def test_escaping_prevents_marker_injection_in_text_and_role(spark, template):
    rng = Random(0)
    turns = [
        tuple(
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6)))
            for _ in "rt"
        )
        for _ in range(600)
    ]
    (chat,) = collect_formatted_chats(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], template
    ).values()
    rendered = "".join(row.text for row in chat)
    assert template.parse(rendered) == turns
    assert (
        rendered.count(template.turn_start) == rendered.count(template.turn_end) == 600
        and "<|endoftext|>" not in rendered
    )


def test_edge_case_rows_and_long_conversation_round_trip(spark):
    long_chat = [
        (1, turn, ("user", "assistant")[turn % 2], f"say \\{turn}")
        for turn in range(3000)
    ]
    edge_case_rows = [
        (None, i // 3, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tied_rows = [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 0, None, None),
    ]
    expected = []
    for rows in (long_chat, edge_case_rows, tied_rows):
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, role, text in rows
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append(
            (
                rows[0][0],
                len(rows),
                digests[0],
                len(loss_text),
                digests[1],
                rows is long_chat,
            )
        )
    formatted_df = format_chats(
        make_documents_df(spark, long_chat + edge_case_rows + tied_rows, SCHEMA)
    )
    assert_rows_equal(
        digest_formatted_chats(formatted_df).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_formatted_chats(
            format_chats(make_documents_df(spark, [], SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"turn_end": "|"},
        {"turn_start": "###"},
        {"reserved": ("\\x",)},
        {"role_end": "x"},
    ],
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
