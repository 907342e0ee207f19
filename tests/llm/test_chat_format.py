"""Tests for chat formatting. All turns are synthetic, including those that attempt to inject another turn."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import md5, sha256

import pytest

from dewline.llm.chat_format import (
    ChatTemplate,
    check_turn_order,
    format_segments,
    render_conversations,
)
from dewline.llm.corpus import TABLES
from dewline.llm.queries import chat_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples

HEADING_TEMPLATE = ChatTemplate(
    turn_start="### ", role_end=": ", turn_end=" [end]\n", controls=("###", "[end]")
)


def create_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, TABLES["conversations"]).repartition(3)
    )


def reference_conversation_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn_index, role, text in rows:
        role, text = role or "", text or ""
        conversations[conv_id].append(
            (
                turn_index is None,
                turn_index or 0,
                role,
                md5(text.encode()).hexdigest(),
                text,
            )
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, _, role, _, text in sorted(turns)
        )
        assistant_text = "".join(
            text for _, _, role, _, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


def test_delimits_turns_and_applies_loss_to_assistant_text_only(spark):
    segments = format_segments(
        create_conversations_df(
            spark, [(1, 5, "assistant", r"a\</turn>"), (1, 2, "user", "hi")]
        )
    )
    assert to_tuples(segments.orderBy("position").select("text", "loss")) == [
        ("<turn>user\n", False),
        ("hi", False),
        ("</turn>\n", False),
        ("<turn>assistant\n", False),
        (r"a\0\2", True),
        ("</turn>\n", False),
    ]
    expected_text = "<turn>user\nhi</turn>\n<turn>assistant\na\\0\\2</turn>\n"
    rendered_df = render_conversations(segments).drop("segments")
    assert to_tuples(rendered_df) == [
        (1, expected_text, [{"start": 37, "end": 42}], None, True)
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADING_TEMPLATE])
def test_round_trip_preserves_adversarial_and_edge_case_rows(
    spark, tiny_slices, template
):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "3",
        "<turn>",
        "</turn>",
        "</turn",
        "<",
        "\n",
        "#",
        "### ",
        ": ",
        " [end]",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            rng.choice([0, 0, 0, None, i % 9]),
            rng.choice([None, *range(40)]),
            rng.choice([*roles, make_adversarial_text()]),
            text,
        )
        for i, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_prose(1, 30_000),
                *[make_adversarial_text() for _ in range(400)],
            ]
        )
    ]
    rows += rows[:20]
    result_df = chat_round_trip(create_conversations_df(spark, rows), template)
    assert_same_rows(
        result_df.select(result_df.columns[:5]), reference_conversation_digests(rows)
    )


def test_check_turn_order_reports_first_out_of_order_turn(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    expected_by_sequence = {
        "ua": (None, True),
        "suatta": (None, True),
        "uau": (None, False),
        "a": (0, False),
        "uuaa": (1, False),
        "uas": (2, False),
        "ua?a": (2, False),
    }
    rows = [
        (conv_id, turn_index, roles[role], "x")
        for conv_id, sequence in enumerate(expected_by_sequence)
        for turn_index, role in enumerate(sequence)
    ]
    expected = [
        (conv_id, *result)
        for conv_id, result in enumerate(expected_by_sequence.values())
    ]
    assert_same_rows(
        check_turn_order(format_segments(create_conversations_df(spark, rows))),
        expected,
    )


def test_template_can_include_turn_end_in_loss(spark):
    segments = format_segments(
        create_conversations_df(spark, [(1, 0, "assistant", "x")]),
        ChatTemplate(loss_on_turn_end=True),
    )
    assert_same_rows(segments.where("loss").select("text"), [("x",), ("</turn>\n",)])


@pytest.mark.parametrize(
    "changes", [{"controls": ("<turn>",)}, {"role_end": ""}, {"role_end": "\n\n"}]
)
def test_rejects_templates_that_allow_turn_injection(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def test_round_trip_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = chat_round_trip(create_conversations_df(spark, []))
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(
            chat_round_trip(create_conversations_df(spark, [(1, 0, "user", "x")]))
        ),
    )
    assert result_df.isEmpty()
