"""Round-trip tests for conversation formatting and parsing. All turns are synthetic test data."""

from random import Random

import pytest

from skytally.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tests.llm.corpus import table
from tests.support.compare import values
from tests.support.spark import get_physical_plan

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, turns STRING, segment STRING"


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "b<c"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "</turn>"),
    ]
    (actual,) = format_conversations(table(spark, TURNS_SCHEMA, rows)).collect()
    assert actual.formatted == (
        "<turn>user<text>hi</turn>\n<turn>assistant<text><\\/turn><text>b<c</turn>\n"
    )
    loss_texts = [
        actual.formatted[start:][:length] for start, length in actual.loss_spans
    ]
    assert loss_texts == ["<\\/turn>", "b<c"]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("|im|", "turn")])
def test_arbitrary_turns_round_trip(spark, template):
    rng = Random(1)
    fragments = [
        *"<<\\\\/>\n $𝔘\ufeff",
        "turn>",
        "text>",
        "|im|>",
        "</turn>\n",
        "<text>",
        "<turn>",
    ]
    roles = ["user", "assistant", "assistant", None, "<text>\n", "assistant "]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
        )

    choices = [[None, *range(40)], [None, *range(6)], roles]
    rows = [(*map(rng.choice, choices), generate_text()) for _ in range(400)]
    rows += [*rows[:20], (99, 0, "assistant", "<" + "\\" * 200_000 + "turn>")]
    actual = parse_conversations(
        format_conversations(table(spark, TURNS_SCHEMA, rows), template), template
    ).collect()
    assert len(actual) == len({row[0] for row in rows})
    for conversation in actual:
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == conversation.conv_id
        )
        assert conversation.turns == [row[2:] for row in expected_turns]
        assert conversation.loss_text == "".join(
            row[3] for row in expected_turns if row[2] == "assistant"
        )


def test_formats_large_conversation_with_and_without_segmentation(spark):
    role = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    turns = spark.range(40_000).selectExpr(
        "1 AS conv_id", "id AS turn", role, "'é' || id AS text"
    )
    (unsegmented,) = (
        parse_conversations(format_conversations(turns))
        .drop("turns", "loss_spans")
        .collect()
    )
    assert unsegmented.loss_text == "".join(f"é{n}" for n in range(1, 40_000, 2))
    segments = format_conversations(turns, turns_per_segment=1000).orderBy("segment")
    segment_texts = values(segments.select("formatted"), "formatted")
    assert len(segment_texts) == 40 and "".join(segment_texts) == unsegmented.formatted


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    formatted = format_conversations(
        table(spark, TURNS_SCHEMA, [(1, 0, "user", "hi")] * 2)
    )
    plan_tree = get_physical_plan(formatted).partition("\n\n")[0]
    assert plan_tree.count("Exchange") == 1 and "Python" not in plan_tree


def test_empty_input_returns_no_conversations(spark):
    assert (
        parse_conversations(
            format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_template_rejects_duplicate_or_invalid_tags():
    for tags in [("same", "same"), ("a'b", "text")]:
        with pytest.raises(ValueError, match="tags"):
            ChatTemplate(*tags)
