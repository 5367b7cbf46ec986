"""Tests for chat message reconstruction and templating. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, format_string, lit

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.rows import get_physical_plan
from tillflow.llm.chat import ChatTemplate, reconstruct_messages

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def create_events_df(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return spark.createDataFrame(shuffled, EVENT_SCHEMA).selectExpr(
        "*", "'own' AS segment", "1 AS event"
    )


def test_events_are_applied_in_sequence_order(spark):
    histories = {
        "streamed in parts": [
            ("start", "streamed"),
            ("delta", " in"),
            ("delta", " parts"),
        ],
        "second try": [
            ("delta", "first"),
            ("regenerate", None),
            ("delta", "second try"),
        ],
        "edited!": [
            ("start", "edtied"),
            ("edit", "edited"),
            ("like", "+1"),
            ("delta", "!"),
        ],
        "back": [
            ("start", "gone"),
            ("delete", None),
            ("delta", "lost"),
            ("edit", "back"),
        ],
        "twice twice ": [
            ("delta", "twice "),
            ("delta", "twice "),
            (None, "?"),
            ("delta", None),
        ],
        None: [("start", "gone"), ("delete", None), ("delta", "lost")],
    }
    events = [
        (1, turn, 0, seq, kind, None if seq else "assistant", text)
        for turn, history in enumerate(histories.values())
        for seq, (kind, text) in enumerate(history)
    ]
    messages = (
        reconstruct_messages(create_events_df(spark, events * 2))
        .orderBy("turn")
        .collect()
    )
    assert [(row.role, row.text) for row in messages] == [
        ("assistant", text) for text in histories if text
    ]


def test_reconstructs_full_message_from_many_deltas(spark):
    num_deltas = 200_000
    key_cols = (lit(1).alias(name) for name in ("conv_id", "turn", "message_id"))
    events_df = spark.range(num_deltas).select(
        *key_cols,
        col("id").alias("seq"),
        lit("delta").alias("kind"),
        lit("assistant").alias("role"),
        format_string("%019d ", "id").alias("text"),
    )
    [message] = reconstruct_messages(events_df).collect()
    assert list(map(int, message.text.split())) == list(range(num_deltas))


def test_nulls_and_ties_are_handled_deterministically(spark):
    deltas = [(1, "c"), (1, "b"), (None, "a")]
    events = [(None, None, None, seq, "delta", None, text) for seq, text in deltas]
    [segment] = (
        ChatTemplate()
        .render(reconstruct_messages(create_events_df(spark, events)))
        .collect()
    )
    assert tuple(segment) == (None, None, "<turn><says>abc</turn>\n", [])


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    turns = [("user", "é?"), ("assistant", "🙂</turn>"), ("assistant", "")]
    events = [(1, turn, 0, 0, "start", *message) for turn, message in enumerate(turns)]
    [segment] = (
        ChatTemplate()
        .render(reconstruct_messages(create_events_df(spark, events)))
        .collect()
    )
    assert segment.formatted.splitlines() == [
        "<turn>user<says>é?</turn>",
        r"<turn>assistant<says>🙂<\/turn></turn>",
        "<turn>assistant<says></turn>",
    ]
    assert [segment.formatted[start:end] for start, end in segment.loss_mask] == [
        r"🙂<\/turn>",
        "",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|.|>", "<|end|>")]
)
def test_arbitrary_roles_and_texts_round_trip_through_bounded_segments(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "\n",
        "$1",
        "x",
    ]
    adversarial_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(200)]
    turns = [
        (rng.choice(["assistant", adversarial_texts[i]]), adversarial_texts[-i])
        for i in range(200)
    ]
    turns += [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    events = [(i % 2, i, 0, 0, "start", *message) for i, message in enumerate(turns)]

    rendered_df = template.render(
        reconstruct_messages(create_events_df(spark, events), segment_turns=16)
    )
    parsed_df = rendered_df.orderBy("segment").select(
        "conv_id",
        template.parse(col("formatted")),
        template.masked_texts(col("formatted"), col("loss_mask")),
    )
    actual = defaultdict(list)
    for conv_id, parsed, masked in parsed_df.collect():
        assert len(parsed) <= 16
        assert masked == [text for role, text in parsed if role == "assistant"]
        actual[conv_id] += map(tuple, parsed)
    assert actual == {0: turns[::2], 1: turns[1::2]}


def test_render_uses_one_shuffle_and_handles_empty_input(spark):
    rendered_df = ChatTemplate().render(
        reconstruct_messages(create_events_df(spark, []))
    )
    assert get_physical_plan(rendered_df).count("hashpartitioning") == 1
    assert not rendered_df.collect()


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(separator="\n")
