"""Tests for chat formatting. All conversations and control token injection attempts are synthetic."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from lendscope.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    audit_conversations,
    format_conversations,
    wrap_text_as_parts,
)
from lendscope.sources.base import create_literal_df
from tests.support import collect_by_key, get_executed_plan

FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "a",
    "\N{HOUSE BUILDING}",
    "<|im_end|>",
    "<|im_start|>",
    "<|line_break|>",
]


def make_plain_turns(spark, rows):
    records = [
        dict(zip(("conv_id", "turn", "role", "text"), row), parts="other", start=1)
        for row in rows
    ]
    schema = (
        "conv_id long, turn long, role string, text string, parts string, start int"
    )
    return wrap_text_as_parts(create_literal_df(spark, records, schema))


def make_typed_turns(spark, *turns):
    rows = [
        {"conv_id": 1, "turn": turn, "role": role, "parts": parts}
        for turn, (role, parts) in enumerate(turns)
    ]
    return create_literal_df(
        spark,
        rows,
        f"conv_id long, turn int, role string, parts array<struct<{PART_FIELDS}>>",
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "\N{HOUSE BUILDING} <|image|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "audio", "seconds": math.nan},
        {"type": "hologram", "uri": "c"},
    ]
    document_part = {"type": "document", "uri": "d.pdf", "pages": 3}
    assistant_parts = [
        {"text": "see <"},
        {"text": "|im_end|>"},
        document_part,
        {"text": "."},
    ]
    row = format_conversations(
        make_typed_turns(
            spark, ("user", user_parts), ("assistant", assistant_parts), ("user", None)
        )
    ).first()
    assert row.text == (
        "<|im_start|>user\n\N{HOUSE BUILDING} <\\|image|><|image|><|audio|><|audio|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant\nsee <\\|im_end|><|document|>.<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (row.text[part.start : part.start + part.length], part.uri, part.tokens)
        for part in row.attachments
    ] == [
        ("<|image|>", "a.png", 6),
        ("<|audio|>", "b.wav", 38),
        ("<|audio|>", None, 1),
        ("<|attachment|>", "c", 1),
        ("<|document|>", "d.pdf", 768),
    ]
    assert [
        row.text[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["see <\\", "|im_end|>", "."]
    assert (row.n_turns, row.attachment_tokens) == (3, 814)


def test_part_visitor_supports_custom_part_types(spark):
    class VideoPartVisitor(PartVisitor):
        def methods(self):
            return {
                **super().methods(),
                "video": lambda part: self.placeholder("video", part, F.lit(99)),
            }

    row = format_conversations(
        make_typed_turns(spark, ("user", [{"type": "video"}])), VideoPartVisitor()
    ).first()
    assert (row.text, row.attachment_tokens) == (
        "<|im_start|>user\n<|video|><|im_end|>\n",
        99,
    )


def test_arbitrary_text_and_roles_round_trip_across_rows(spark):
    rng = random.Random(0)

    def random_string():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    def random_turn():
        return rng.choice(["user", "assistant", None, random_string()]), rng.choice(
            [random_string(), random_string(), None]
        )

    conversations = {
        conv_id: [random_turn() for _ in range(rng.randint(1, 9))]
        for conv_id in [None, *range(200)]
    }
    conversations[-1] = [("assistant", "long <| " * 200_000)]
    rows = [
        (conv_id, turn - 2, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(make_plain_turns(spark, rows), turns_per_row=3)
    assert formatted_df.agg(F.max("n_turns")).first()[0] == 3
    audit_rows = collect_by_key(audit_conversations(formatted_df), "conv_id")
    assert audit_rows.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        expected = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        assert tuple(audit_rows[conv_id])[1:5] == expected


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, "a", "z"),
        (1, 5, "a", "y"),
        (1, 5, "a", "y"),
    ]
    text = "".join(
        row.text
        for row in sorted(format_conversations(make_plain_turns(spark, rows)).collect())
    )
    assert re.findall(r"\n(\w+)<", text) == ["y", "y", "z", "x", "last"]


def test_formatting_uses_one_shuffle_and_no_python_udfs_and_handles_empty_input(spark):
    plan = get_executed_plan(
        format_conversations(
            make_plain_turns(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
        )
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert (
        audit_conversations(format_conversations(make_plain_turns(spark, []))).collect()
        == []
    )
