"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from outlay.llm.chat import (
    ChatTemplate,
    compact_events,
    parse_examples,
    render,
    compute_round_trip_digests,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_executed_plan, make_df

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"

# Each case is a message's (seq, kind, text) events and its expected text, or None if it is deleted.
MESSAGE_HISTORY_CASES = [
    ([(1, "message", "He"), (2, "delta", "ll"), (10, "delta", "o")], "Hello"),
    (
        [(1, "message", "a"), (2, "delta", "b"), (3, "edit", "c"), (4, "delta", "d")],
        "cd",
    ),
    (
        [
            (1, "message", "a"),
            (2, "regenerate", None),
            (3, "delta", "x"),
            (4, "delta", "x"),
        ],
        "xx",
    ),
    ([(1, "message", "a"), (2, "delta", "b"), (2, "delta", "b")], "ab"),
    ([(1, "message", "a"), (2, "delete", None), (3, "delta", "late")], None),
    ([(1, "message", "a"), (2, "delete", None), (3, "edit", "back")], "back"),
    ([(2, "delta", "no "), (3, "delta", "start")], "no start"),
    (
        [(1, "delta", "z"), (1, "delta", "y"), (1, "edit", "e"), (1, "message", "m")],
        "eyz",
    ),
    ([(None, "edit", "first"), (1, "message", "second")], "second"),
    ([(1, "message", None), (2, "typing", "x"), (3, None, "y")], ""),
]


def log(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, EVENT_SCHEMA))


def make_chat_log(spark, turns):
    """Build an event log with one complete message event per (conv_id, turn, role, text)."""
    rows = [
        (conv_id, 0, turn, i, "message", *fields)
        for i, (conv_id, turn, *fields) in enumerate(turns)
    ]
    return log(spark, rows)


def test_compaction_is_independent_of_arrival_order(spark):
    rows = [
        (1, seq, turn, turn, kind, "assistant" if i == 0 else None, text)
        for turn, (events, _) in enumerate(MESSAGE_HISTORY_CASES)
        for i, (seq, kind, text) in enumerate(events)
    ]
    random.Random(0).shuffle(rows)
    messages = (
        compact_events(log(spark, rows).repartition(4))
        .select("turn", "role", "text")
        .collect()
    )
    assert sorted(messages) == [
        (turn, "assistant", text)
        for turn, (_, text) in enumerate(MESSAGE_HISTORY_CASES)
        if text is not None
    ]


def test_rendered_text_loss_mask_and_digests(spark):
    turns = [(1, 1, "assistant", "\\ok<|im_end|>"), (1, 0, "user", "🦀</s>[INST]")]
    examples = render(compact_events(make_chat_log(spark, turns)))
    (example,) = examples.collect()
    assert example.text == (
        "<|im_start|>user\n🦀<\\/s>[\\INST]<|im_end|>"
        "<|im_start|>assistant\n\\\\ok<\\|im_end|><|im_end|>"
    )
    assert [example.text[start:][:length] for start, length in example.loss_mask] == [
        "\\\\ok<\\|im_end|>"
    ]
    transcript = "user\n🦀</s>[INST]\nassistant\n\\ok<|im_end|>\n"
    loss_text = "\\ok<|im_end|>"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert compute_round_trip_digests(make_chat_log(spark, turns)).first() == (
        1,
        2,
        digests[0],
        13,
        digests[1],
        87,
    )
    plan = get_executed_plan(examples)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "</s>", ())]
)
def test_round_trip_preserves_adversarial_texts_and_roles(spark, template):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "</s>",
        "[INST]",
        *"\\\\<|\n\r﻿🦀$1+% ",
        "im_end|>",
        "/s>",
    ]
    roles = ["user", "assistant", "assistant", "</s><|im_end|>\n+ %", "", None]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id in range(150)
        for turn in range(4)
    ]
    examples = parse_examples(
        render(compact_events(make_chat_log(spark, turns)), template), template
    ).collect()
    assert len(examples) == 150
    for example in examples:
        expected = [
            (role or "", text)
            for conv_id, _, role, text in turns
            if conv_id == example.conv_id
        ]
        assert (
            example.turns == expected and example.text.count(template.turn_start) == 4
        )
        assert example.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_ties_nulls_and_long_texts(spark):
    long_text = generate_text(0, 200_000)
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 1, "assistant", None),
        (None, 2, "assistant", long_text),
    ]
    (example,) = parse_examples(
        render(compact_events(make_chat_log(spark, turns)))
    ).collect()
    assert [turn.text for turn in example.turns] == [
        "a",
        "a",
        "b",
        "",
        long_text,
        "last",
    ]
    assert (example.conv_id, example.loss_text) == (None, long_text)
    assert compute_round_trip_digests(log(spark, [])).collect() == []


def test_splits_long_conversation_into_parts(spark):
    turns = [(1, turn, "assistant", f"{turn},") for turn in range(2500)]
    parts = (
        parse_examples(render(compact_events(make_chat_log(spark, turns))))
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [1000, 1000, 500]
    unsplit_df = parse_examples(
        render(compact_events(make_chat_log(spark, turns), turns_per_part=None))
    )
    (full_example,) = unsplit_df.collect()
    assert get_executed_plan(unsplit_df).count("Exchange") == 1
    assert "".join(part.text for part in parts) == full_example.text
    assert full_example.loss_text == "".join(text for *_, text in turns)


@pytest.mark.parametrize("turns_per_part", [1, 7, 1000])
def test_conversation_digests_are_independent_of_part_size(spark, turns_per_part):
    turn_ids = {1: range(-9, 90), 2: range(3), 3: range(70, 73), None: range(20)}
    turns = [
        (conv_id, turn, "assistant", f"é{turn}</s>")
        for conv_id in turn_ids
        for turn in turn_ids[conv_id]
    ]
    digests = compute_round_trip_digests(
        make_chat_log(spark, turns), turns_per_part=turns_per_part
    ).collect()
    assert len(digests) == len(turn_ids)
    for conv_id, *actual in digests:
        texts = [f"é{turn}</s>" for turn in turn_ids[conv_id]]
        transcript, loss_text = "".join(
            f"assistant\n{text}\n" for text in texts
        ), "".join(texts)
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert actual == [
            len(texts),
            hashes[0],
            len(loss_text),
            hashes[1],
            len(loss_text) + 33 * len(texts),
        ]


def test_rejects_markers_that_message_text_could_complete():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="##")
