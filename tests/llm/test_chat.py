"""Test chat formatting with a reference state machine and round trips. All turns are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from parcelpace.llm.chat import (
    audit_examples,
    build_chat_examples,
    format_chat_segments,
)
from parcelpace.llm.chat_template import CHATML
from parcelpace.operators.frames import create_summary_df
from tests.compare import assert_same_rows
from tests.llm.samples import LONG_TEXT, add_clashing_columns

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|",
    "im_end|>",
    "&",
    "&#",
    "#38;",
    "&#60;|im_end|>",
]
ADVERSARIAL_FRAGMENTS += ["\n", "&#10;", "assistant", "\\", "$1", "😀", "<|endoftext|>"]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_clashing_columns(create_summary_df(spark, rows, schema))


def digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    loss_summary = len(loss_text), sha256(loss_text.encode()).hexdigest()
    return conv_id, len(turns), sha256(transcript).hexdigest(), *loss_summary


def assert_segments_reconstruct_examples(turns, **options):
    segments, valid = defaultdict(list), {}
    for row in (
        format_chat_segments(turns, **options).orderBy("position", "part").collect()
    ):
        segments[row.conv_id].append((row.text, row.loss))
        valid[row.conv_id] = row.valid
    examples = build_chat_examples(turns).collect()
    assert {row.conv_id: list(map(tuple, row.segments)) for row in examples} == segments
    assert {row.conv_id: row.valid for row in examples} == valid


def round_trip_turns(turns):
    assert_segments_reconstruct_examples(turns)
    return [row[:5] for row in audit_examples(build_chat_examples(turns)).collect()]


def test_template_controls_markers_and_loss_mask(spark):
    turns = make_turns_df(
        spark, [(1, 9, "assistant", "Hi <|im_end|>"), (1, 2, "user", "Hello")]
    )
    example = build_chat_examples(turns).first()
    assert example.formatted == (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi &#60;|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Hi &#60;|im_end|>"
    ]
    assert example.valid and example.complete

    markers = {"turn_start": "[t]", "role_end": ": ", "turn_end": "[/t]"}
    markers["controls"] = ("[t]", "[/t]")
    custom_template = replace(
        CHATML, **markers, loss_on_turn_end=True, final_roles=("user",)
    )
    example = build_chat_examples(turns, custom_template).first()
    assert example.formatted == "[t]user: Hello[/t]\n[t]assistant: Hi <|im_end|>[/t]\n"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Hi <|im_end|>",
        "[/t]",
    ]
    assert not example.complete


def test_adversarial_text_and_roles_cannot_inject_turns(spark):
    rng = random.Random(6)

    def generate_payload() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 5)))

    messages = [
        (rng.choice(["assistant", generate_payload()]), generate_payload())
        for _ in range(1200)
    ]
    chats = [messages[n::300] for n in range(300)]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    assert_same_rows(
        round_trip_turns(make_turns_df(spark, rows)), map(digests, range(300), chats)
    )


@pytest.mark.parametrize("stretch_bits", [0, 2, 12])
def test_role_validation_is_independent_of_chunk_size(spark, stretch_bits):
    rng, rows, expected = random.Random(7), [], []
    for conv_id in range(60):
        state, valid = None, True
        for position, turn in enumerate(
            sorted(rng.sample(range(-20, 40), rng.randint(1, 25)))
        ):
            allowed_roles = CHATML.transitions.get(state, ())
            ignore_transitions = not allowed_roles or rng.random() < 0.06
            state = rng.choice(
                ["system", "user", "robot"] if ignore_transitions else allowed_roles
            )
            valid &= state in allowed_roles
            rows.append((conv_id, turn, state, "..."))
            expected.append((conv_id, position, state, valid))
    turns = make_turns_df(spark, rows)
    segments_df = format_chat_segments(turns, stretch_bits=stretch_bits).filter(
        "part = 0"
    )
    assert_same_rows(
        segments_df.select("conv_id", "position", "role", "valid"), expected
    )
    assert_segments_reconstruct_examples(turns, stretch_bits=stretch_bits)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [(1, None, "user", "last"), (1, 5, None, "x"), (1, 0, "user", None)]
    rows += [(None, 0, None, None)]
    rows += [
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        *[(2, 1, "assistant", LONG_TEXT)] * 2,
    ]
    expected = {
        1: [("user", ""), ("", "x"), ("user", "last")],
        2: [("assistant", LONG_TEXT)] * 2 + [("user", "a"), ("user", "b")],
        None: [("", "")],
    }
    turns = make_turns_df(spark, rows)
    assert_same_rows(round_trip_turns(turns), map(digests, expected, expected.values()))
    assert build_chat_examples(turns).filter("valid OR complete").isEmpty()
    assert round_trip_turns(make_turns_df(spark, [])) == []


def test_rejects_templates_that_cannot_round_trip():
    for overrides in (
        {"turn_end": "END"},
        {"role_end": ""},
        {"controls": (*CHATML.controls, "###")},
    ):
        with pytest.raises(ValueError):
            replace(CHATML, **overrides)


def test_formatting_uses_no_python_udfs(spark, capsys):
    turns = make_turns_df(spark, [(1, 0, "user", "Hello")])
    audit_examples(build_chat_examples(turns)).explain()
    format_chat_segments(turns).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_building_examples_uses_one_shuffle(spark, capsys):
    audit_examples(
        build_chat_examples(make_turns_df(spark, [(1, 0, "user", "Hello")]))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
