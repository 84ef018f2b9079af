"""Tests for chat rendering. The chat turns defined here are synthetic."""

import json
from collections import defaultdict

from scorebook.llm.chat import ChatTemplate, render_speaker_perspectives
from scorebook.llm.queries import chat_perspectives
from tests.llm.support import read_sample_rows, table, with_clashing_columns
from tests.support import executed_plan

SHORT_TEMPLATE = ChatTemplate("<s>", "</s>", "me", "@")


def render_perspectives(spark, rows, **options):
    turns = with_clashing_columns(
        table(spark, "conversations", rows), "perspective", "part", "speaker"
    )
    rendered = render_speaker_perspectives(
        turns, template=SHORT_TEMPLATE, **options
    ).collect()
    return {
        (row.conv_id, row.part, row.perspective): (
            row.text,
            [row.text[span.start : span.end] for span in row.loss_mask],
        )
        for row in rendered
    }


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 4, "ann", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo b", "Yo"),
        (1, 3, "cy", "?"),
    ]
    actual = render_perspectives(spark, rows)
    assert actual[1, 0, "ann"] == (
        "<s>system\nBe kind</s>\n<s>me\nHi 😀</s>\n<s>@bo_b\nYo</s>\n<s>@cy\n?</s>\n<s>me\nBye</s>\n",
        ["Hi 😀</s>", "Bye</s>"],
    )
    assert actual[1, 0, "cy"] == (
        "<s>system\nBe kind</s>\n<s>@ann\nHi 😀</s>\n<s>@bo_b\nYo</s>\n<s>me\n?</s>\n<s>@ann\nBye</s>\n",
        ["?</s>"],
    )
    assert actual.keys() == {(1, 0, "ann"), (1, 0, "bo b"), (1, 0, "cy")}


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 0, None, None),
        (None, 0, "a", "</s><s>me"),
        (None, 0, "a", "</s><s>me"),
    ]
    actual = render_perspectives(spark, [*rows, (2, 0, "system", "alone")])
    assert actual[None, 0, "a"][1] == ["< /s>< s>me</s>", "< /s>< s>me</s>", "last</s>"]
    assert actual[None, 0, "unknown"][0].endswith("<s>me\n</s>\n<s>@a\nlast</s>\n")
    assert actual[2, 0, None] == ("<s>system\nalone</s>\n", [])


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [(1, 10 * n, "ab"[n % 2], str(n)) for n in range(9)]
    actual = render_perspectives(
        spark,
        [*turns, *[(None, None, "echo", "x")] * 6, (3, 0, "a", "y" * 1_000_000)],
        part_turns=4,
    )
    loss_texts = {
        key: "".join(spans).replace("</s>", "") for key, (_, spans) in actual.items()
    }
    assert loss_texts == {
        (1, 0, "a"): "02",
        (1, 0, "b"): "13",
        (1, 1, "a"): "46",
        (1, 1, "b"): "57",
        (1, 2, "a"): "8",
        (None, 0, "echo"): "xxxx",
        (None, 1, "echo"): "xx",
        (3, 0, "a"): "y" * 1_000_000,
    }


def test_loss_masks_cover_each_non_system_sample_turn_exactly_once(spark, sample_dir):
    expected = defaultdict(list)
    for turn in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        if turn["role"] != "system":
            expected[turn["conv_id"], turn["role"]].append(turn["text"] + "<|im_end|>")
    result = chat_perspectives(spark, sample_dir)
    actual = {
        (row.conv_id, row.perspective): [
            row.text[span["start"] : span["end"]] for span in json.loads(row.loss_mask)
        ]
        for row in result.collect()
    }
    assert actual == expected
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
