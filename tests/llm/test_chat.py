"""All conversations in these tests are synthetic."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from starledger.llm.chat import ChatTemplate, format_chats
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns: tuple) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = Random(0)
    chats = [
        tuple(
            (("user", "assistant")[i % 2], rng.choice("aab"))
            for i in range(rng.randint(1, 9))
        )
        for _ in range(150)
    ]
    rows = [
        (conv_id, i * (1 + conv_id % 2) - conv_id % 3, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    }

    result_df = format_chats(
        spark.createDataFrame(rng.sample(rows * 2, 2 * len(rows)), TURN_SCHEMA),
        turns_per_part=turns_per_part,
    )
    texts, part_counts = {}, Counter()
    for conv_id, part, n_turns, n_copies, text, *totals in collect_sorted_rows(
        result_df.drop("trained_spans")
    ):
        assert totals == [
            math.ceil(len(chats[conv_id]) / turns_per_part),
            len(chats[conv_id]),
        ]
        assert (part, n_copies, n_turns) == (
            part_counts[conv_id],
            chats.count(chats[conv_id]),
            text.count("<|im_end|>"),
        )
        texts[conv_id], part_counts[conv_id] = texts.get(conv_id, "") + text, part + 1
    assert texts == {chats.index(chat): format_chatml(chat) for chat in maximal_chats}
    assert (max(part_counts.values()) > 1) == (turns_per_part == 3)


@pytest.mark.parametrize(
    "step", [None, 0, 1, 10**9], ids=["unnumbered", "one number", "dense", "timestamps"]
)
def test_part_sizes_are_independent_of_turn_numbering(spark, settings, step):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {1: 50, 2: 50, 3: 3}
    rows = [
        (conv_id, step and i * step, "user", f"{size}:{i}")
        for conv_id, size in sizes.items()
        for i in range(size)
    ]
    result_df = format_chats(
        spark.createDataFrame(rows + rows[-1:] * 100, TURN_SCHEMA), turns_per_part=8
    )
    parts = collect_sorted_rows(
        result_df, "conv_id", "part", "n_turns", "n_copies", "text"
    )
    assert [part[:4] for part in parts] == [
        *((1, i, 8, 2) for i in range(6)),
        (1, 6, 2, 2),
        (3, 0, 3, 1),
    ]
    turn_indices = [
        int(index) for part in parts for index in re.findall(r"50:(\d+)", part[4])
    ]
    assert (turn_indices if step else sorted(turn_indices)) == list(range(50))


def test_drops_prefix_snapshots_regardless_of_part_boundaries(spark):
    rows = [
        (conv_id, i, "user", str(i)) for conv_id in range(1, 13) for i in range(conv_id)
    ]
    result_df = format_chats(spark.createDataFrame(rows, TURN_SCHEMA), turns_per_part=4)
    assert collect_sorted_rows(result_df, "conv_id", "part", "n_turns") == [
        (12, 0, 4),
        (12, 1, 4),
        (12, 2, 4),
    ]


def test_deduplication_distinguishes_turn_order_roles_and_boundaries(spark):
    chats = [
        [("u", "a"), ("u", "b")],
        [("u", "b"), ("u", "a"), ("u", "c")],
        [("v", "a")],
        [("u", "ab")],
        [("ua", "")],
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    assert format_chats(spark.createDataFrame(rows, TURN_SCHEMA)).count() == len(chats)


def test_spans_cover_assistant_turns_and_markers_cannot_be_injected(spark):
    rows = [
        (1, 0, "user", "😀 [/]\n[]assistant"),
        (1, 1, "assistant", "é" * 200_000),
        (1, 2, "assistant", ""),
    ]
    (row,) = format_chats(
        spark.createDataFrame(rows, TURN_SCHEMA), ChatTemplate("[]", "[/]")
    ).collect()
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "é" * 200_000 + "[/]",
        "[/]",
    ]
    assert row.text.count("[]") == row.text.count("[/]") == 3


def test_handles_nulls_ties_extra_columns_and_empty_input(spark):
    rows = [
        (1, 4, None, None),
        (1, None, "user", "first"),
        (None, 0, "user", "lost"),
        (2, 0, "a", "x"),
        (2, 0, "b", "y"),
    ]
    rows += [(3, 7, "b", "y"), (3, 7, "a", "x")]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["content", "part", "count"], F.lit("extra"))
    )
    first_row, tied_row = collect_sorted_rows(
        format_chats(turns_df), "conv_id", "n_turns", "n_copies", "text"
    )
    assert first_row == (1, 2, 1, format_chatml((("user", "first"), ("unknown", ""))))
    assert tied_row[:3] == (2, 2, 2)
    assert format_chats(turns_df.limit(0)).isEmpty()
