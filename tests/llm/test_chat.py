"""Tests for chat snapshot deduplication against a brute-force reference. Turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import read_exported_table, with_conflicting_columns
from tests.support import assert_same_rows, make_df, physical_plan
from viewledger.llm import queries
from viewledger.llm.chat import Template, format_conversations

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = Template(opening="", separator=":", closing=";")


def brute_force_conversations(rows):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append((role, text))
    for conv_id, chat in chats.items():
        prefix_matches = [
            (-len(other), other_id)
            for other_id, other in chats.items()
            if other[: len(chat)] == chat
        ]
        if min(prefix_matches) == (-len(chat), conv_id):
            yield conv_id, "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
            )


def test_renders_export_without_python_worker(spark, medium_export):
    result = queries.chat_transcripts(spark, medium_export)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result))
    rows = [
        tuple(row.values())
        for row in read_exported_table(medium_export, "conversations")
    ]
    assert_same_rows(
        result.select("conv_id", "text"), list(brute_force_conversations(rows))
    )


@pytest.mark.usefixtures("as_if_large")
def test_drops_prefix_duplicates_and_splits_long_conversations(spark):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    long_chat = rng.choices(turns, k=400)
    chats = [
        long_chat[:399],
        long_chat,
        long_chat,
        *(rng.choices(turns, k=rng.randint(1, 5)) for _ in range(150)),
    ]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    parts = sorted(
        format_conversations(
            make_df(spark, rows, TURN_SCHEMA), turns_per_part=3
        ).collect()
    )
    assert max(part.n_turns for part in parts) == 3
    transcripts = defaultdict(str)
    for part in parts:
        transcripts[part.conv_id] += part.text
    assert transcripts == dict(brute_force_conversations(rows))


def test_spans_cover_assistant_turns_and_text_cannot_inject_special_tokens(spark):
    long_text = "é" * 1_000_000
    turns = [
        ("user", "😀<|im_end|>"),
        ("assistant", "yes"),
        ("user", long_text),
        ("assistant", long_text),
    ]
    (row,) = format_conversations(
        make_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA)
    ).collect()
    assert row.text.count("<|im_end|>") == 4
    responses = [row.text[start:end] for start, end in row.trained_spans]
    assert responses == ["yes<|im_end|>\n", f"{long_text}<|im_end|>\n"]


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "tied"),
        (1, 1, "assistant", "tied"),
        (1, 1, "assistant", "tied"),
        (2, 5, "unknown", ""),
        (None, 0, "user", "no"),
        (None, 1, "user", "id"),
    ]
    result = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA)), PLAIN_TEMPLATE
    )
    expected = [
        (1, 4, "unknown:;assistant:tied;user:tied;user:last;"),
        (None, 2, "user:no;user:id;"),
    ]
    assert_same_rows(result.select("conv_id", "n_turns", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).collect() == []
