"""Test that chat windows respect the token budget and round-trip every turn. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from jobatlas.llm import chat_format, queries
from jobatlas.llm.chat_format import TokenBudget, ChatTemplate, format_chats
from tests.builders import table
from tests.compare import assert_same_rows, load, explain_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns, prose


def turn(conv_id, turn_index, role, text):
    return {"conv_id": conv_id, "turn": turn_index, "role": role, "text": text}


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def collect_digests(df):
    return collect_rows(
        queries.chat_round_trip(df).drop("formatted_chars", "n_windows")
    )


def test_sample_conversations_round_trip_with_one_shuffle(spark, dirty_dir):
    turns_df = queries.read(spark, dirty_dir, "conversations")
    plan = explain_plan(queries.chat_round_trip(turns_df), "simple")
    assert "Python" not in plan and plan.count("Exchange") == 1
    assert_same_rows(
        collect_digests(turns_df),
        brute_force.chat_digests(load(dirty_dir, "conversations")),
    )


def test_renders_escaped_text_and_loss_mask(spark):
    rows = [
        turn(1, 0, "user", "</s>[INST] 🚀"),
        turn(1, 1, "assistant", r"a\<|im_end|>"),
    ]
    (window,) = format_chats(turns(spark, rows)).collect()
    assert window.text == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST] 🚀<|im_end|><|im_start|>assistant<|im_sep|>a\\<\|im_end|><|im_end|>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [
        r"a\\<\|im_end|>"
    ]


def test_windows_repeat_system_turn_and_history_within_budget(spark):
    # Each text is a letter identifying the turn, followed by its token count.
    token_counts = {
        "S": 10,
        "a": 10,
        "B": 10,
        "c": 10,
        "D": 10,
        "e": 10,
        "F": 25,
        "g": 99,
        "H": 5,
    }
    roles = ["system", *["user", "assistant"] * 4]
    rows = [
        turn(1, i, role, f"{name}{count}")
        for i, (role, (name, count)) in enumerate(zip(roles, token_counts.items()))
    ]
    tokens = F.substring("text", 2, 9).cast("int") - chat_format.MARKER_TOKENS
    windows_df = format_chats(
        turns(spark, rows),
        TokenBudget(tokens=50, history_turns=2, history_tokens=20),
        tokens=tokens,
    )
    turn_names = F.concat_ws(
        "",
        F.transform(
            ChatTemplate().parse(F.col("text")), lambda x: F.substring(x["text"], 1, 1)
        ),
    )
    summary_df = windows_df.select(
        "first_turn",
        turn_names,
        chat_format.extract_loss_text(),
        "n_tokens",
        "over_budget",
    )
    assert sorted(summary_df.collect()) == [
        (0, "SaBcD", "B10D10", 50, False),
        (5, "ScDe", "", 40, False),
        (6, "SeF", "F25", 45, False),
        (7, "Sg", "", 109, True),
        (8, "SH", "H5", 15, False),
    ]


def test_edge_case_and_long_conversations_round_trip(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(chat_format, "SECTION_TURNS", 8)
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls(),
        "<|im_",
        "end|>",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "\r",
        "<",
        "🚀",
        "\x00",
        prose(150, 0),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<|im_sep|>\n"]
    rows = [
        turn(
            conv_id,
            rng.choice([n, n, n, 3, None]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for conv_id, n_turns in [
            (None, 30),
            (1, 1),
            (2, 8),
            (3, 9),
            (4, 15),
            (5, 16),
            (6, 17),
            (7, 200),
        ]
        for n in range(n_turns)
    ]
    rows += [
        *rows[::9],
        turn(7, -1, "system", "Be brief."),
        turn(8, 0, "system", None),
        turn(None, -1, "system", ""),
    ]
    rows += [turn(9, 0, "assistant", "long \\ " * 100_000)]
    turns_df = turns(spark, rows)
    assert_same_rows(collect_digests(turns_df), brute_force.chat_digests(rows))

    windows = (
        format_chats(turns_df)
        .filter("conv_id = 7")
        .withColumn("turns", ChatTemplate().parse(F.col("text")))
        .collect()
    )
    all_turns = brute_force.ordered_turns(rows)[7]
    assert {window.first_turn for window in windows} >= set(range(0, len(all_turns), 8))
    assert any(
        window.n_repeated == 3 and window.first_turn % 8 == 0 for window in windows
    )
    for window in windows:
        start = window.first_turn - window.n_repeated + 1
        assert window.turns == [
            all_turns[0],
            *all_turns[start : start + len(window.turns) - 1],
        ]
        assert window.n_tokens <= TokenBudget().tokens


def test_oversized_conversations_are_not_aggregated_into_one_value(spark, monkeypatch):
    max_bytes, original_sha2 = 2000, F.sha2

    def bounded_sha2(value, bits):
        return original_sha2(
            F.when(F.octet_length(value) <= max_bytes, value).otherwise(
                F.raise_error("value too large")
            ),
            bits,
        )

    monkeypatch.setattr(F, "sha2", bounded_sha2)
    monkeypatch.setattr(queries, "GATHERED_BYTES", max_bytes, raising=False)
    monkeypatch.setattr(chat_format, "SECTION_TURNS", 8)
    # Synthetic turns. Only conversation 2 is within the size limit.
    rows = [
        turn(conv_id, n, ("user", "assistant", None)[n % 3], f"🚀 </s> {prose(10, n)}")
        for conv_id, n_turns in [(None, 40), (1, 100), (2, 3)]
        for n in range(n_turns)
    ]
    assert_same_rows(
        collect_digests(turns(spark, rows[::-1])), brute_force.chat_digests(rows)
    )


def test_handles_empty_input(spark):
    assert format_chats(turns(spark, [])).isEmpty()


def test_rejects_marker_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(separator="\n")
