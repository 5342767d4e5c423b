"""Format conversations as length-limited training windows with a loss mask.

Window boundaries are computed from prefix sums of token counts and always fall between turns. Every window
starts with the conversation's system turn and a short history, both excluded from the loss, so each reply
is trained on once.

Only built-in Spark expressions are used, and the turns of normal-length conversations are shuffled once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.arrays import let, places
from jobatlas.llm.expressions import extract_matches, text_or_empty
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"

# Longer conversations are split into sections of this many turns, which separate tasks can process.
SECTION_TURNS = 1024

# Per-turn token overhead for the three markers and the role.
MARKER_TOKENS = 4

# Token counts are estimated from letter sequences, groups of up to three digits, and other non-whitespace characters.
TOKEN = r"[\p{L}\p{M}]+|\p{N}{1,3}|\S"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opener``, role, ``separator``, text, ``closer``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    these three markers and of ``other_controls``. Escaping is lossless and prevents text from injecting a turn.
    """

    opener: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closer: str = "<|im_end|>"
    other_controls: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls()):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    def controls(self) -> tuple[str, ...]:
        return self.opener, self.separator, self.closer, *self.other_controls

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)\\|(?={'|'.join(map(re.escape, self.controls()))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def head(self, role: Column) -> Column:
        return F.concat(F.lit(self.opener), self.escape(role), F.lit(self.separator))

    def parse(self, text: Column) -> Column:
        """Parse formatted text into an array of turn structs with ``role`` and ``text`` fields."""

        def parse_turn(content: Column) -> Column:
            parts = F.split(content, re.escape(self.separator), 2)
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            extract_matches(
                text, f"(?s){re.escape(self.opener)}(.*?){re.escape(self.closer)}", 1
            ),
            parse_turn,
        )


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: ``tokens`` in total, with history capped at ``history_turns`` and ``history_tokens``."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384


def format_chats(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split the conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) into training windows.

    Each window has ``conv_id``, ``first_turn`` (the 0-based index of its first new turn), ``n_repeated`` (the
    number of context turns before it), ``text``, ``n_tokens``, and ``loss_spans`` (the ``start`` and ``end``
    code point offsets of each new assistant text). ``tokens`` supplies each text's token count, for example
    from a column populated by a tokenizer; by default the count is estimated.

    Turns are never truncated: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then
    by role and text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Empty input produces no windows. Other columns are ignored.
    """
    text = text_or_empty("text")
    n_tokens = (
        F.coalesce(
            F.regexp_count(text, F.lit(TOKEN)) if tokens is None else tokens, F.lit(0)
        )
        + MARKER_TOKENS
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text.alias("text"),
        n_tokens.cast("long").alias("tokens"),
    )
    return (
        _split_into_sections(turns_df.select("conv_id", turn.alias("turn")), budget)
        .withColumn("sums", _prefix_sums(F.col("turns.tokens")))
        .withColumn("n_pinned", (F.col("turns")[0]["role"] == SYSTEM).cast("int"))
        .withColumn("spans", _window_spans(budget))
        .select(
            "conv_id",
            F.inline(
                F.transform(
                    "spans", lambda span, index: _render_window(span, index, template)
                )
            ),
        )
        .withColumn("over_budget", F.col("n_tokens") > budget.tokens)
    )


def extract_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a window's turns, excluding those repeated as context."""
    return F.filter(
        template.parse(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Concatenate the unescaped text covered by a window's ``loss_spans``."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    return F.concat_ws("", F.transform("loss_spans", extract_span_text))


def _split_into_sections(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per conversation section, with its sorted ``turns``.

    The first ``n_borrowed`` turns are context from before the section. ``place`` is the index of the next turn
    within the conversation.
    """
    df = df.withColumn("conversation", F.struct("conv_id"))
    hot_keys_df = materialize(
        df.groupBy("conversation")
        .count()
        .filter(F.col("count") > SECTION_TURNS)
        .drop("count")
    )
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")

    def group_by_conversation(short_df: DataFrame) -> DataFrame:
        return (
            short_df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumns({"place": F.lit(0), "n_borrowed": F.lit(0)})
        )

    if hot_keys_df.isEmpty():
        return group_by_conversation(df)
    indexed_df = materialize(
        skew.with_preceding_aggregate(
            skew.salted_join(df, hot_keys_df, ["conversation"], ["turn"], "left_semi"),
            "index",
            F.sum,
            F.lit(1),
            ["conversation"],
            ["turn"],
        ).fillna(0, "index")
    )
    section_ids = F.expr(
        f"sequence(index div {SECTION_TURNS}, (index + {budget.history_turns}) div {SECTION_TURNS})"
    )
    is_pinned = (F.col("index") == 0) & (F.col("turn.role") == SYSTEM)
    sections_df = indexed_df.filter(F.col("index") % SECTION_TURNS == 0).select(
        "conversation", section_ids[0].alias("section")
    )
    assigned_df = indexed_df.filter(~is_pinned).withColumn(
        "section", F.explode(section_ids)
    )
    assigned_df = assigned_df.unionByName(
        skew.salted_join(
            sections_df, indexed_df.filter(is_pinned), ["conversation"], ["section"]
        )
    )
    return (
        assigned_df.withColumn("place", F.col("section") * SECTION_TURNS)
        .groupBy("conv_id", "place")
        .agg(
            sorted_turns,
            F.count_if(F.col("index") < F.col("place")).cast("int").alias("n_borrowed"),
        )
        .filter(F.col("n_borrowed") < F.size("turns"))
        .unionByName(
            group_by_conversation(
                skew.salted_join(
                    df, hot_keys_df, ["conversation"], ["turn"], "left_anti"
                )
            )
        )
    )


def _prefix_sums(numbers: Column) -> Column:
    """Return an array whose element ``i`` is the sum of the first ``i`` numbers."""
    initial = F.array(F.lit(0).cast("long"))
    return F.aggregate(
        numbers,
        initial,
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def _window_spans(budget: TokenBudget) -> Column:
    """Compute where each window of a section begins its history (``history``) and its new turns (``start``)."""
    prefix_sums = F.col("sums")
    n_pinned = F.col("n_pinned")
    n_context = F.col("n_borrowed")

    def fits_budget(first: Column, last: Column) -> Column:
        return (
            prefix_sums[n_pinned] + prefix_sums[last + 1] - prefix_sums[first]
            <= budget.tokens
        )

    def open_window(start: Column) -> Column:
        def is_valid_history_start(first: Column) -> Column:
            in_budget = (
                prefix_sums[start] - prefix_sums[first] <= budget.history_tokens
            ) & fits_budget(first, start)
            return F.when(first >= n_pinned, in_budget)

        earliest_start = F.array_min(
            F.filter(
                F.sequence(start - budget.history_turns, start), is_valid_history_start
            )
        )
        history_start = F.coalesce(earliest_start, F.greatest(start, n_pinned))
        return F.array(F.struct(history_start.alias("history"), start.alias("start")))

    def add_turn(spans: Column, index: Column) -> Column:
        follows_system_turn = index == n_pinned
        in_current_window = follows_system_turn | fits_budget(
            F.element_at(spans, -1)["history"], index
        )
        return F.when(in_current_window, spans).otherwise(
            F.concat(spans, open_window(index))
        )

    remaining_indices = F.transform(
        places(F.size("turns") - n_context - 1), lambda offset: n_context + offset
    )
    return F.aggregate(remaining_indices, open_window(n_context), add_turn)


def _render_window(span: Column, index: Column, template: ChatTemplate) -> Column:
    """Render the span at ``index`` of a section. It ends where the next span starts, or at the end of the section."""
    prefix_sums = F.col("sums")
    n_pinned = F.col("n_pinned")
    end = F.coalesce(F.get("spans", index + 1)["start"], F.size("turns"))
    window_turns = F.concat(
        F.slice("turns", 1, n_pinned),
        F.slice("turns", span["history"] + 1, end - span["history"]),
    )
    n_repeated = n_pinned + span["start"] - span["history"]

    def render_turn(turn: Column, position: Column) -> Column:
        header = template.head(turn["role"])
        return F.struct(
            F.concat(
                header, template.escape(turn["text"]), F.lit(template.closer)
            ).alias("text"),
            F.when(
                (turn["role"] == ASSISTANT) & (position >= n_repeated), F.length(header)
            ).alias("loss_from"),
        )

    def build_record(rendered_turns: Column, offsets: Column) -> Column:
        def get_loss_span(turn: Column, position: Column) -> Column:
            start = offsets[position] + turn["loss_from"]
            stop = offsets[position + 1] - len(template.closer)
            return F.when(
                start.isNotNull(), F.struct(start.alias("start"), stop.alias("end"))
            )

        return F.struct(
            (F.col("place") + span["start"] - F.col("n_borrowed"))
            .cast("long")
            .alias("first_turn"),
            n_repeated.alias("n_repeated"),
            F.concat_ws("", rendered_turns["text"]).alias("text"),
            F.array_compact(F.transform(rendered_turns, get_loss_span)).alias(
                "loss_spans"
            ),
            (
                prefix_sums[n_pinned] + prefix_sums[end] - prefix_sums[span["history"]]
            ).alias("n_tokens"),
        )

    def assemble_window(rendered_turns: Column) -> Column:
        lengths = F.transform(rendered_turns, lambda turn: F.length(turn["text"]))
        return let(
            _prefix_sums(lengths), lambda offsets: build_record(rendered_turns, offsets)
        )

    return let(F.transform(window_turns, render_turn), assemble_window)
