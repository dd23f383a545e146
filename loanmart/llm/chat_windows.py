"""Split conversations into training windows that fit a token budget."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, struct
from sentencepiece import SentencePieceProcessor

from loanmart.frames import union_by_name
from loanmart.llm.batches import chunk_by_weight, map_records
from loanmart.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    SYSTEM,
    FormattedTurn,
    marked,
)
from loanmart.llm.columns import clean_text_col

_MAX_TURN_INDEX = (1 << 63) - 1
# How a section uses a turn: as the retained system turn, as history, or as one of its own turns.
# Rows within a section are sorted in this order.
_RETAINED, _HISTORY, _OWN = range(3)
_WINDOW_SCHEMA = (
    "section long, window int, text string, n_tokens long, n_turns int, n_repeated int, "
    "loss_spans array<struct<start: int, end: int>>, over_budget boolean"
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on window size and on the conversation history repeated in each window."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    # Each range of 2^section_bits turn numbers forms a section, which is formatted independently.
    section_bits: int = 10


class _Turn(NamedTuple):
    number: int
    role: str
    pieces: FormattedTurn
    tokens: int


def build_chat_windows(
    turns_df: DataFrame,
    tokenizer: SentencePieceProcessor,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per window.

    A window's `text` starts with `n_repeated` context turns: the conversation's first system turn,
    if it precedes the window, and as many recent turns as the budget allows. New turns are then
    appended while they fit, based on prefix sums of their token counts. Every turn is new in
    exactly one window. `loss_spans` holds the `[start, end)` character offsets of new assistant
    messages only, so no response is a training target twice. `n_tokens` is the sum of the per-turn
    token counts, including template markers, plus one for the BOS token.

    Windows are ordered by `section` and `window`. Sections distribute very long conversations
    across tasks, and each receives the context it needs from the previous section.

    Turns are never truncated: an oversized turn gets a window flagged `over_budget`. A null text
    or role is treated as empty, null turn numbers sort last, and null ids form one conversation.
    Ties on turn number are ordered by role and text, and duplicate rows are kept as separate
    turns. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= budget.history_turns <= 1 << budget.section_bits:
        raise ValueError("the history must fit into a section")
    turn_index = coalesce(turns_df["turn"].cast("long"), lit(_MAX_TURN_INDEX))
    base_df = turns_df.select(
        "conv_id",
        shiftright(turn_index, budget.section_bits).alias("section"),
        lit(_OWN).alias("use"),
        turn_index.alias("turn"),
        clean_text_col(turns_df, "role").alias("role"),
        clean_text_col(turns_df, "text").alias("text"),
    )
    sections_df = (
        union_by_name(
            [
                base_df,
                _carry_history_forward(base_df, budget),
                _replicate_system_turn(base_df),
            ]
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(*base_df.columns)
    )
    output_schema = (
        f"conv_id {base_df.schema['conv_id'].dataType.simpleString()}, {_WINDOW_SCHEMA}"
    )
    return map_records(
        sections_df, partial(_format_sections, tokenizer, budget), output_schema
    )


def _carry_history_forward(df: DataFrame, budget: WindowBudget) -> DataFrame:
    section_size = 1 << budget.section_bits
    tail_df = df.filter(
        pmod("turn", lit(section_size)) >= section_size - budget.history_turns
    )
    return tail_df.withColumns({"section": col("section") + 1, "use": lit(_HISTORY)})


def _replicate_system_turn(df: DataFrame) -> DataFrame:
    first = F.min(struct("section", "turn", "role", "text")).alias("first")
    system_df = (
        df.filter(col("role") == SYSTEM).groupBy(col("conv_id").alias("of")).agg(first)
    )
    is_same_conversation = col("conv_id").eqNullSafe(col("of"))
    join_condition = is_same_conversation & (col("section") > col("first.section"))
    joined_df = (
        df.select("conv_id", "section").distinct().join(system_df, join_condition)
    )
    use_col = lit(_RETAINED).alias("use")
    return joined_df.select(
        "conv_id", "section", use_col, "first.turn", "first.role", "first.text"
    )


def _format_sections(
    tokenizer: SentencePieceProcessor, budget: WindowBudget, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for key, section_rows in groupby(rows, lambda row: (row.conv_id, row.section)):
        for index, (context, new_turns) in enumerate(
            _split_section_into_windows(section_rows, tokenizer, budget)
        ):
            yield *key, index, *_format_window(context, new_turns, budget)


def _split_section_into_windows(
    rows: Iterable[tuple], tokenizer: SentencePieceProcessor, budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and the new turns of each window."""
    system_turn, turns = None, []
    # A section can only exceed one chunk if it has duplicate turn numbers.
    for chunk in chunk_by_weight(rows, 4 << budget.section_bits):
        turns = turns[len(turns) - budget.history_turns :]
        start = len(turns) + sum(row.use == _HISTORY for row in chunk)
        for row in chunk:
            pieces = marked(row.role, row.text)
            turn = _Turn(
                row.turn, row.role, pieces, len(tokenizer.encode("".join(pieces)))
            )
            if row.use == _RETAINED:
                system_turn = turn
            else:
                turns.append(turn)

        prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
        while start < len(turns):
            retained = [system_turn] if system_turn else []
            remaining_tokens = budget.max_tokens - _tokens(retained)
            history_budget = min(
                budget.history_tokens, remaining_tokens - turns[start].tokens
            )
            earliest = max(start - budget.history_turns, 0)
            history_start = bisect_left(
                prefix_sums, prefix_sums[start] - history_budget, earliest, start
            )
            context = retained + [
                turn for turn in turns[history_start:start] if turn != system_turn
            ]
            remaining_tokens = budget.max_tokens - _tokens(context)
            end = max(
                bisect_right(prefix_sums, prefix_sums[start] + remaining_tokens) - 1,
                start + 1,
            )
            yield context, turns[start:end]
            system_turn = system_turn or next(
                (t for t in turns[start:end] if t.role == SYSTEM), None
            )
            start = end


def _tokens(turns: Sequence[_Turn]) -> int:
    return 1 + sum(turn.tokens for turn in turns)


def _format_window(
    context: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> tuple:
    turns = context + new_turns
    pieces = [BOS_TOKEN, *(piece for turn in turns for piece in turn.pieces)]
    end_offsets = list(accumulate(map(len, pieces)))
    spans = list(zip(end_offsets[1::3], end_offsets[2::3]))[len(context) :]
    loss_spans = [
        span
        for span, turn in zip(spans, new_turns, strict=True)
        if turn.role == ASSISTANT
    ]
    n_tokens = _tokens(turns)
    return (
        "".join(pieces),
        n_tokens,
        len(turns),
        len(context),
        loss_spans,
        n_tokens > budget.max_tokens,
    )
