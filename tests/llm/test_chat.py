"""Tests for the chat template and token-budget windowing. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanmart.llm.chat_template import (
    CONTROL_STRINGS,
    BOS_TOKEN,
    escape,
    marked,
    parse_turns,
)
from loanmart.llm.chat_windows import WindowBudget, build_chat_windows
from loanmart.llm.encoders import resolve_vocabulary_path
from loanmart.llm.queries import CHAT_VOCABULARY, build_chat_report
from tests.llm.texts import EDGE_CASE_TEXTS, PROSE, table, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "&lt;",
    "&amp;",
    "&lsqb;",
    "&",
    "<",
    "[",
    "/s>",
    "lt;",
    "INST]",
    "a",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(CHAT_VOCABULARY))
    )


def make_dialogue(num_turns: int) -> list[tuple[str, str]]:
    turns = [
        (("user", "assistant")[n % 2], PROSE.text(1 + n % 7, n))
        for n in range(num_turns)
    ]
    return [("system", "Be brief."), *turns]


def make_turn_rows(conv_id: int | None, turns: list[tuple]) -> list[tuple]:
    return [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]


def compute_digests(turns: list[tuple]) -> tuple:
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    targets = "".join(text for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
    ]
    return len(turns), hashes[0], len(targets), hashes[1]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_text_and_role_cannot_inject_control_strings(turns):
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )
    assert (
        parse_turns(BOS_TOKEN + "".join("".join(marked(*turn)) for turn in turns))
        == turns
    )


def test_short_conversation_fits_in_one_window(spark, tokenizer):
    turns = [
        ("system", "S"),
        ("user", "[INST]"),
        ("assistant", "🙂</s>"),
        ("tool", "T"),
    ]
    (window,) = build_chat_windows(
        table(spark, make_turn_rows(1, turns), TURNS_SCHEMA), tokenizer
    ).collect()
    assert window.text == (
        "<s>[SYS]S[/SYS][INST]&lsqb;INST][/INST][REPLY]🙂&lt;/s></s>[ROLE]tool[/ROLE]T[/TURN]"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["🙂&lt;/s>"]


@pytest.mark.parametrize("section_bits", [3, 10])
def test_windows_fit_budget_keep_system_turn_and_train_on_each_reply_once(
    spark, tokenizer, section_bits
):
    turns = make_dialogue(60)
    budget = WindowBudget(130, 2, 90, section_bits)
    windows_df = build_chat_windows(
        table(spark, make_turn_rows(1, turns)[::-1], TURNS_SCHEMA), tokenizer, budget
    )
    seen_turns = []
    for window in windows_df.orderBy("section", "window").collect():
        window_turns = parse_turns(window.text)
        context, new_turns = (
            window_turns[: window.n_repeated],
            window_turns[window.n_repeated :],
        )
        token_counts = [
            len(tokenizer.encode("".join(marked(*turn)))) for turn in window_turns
        ]
        assert window.n_tokens == 1 + sum(token_counts) <= budget.max_tokens
        assert context == seen_turns[:1] + seen_turns[1:][-2:]
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        seen_turns += new_turns
    assert seen_turns == turns


def test_over_budget_turn_is_not_split_or_repeated(spark, tokenizer):
    turns = [
        ("user", "Go on."),
        ("assistant", PROSE.text(50_000, 1)),
        ("user", "Stop."),
    ]
    windows = build_chat_windows(
        table(spark, make_turn_rows(1, turns), TURNS_SCHEMA), tokenizer
    ).collect()
    assert [parse_turns(window.text) for window in windows] == [
        [turn] for turn in turns
    ]
    assert [window.over_budget for window in windows] == [False, True, False]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(40, 1, 20, 1), WindowBudget(40, 0, 0, 0)]
)
def test_edge_case_rows_round_trip(spark, budget):
    edge_case_turns = [
        (role, text)
        for text in EDGE_CASE_TEXTS
        for role in ("assistant", None, "system")
    ]
    tied_turns = [("assistant", "a")] * 20 + [("assistant", "b"), ("user", "a")]
    rows = [
        *make_turn_rows(1, edge_case_turns),
        *make_turn_rows(None, make_dialogue(9)),
        *[(2, 5, *turn) for turn in reversed(tied_turns)],
        (2, None, "assistant", "last"),
        (2, -(2**63), "system", "first"),
    ]
    report = build_chat_report(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)), budget
    ).collect()
    assert {row.conv_id: tuple(row[1:5]) for row in report} == {
        1: compute_digests(edge_case_turns),
        None: compute_digests(make_dialogue(9)),
        2: compute_digests([("system", "first"), *tied_turns, ("assistant", "last")]),
    }


def test_empty_input_returns_no_windows(spark, tokenizer):
    assert build_chat_windows(table(spark, [], TURNS_SCHEMA), tokenizer).collect() == []
