"""Tests for Smith-Waterman alignment and benchmark contamination detection on synthetic data."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanmart.llm.alignment import GAP, MATCH, MISMATCH, align
from loanmart.llm.decontamination import with_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    replace_every_nth_word,
    has_clashing_columns_intact,
    make_numbered_docs,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
ITEM, LONG_ITEM, SHORT_ITEM = (
    PROSE.words(size, "item" * size) for size in (40, 400, 5)
)
BENCHMARK = [
    *enumerate(map(" ".join, [ITEM, LONG_ITEM, SHORT_ITEM, ITEM])),
    (7, None),
    (8, "the of"),
    (None, "an item without any id"),
]
LEAKS = {
    "exact": ITEM,
    "restyled": [f"“{word.upper()}”,\n" for word in ITEM],
    "words changed": replace_every_nth_word(ITEM, 5, first=2),
    "words dropped": [word for pos, word in enumerate(ITEM) if pos % 6 != 3],
    "words added": [
        f"{word} indeed" if pos % 6 == 3 else word for pos, word in enumerate(ITEM)
    ],
    "halves swapped": ITEM[20:] + ITEM[:20],
    "part of a long item": LONG_ITEM[100:130],
    "short item": SHORT_ITEM,
    "nameless item": ["An item without any id."],
    "two items": LONG_ITEM[:50] + ITEM,
}
CLEAN = {
    "unrelated": [],
    "a phrase": ITEM[:6],
    "the same words backwards": ITEM[::-1],
    "most of a short item": SHORT_ITEM[:4],
}


def embed_in_prose(words: list[str], seed: object, before: int = 100) -> str:
    return " ".join(
        [*PROSE.words(before, seed), *words, "so", *PROSE.words(50, (seed, "after"))]
    )


def reference_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = scores[row, column] + (
            MATCH if item[row] == passage[column] else -MISMATCH
        )
        gap = max(scores[row, column + 1], scores[row + 1, column]) - GAP
        scores[row + 1, column + 1] = max(diagonal, gap, 0)
    return scores.max()


@given(*[st.lists(st.integers(0, 3), max_size=15)] * 2)
def test_align_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage)) or (0, 0, 0)
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        (name, embed_in_prose(words, name)) for name, words in (LEAKS | CLEAN).items()
    ]
    rows += [
        ("widespread", embed_in_prose(replace_every_nth_word(LONG_ITEM[300:], 4), seed))
        for seed in range(100)
    ]
    rows += [("far down", embed_in_prose(ITEM, 0, before=200_000)), *rows[:1] * 2]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(table(spark, rows, "name string, text string"))
    flagged_df = with_contamination(
        docs_df, with_clashing_columns(table(spark, BENCHMARK, ITEMS_SCHEMA))
    )
    assert flagged_df.count() == len(rows)
    return flagged_df.collect()


def test_flags_edited_copies_but_not_clean_documents(found):
    assert {(row.name, row.contaminated) for row in found} == {
        *((name, True) for name in [*LEAKS, "widespread", "far down"]),
        *((name, False) for name in [*CLEAN, None]),
    }
    assert has_clashing_columns_intact(found)


def test_best_match_reports_item_id_score_and_word_span(found):
    best_matches = {row.name: tuple(row[-5:]) for row in found}
    assert best_matches["exact"] == best_matches["restyled"] == (1, 0, 1.0, 100, 140)
    assert best_matches["far down"] == (1, 0, 1.0, 200_000, 200_040)
    assert best_matches["words changed"] == (1, 0, (32 - 8 / 2) / 40, 100, 140)
    assert best_matches["two items"] == (2, 0, 1.0, 150, 190)
    assert best_matches["unrelated"] == (0, None, None, None, None)


def test_detects_excerpts_of_very_long_item(spark):
    item = PROSE.words(30_000, "book")
    excerpts = [item, *(item[start : start + 15] for start in (0, 376, 505, 29_985))]
    docs_df = make_numbered_docs(
        spark, (embed_in_prose(words, seed) for seed, words in enumerate(excerpts))
    )
    actual = with_contamination(
        docs_df, table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    ).collect()
    assert [(row.n_items, row.item_id) for row in actual] == [(1, 1)] * len(excerpts)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        with_contamination(
            make_numbered_docs(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    flagged_df = with_contamination(
        make_numbered_docs(spark, [" ".join(ITEM)]), table(spark, [], ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False]
