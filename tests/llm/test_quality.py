"""Tests for quality rules: counts against a Python reference, and filtering of synthetic junk."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from loanmart.llm.quality import (
    WORD_PATTERN,
    jensen_shannon_distance,
    build_language_references,
    with_quality,
)
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    PROSE,
    has_clashing_columns_intact,
    table,
    with_clashing_columns,
)

SCHEMA = "name string, text string, lang string"
CLEAN = [
    ("clean", LANGUAGES[text_lang].text(60 + 9 * seed, seed), lang_label)
    for text_lang, lang_label in [("en", "en"), ("xx", "xx"), ("es", None)]
    for seed in range(30)
]
WORDS = PROSE.words(300, "junk")
JUNK = {
    "shouting": "!! ".join(WORDS).upper(),
    "symbols": "$$$ ".join(WORDS),
    "numbers": " ".join(f"{word} {pos * 7919}" for pos, word in enumerate(WORDS)),
    "keywords": " ".join(word for word in WORDS if len(word) > 4),
    "other language": LANGUAGES["es"].text(300, 1),
    "looping": " ".join(WORDS[:20] * 15),
    "short": PROSE.text(49, 1),
}


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(table(spark, CLEAN, SCHEMA))


def test_counts_match_reference_for_edge_case_and_long_texts(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b\nc",
        "ab c d a bc d",
        "same\nsame\n \n \nsame\r\n\n\nsame",
        PROSE.text(100_000, 2),
        "la " * 100_000,
    ]
    docs_df = table(spark, [(None, text, "en") for text in texts * 2], SCHEMA)
    scored_df = with_quality(with_clashing_columns(docs_df), references=references)
    actual = scored_df.collect()
    assert Counter(row.text for row in actual) == Counter(texts * 2)
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(row.text or "")
        assert row.base_failed == (not row.kept) == (row.text != texts[-2])
    assert has_clashing_columns_intact(actual)
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange hash" not in get_physical_plan(scored_df)


def test_rejects_junk_and_keeps_prose_when_junk_is_heavily_duplicated(spark):
    junk_rows = [(name, text, "en") for name, text in JUNK.items()]
    scored_df = with_quality(
        table(spark, CLEAN + junk_rows + junk_rows[:1] * 18, SCHEMA)
    )
    assert set(scored_df.select("name", "kept").collect()) == {
        ("clean", True),
        *((name, False) for name in JUNK),
    }


def test_only_base_rule_thresholds_apply_without_language_reference(spark, references):
    unique_words = [f"w{i}" for i in range(60)]
    texts = {
        "49 words": unique_words[:49],
        "50 words": unique_words[:50],
        "half repeated": unique_words[:45] + unique_words[:15],
        "over half repeated": unique_words[:44] + unique_words[:15],
    }
    docs_df = table(
        spark, [(name, " ".join(words), "new") for name, words in texts.items()], SCHEMA
    )
    actual = with_quality(docs_df, references=references).collect()
    assert {row.name for row in actual if row.kept} == {"50 words", "half repeated"}
    assert {(row.character_distance, row.word_distance) for row in actual} == {
        (None, None)
    }


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 1], [5, 5]), ([3, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert distances[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert distances[3] is None


def test_empty_input_returns_no_rows(spark):
    assert with_quality(table(spark, [], SCHEMA)).collect() == []
