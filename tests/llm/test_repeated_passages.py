"""Tests for suffix arrays and repeated-passage removal against brute-force references."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmart.llm.repeated_passages import with_repeats_removed
from loanmart.llm.suffix_arrays import (
    build_lcp_array,
    build_suffix_array,
    texts_to_symbols,
)
from loanmart.sources.scratch import materialize
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    has_clashing_columns_intact,
    make_numbered_docs,
    table,
    with_clashing_columns,
)

PATTERNS = st.text("ab\0ÿ", max_size=9)


def reference_passage_removal(
    texts: list[str | None], window: int
) -> dict[str | None, tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + window] for data in encoded for pos in range(len(data))
    )
    results = {}
    for text, data in zip(texts, encoded):
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if window_counts[data[pos : pos + window]] > 1:
                removed_mask[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[text] = list(zip(boundaries[0::2], boundaries[1::2])), kept_bytes
    return results


def assert_matches_reference(
    actual: list, input_rows: list[tuple], window: int
) -> None:
    expected = reference_passage_removal([text for _, text in input_rows], window)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(input_rows)
    for row in actual:
        assert (row.removed, row.kept) == expected[row.text]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(PATTERNS, st.integers(1, 40)), min_size=1, max_size=5))
def test_suffix_and_lcp_arrays_match_naive_sort(repeats):
    symbols, _ = texts_to_symbols(
        [text.encode("latin-1") * count for text, count in repeats]
    )
    suffixes = [symbols[pos:].tolist() for pos in range(len(symbols))]
    suffix_array = build_suffix_array(symbols)
    ordered = [suffixes[pos] for pos in suffix_array]
    assert ordered == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *ordered], ordered)
    ]
    assert build_lcp_array(symbols, suffix_array).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(16, 60), (17, 100_000), (50, 300)]
)
def test_removes_repeats_within_and_across_shards(spark, window, shard_bytes):
    rng = random.Random(window)
    fragments = [PROSE.text(rng.randint(1, 12), seed) for seed in range(12)] + [
        "ab" * 9,
        "é" * 20,
    ]
    texts = [
        "".join(rng.choices(fragments, k=4))[rng.randint(0, 40) :] for _ in range(40)
    ]
    texts += ["".join(rng.choices("ab", k=200)) for _ in range(5)]
    texts += [
        f"{PROSE.text(2, n)} {fragments[0]} {PROSE.text(2, -n)}" for n in range(60)
    ]
    actual = with_repeats_removed(
        make_numbered_docs(spark, texts), window, shard_bytes=shard_bytes
    ).collect()
    assert_matches_reference(actual, list(enumerate(texts)), window)


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    first, second, third, fourth = (PROSE.text(100, seed) for seed in range(4))
    long_text = PROSE.text(60_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{first[:399]}{delimiter}{second[:400]}{delimiter}"
            for delimiter in "<>"
        ),
        third[:200],
        third[200:400],
        third[:400],
        "x" * 400,
        "y" * 401,
        "z" * 700_000,
        f"{long_text}|{long_text[65_300:66_000]}",
    ]
    rows = [
        *enumerate(texts),
        (99, fourth),
        (99, fourth),
        (99, first[::-1]),
        (None, second),
    ]
    actual = with_repeats_removed(with_clashing_columns(table(spark, rows))).collect()
    assert_matches_reference(actual, rows, 400)
    removed_spans = {row.text: row.removed for row in actual}
    assert [removed_spans[text] for text in texts[-8:-2]] == [
        [(401, 801)],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]
    assert has_clashing_columns_intact(actual)


def test_whole_characters_shrinks_spans_to_utf8_boundaries(spark):
    docs_df = make_numbered_docs(spark, ["é0123456789abcdefä", "©0123456789abcdefö"])
    byte_aligned = with_repeats_removed(docs_df, 16).collect()
    assert {row.kept for row in byte_aligned} == {b"\xc3\xa4", b"\xc2\xb6"}
    char_aligned = with_repeats_removed(docs_df, 16, whole_characters=True).collect()
    assert {row.kept.decode() for row in char_aligned} == {"éä", "©ö"}


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(make_numbered_docs(spark, [])).collect() == []


def test_plan_reuses_exchange_and_evaluates_udf_once_with_extra_columns(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = materialize(
        with_clashing_columns(
            make_numbered_docs(spark, [PROSE.text(99, 0)] * 2 + ["own"])
        )
    )
    non_empty_df = with_repeats_removed(docs_df).filter("length(kept) > 0")
    assert [row.kept for row in non_empty_df.collect()] == [b"own"]
    plan = get_physical_plan(non_empty_df)
    assert plan.count("ReusedExchange") == plan.count("ArrowEvalPython") == 1
