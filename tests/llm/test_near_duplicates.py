"""Tests for ProbMinHash and near-duplicate clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanmart.llm.near_duplicates import (
    SimilarityConfig,
    with_duplicate_clusters,
    drop_near_duplicates,
)
from loanmart.llm.prob_minhash import (
    probability_jaccard,
    extract_shingles,
    compute_signatures,
)
from tests.comparison import get_physical_plan
from tests.costs import measured
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    replace_every_nth_word,
    has_clashing_columns_intact,
    make_numbered_docs,
    table,
    with_clashing_columns,
)


def reference_similarity(first: str, second: str, shingle_size: int) -> float:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(zip(*(words[i:] for i in range(shingle_size)))) or Counter(
            [tuple(words)]
        )

    x = count_shingles(first)
    y = count_shingles(second)
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingles = extract_shingles(pa.array(texts), 5)
    cluster_ids = np.arange(len(texts))
    for pair in combinations(range(len(texts)), 2):
        if probability_jaccard(*(shingles[i] for i in pair)) >= 0.8 - 1e-9:
            min_id, max_id = sorted(cluster_ids[list(pair)])
            cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids.tolist()


def make_borderline_corpus() -> list[str]:
    """Build mutated, sliding-window and templated texts that straddle the similarity threshold."""
    rng = random.Random(1)
    base_words = PROSE.words(200, "family")
    variants = [
        [f"new{variant_id}" if rng.random() < 0.015 else word for word in base_words]
        for variant_id in range(70)
    ]
    source_words = PROSE.words(400, "chain")
    windows = [source_words[start : start + 150] for start in range(0, 240, 12)]
    template = PROSE.words(120, "template")
    templated = [template + PROSE.words(20 + seed % 30, seed) for seed in range(40)]
    near_duplicates = [[*words, "more"] for words in templated[:10]]
    return [
        " ".join(words)
        for words in variants
        + windows
        + templated
        + near_duplicates
        + variants[:1] * 60
    ]


@given(
    *[st.lists(st.sampled_from(["a", "A", "b", "c\n"]), max_size=14).map(" ".join)] * 2
)
def test_probability_jaccard_matches_reference(first, second):
    actual = probability_jaccard(*extract_shingles(pa.array([first, second]), 2))
    assert actual == pytest.approx(reference_similarity(first, second, 2))


@pytest.mark.parametrize(
    "texts",
    [
        ("a b", "a c"),
        ("a a a a a a a a b c", "a b c"),
        (PROSE.text(9000, 1), PROSE.text(5000, 1) + PROSE.text(900, 2)),
    ],
    ids=["short", "weighted", "long"],
)
def test_signature_collision_rate_approximates_similarity(texts):
    shingles = extract_shingles(pa.array(texts), 1)
    first, second = compute_signatures(shingles, 4096)
    assert np.mean(first == second) == pytest.approx(
        probability_jaccard(*shingles), abs=0.03
    )
    assert np.array_equal(compute_signatures(shingles[1:], 4096)[0], second)


@pytest.mark.parametrize(
    "block_bytes", [1 << 21, 20_000], ids=["whole circles", "blocks"]
)
def test_clusters_match_brute_force(spark, block_bytes):
    texts = make_borderline_corpus()
    expected = brute_force_clusters(texts)
    assert 5 < len(set(expected[:70])) < 60 and len(set(expected[70:90])) == 1
    clustered_df = with_duplicate_clusters(
        make_numbered_docs(spark, texts), block_bytes=block_bytes
    )
    actual = sorted(clustered_df.select("doc_id", "class_id", "kept").collect())
    assert actual == [
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in enumerate(expected)
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_doc_words = PROSE.words(150_000, "long")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(long_doc_words)),
        (21, " ".join(replace_every_nth_word(long_doc_words, 100))),
        (22, "TWO\twords"),
        (None, "one"),
        *[(None, "nameless"), (30, "twice"), (30, "same id")] * 2,
    ]
    actual = drop_near_duplicates(with_clashing_columns(table(spark, rows))).collect()
    expected = [
        rows[0],
        *rows[3:12],
        (None, "nameless"),
        (30, "twice"),
        (30, "same id"),
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert has_clashing_columns_intact(actual)


def test_deduplication_shuffles_each_join_side_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(None, "nameless"), (None, "copy"), (2, "copy"), (3, "copy")]
    deduped_df = drop_near_duplicates(table(spark, rows * 2))
    assert Counter(deduped_df.collect()) == Counter(rows[::2])
    assert get_physical_plan(deduped_df).count("Exchange hash") == 2


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_clusters(make_numbered_docs(spark, [])).collect() == []


def test_texts_without_candidate_pairs_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic data: random hex digits, so shuffle compression cannot shrink the texts.
    texts = [random.Random(seed).randbytes(20_000).hex(" ", 50) for seed in range(50)]
    with measured(spark) as metrics:
        clustered_df = with_duplicate_clusters(
            make_numbered_docs(spark, [*texts, f"{texts[0]} more"])
        )
        actual = dict(clustered_df.select("doc_id", "class_id").collect())
    assert actual == {doc_id: doc_id % 50 for doc_id in range(51)}
    assert 0 < metrics.shuffled_bytes < sum(map(len, texts)) / 3


def test_singleton_buckets_are_shuffled_only_for_counting(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [f"text number {i}" for i in range(500)]
    with measured(spark) as metrics:
        clustered_df = with_duplicate_clusters(
            make_numbered_docs(spark, [*texts, texts[0].upper()])
        )
        actual = dict(clustered_df.select("doc_id", "class_id").collect())
    assert actual == {doc_id: doc_id % 500 for doc_id in range(501)}
    assert 0 < metrics.shuffled_rows < 1.5 * SimilarityConfig().bands * len(texts)


def test_large_cluster_does_not_reshuffle_texts_of_small_clusters(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic data: random hex digits, so shuffle compression cannot shrink the texts.
    texts = [random.Random(seed).randbytes(10_000).hex(" ", 50) for seed in range(100)]
    texts += [f"{text} more" for text in texts]
    large_cluster = ["the same few words" + " " * i for i in range(80)]
    with measured(spark) as metrics:
        deduped_df = drop_near_duplicates(
            make_numbered_docs(spark, texts + large_cluster), block_bytes=30_000
        )
        actual = sorted(row.doc_id for row in deduped_df.select("doc_id").collect())
    assert actual == [*range(100), 200]
    assert 0 < metrics.shuffled_bytes < 4 * sum(map(len, texts))
