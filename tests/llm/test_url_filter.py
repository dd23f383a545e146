"""Tests for manual URL rules and the tree model on unseen hosts. All URLs are synthetic."""

import random

import pytest

from loanmart.llm.queries import URL_RULES
from loanmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    train_url_model,
    with_url_verdicts,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    has_clashing_columns_intact,
    table,
    with_clashing_columns,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Generate allowed URLs and three blocked variants that each differ in one respect."""
    rows = []
    for seed in seeds:
        host, folder, page = PROSE.words(3, seed)
        random_bits = random.Random(seed).getrandbits(48)
        rows += [
            (f"https://{host}.example/{folder}/{page}", False),
            (f"https://www.{host}.example/{page}.html?page=2", False),
            (f"https://{random_bits:x}.example/{folder}/{page}", True),
            (f"https://{host}.example/{page}?a=x&b=y&c=z&d", True),
            (f"https://{host}.invalid/{folder}/{page}", True),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(range(200)),
        (None, True),
        ("https://a.example/", None),
    ] * 2
    train_df = with_clashing_columns(table(spark, rows, LABELLED_URLS_SCHEMA))
    return train_url_model(train_df, max_examples=600, trees=5)


def test_model_classifies_unseen_urls(spark, model):
    holdout_df = table(spark, make_labelled_urls(range(200, 300)), LABELLED_URLS_SCHEMA)
    actual = with_url_verdicts(holdout_df, model).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in actual) >= 0.98 * len(
        actual
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "http://a.test.net/x": ("a.test.net", "/x", "net/", BLOCK),
        "HTTP://M.Example.NET/en/1?q=/de/#x": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://example.com/de/a://b\n": (
            "example.com",
            "/de/a://b\n",
            "example.com/de/",
            BLOCK,
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
    }
    result_df = with_url_verdicts(
        table(spark, zip(expected), "url string"), model, URL_RULES
    )
    assert {row.url: tuple(row[1:5]) for row in result_df.collect()} == expected


def test_unmatched_urls_fall_back_to_model(spark, model):
    expected = dict.fromkeys(EDGE_CASE_TEXTS, ("", "")) | {
        "example.net/en/": ("", ""),
        "http://example.net": ("example.net", ""),
        "http://example.net?/en/": ("example.net", ""),
        "http://example.net:80/": ("example.net:80", "/"),
        "http://ÄB.subnet/": ("Äb.subnet", "/"),
        "http://" + "a." * 50_000 + "/b" * 50_000: ("a." * 50_000, "/b" * 50_000),
    }
    pages_df = with_clashing_columns(table(spark, [*zip(expected)] * 2, "url string"))
    actual = with_url_verdicts(pages_df, model, URL_RULES).collect()
    assert len(actual) == 2 * len(expected)
    assert {row.url: (row.host, row.path) for row in actual} == expected
    assert {row.rule for row in actual} == {None}
    assert all((row.verdict == BLOCK) == (row.block_score > 0.5) for row in actual)
    assert has_clashing_columns_intact(actual)


def test_block_rule_overrides_allow_rule_of_equal_length(spark, model):
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "example", "/b/")]
    pages_df = table(spark, [("http://a.example/b/",)], "url string")
    assert with_url_verdicts(pages_df, model, rules).first().verdict == BLOCK


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.example/", True)], BLOCK)]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, rows, verdict
):
    model = train_url_model(table(spark, rows, LABELLED_URLS_SCHEMA))
    pages_df = table(spark, [("http://b.example/",)], "url string")
    assert with_url_verdicts(pages_df, model).first().verdict == verdict


def test_empty_input_returns_no_rows(spark, model):
    assert (
        with_url_verdicts(table(spark, [], "url string"), model, URL_RULES).collect()
        == []
    )
