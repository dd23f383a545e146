"""Tests for the corpus pipeline on a small synthetic corpus with one injected case per stage."""

import hashlib
from pathlib import Path

import pytest

from corpus_pipeline import STAGES, run
from loanmart.sources.scratch import materialize, get_shared_folder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    replace_every_nth_word,
    has_clashing_columns_intact,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = PROSE.text(25, "item")
PASSAGE = PROSE.text(51, "passage")
CLEAN_DOCS = dict(enumerate(PROSE.text(200, seed) for seed in range(20)))
HOST_DOCS = {
    30: (PROSE.text(90, 30) + "\n", "\tone"),
    31: (PROSE.text(90, 31) + " ", "\ntwo"),
}
INJECTED_DOCS = {
    20: "$$$ ".join(PROSE.words(200, "junk")),
    21: None,
    22: CLEAN_DOCS[0],
    23: " ".join(replace_every_nth_word(CLEAN_DOCS[1].split(), 100)),
    24: f"{PROSE.text(90, 24)} {ITEM}",
    **{doc_id: PASSAGE.join(parts) for doc_id, parts in HOST_DOCS.items()},
}


def documents(spark, texts):
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, (CLEAN_DOCS | INJECTED_DOCS).items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    expected = CLEAN_DOCS | {
        doc_id: "".join(parts) for doc_id, parts in HOST_DOCS.items()
    }
    tables_before = set(Path(get_shared_folder(spark)).iterdir())
    actual = run(spark, folder).select("doc_id", "decoded_sha256").collect()
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - tables_before) == 1
    assert sorted(actual) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    ("stage", "rows_kept"), list(zip(dict(STAGES[:-1]), [2, 10, 12, 14]))
)
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, folder, stage, rows_kept
):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(50, CLEAN_DOCS[0])] * 2]
    )
    docs_df = with_clashing_columns(
        docs_df.union(table(spark, [[None] * 5], DOCUMENTS_SCHEMA))
    )
    result_cols = ("kept", "removed", "contaminated", "score", "class_id", "n_words")
    docs_df = materialize(
        docs_df.withColumns(dict.fromkeys(result_cols, docs_df["source"]))
    )
    filtered_df = dict(STAGES)[stage](spark, docs_df, folder)
    actual = filtered_df.collect()
    assert filtered_df.dtypes == docs_df.dtypes
    assert len(actual) == rows_kept and set(actual) <= set(docs_df.collect())
    assert has_clashing_columns_intact(actual)


def test_bpe_stage_encodes_all_edge_case_rows(spark, folder):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, CLEAN_DOCS[0])] * 2,
        (None, PROSE.text(100_000, "long")),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    docs_df = docs_df.withColumns(
        dict.fromkeys(("ids", "decoded", "n_tokens"), docs_df["source"])
    )
    result_df = dict(STAGES)["byte_bpe"](spark, docs_df, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert result_df.collect() == [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in texts
    ]


def test_passage_removal_updates_n_chars(spark, folder):
    docs_df = documents(spark, [(1, f"é{PASSAGE}"), (2, f"{PASSAGE} two")])
    deduped_df = dict(STAGES)["suffix_array_dedup"](spark, docs_df, folder)
    assert sorted(deduped_df.select("text", "n_chars").collect()) == [
        (" two", 4),
        ("é", 1),
    ]


@pytest.mark.parametrize("stage", dict(STAGES))
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert (
        dict(STAGES)[stage](spark, materialize(documents(spark, [])), folder).collect()
        == []
    )
