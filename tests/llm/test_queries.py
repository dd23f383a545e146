"""Tests for the report queries on the sample corpus against plain Python references."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanmart.llm import queries
from loanmart.llm.encoders import resolve_vocabulary_path
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality import reference_counts
from tests.llm.test_repeated_passages import reference_passage_removal
from tests.llm.texts import make_numbered_docs


@pytest.fixture(scope="module")
def sample(data_dirs):
    """Return a function that reads a sample table as rows sorted by its first column."""

    def read_table(name: str) -> list[dict]:
        arrow_table = pq.read_table(f"{data_dirs['sf0.001']}/{name}.parquet")
        return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()

    return read_table


@pytest.fixture(scope="module")
def texts(sample):
    return [doc["text"] for doc in sample("documents")]


@pytest.fixture
def report(spark, data_dirs, sample):
    """Return a query runner that asserts one row per document and returns the sorted rows."""

    def run_query(query) -> list:
        rows = sorted(query(spark, data_dirs["sf0.001"]).collect())
        assert [row.doc_id for row in rows] == [
            doc["doc_id"] for doc in sample("documents")
        ]
        return rows

    return run_query


def test_language_id_is_accurate_on_held_out_documents(report, sample):
    pairs = list(zip(report(queries.language_id), sample("documents")))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.95
    )


def test_token_ids_decode_to_original_text(report, texts):
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    assert [row.decoded_sha256 for row in report(queries.bpe_round_trip)] == digests


def test_slots_are_contiguous_and_resharding_moves_rows_only_to_new_shard(
    report, texts
):
    actual = report(queries.shard_placement)
    expected = [
        (len(text.encode()) + 1, zlib.crc32(text.encode()), "key") for text in texts
    ]
    assert [tuple(row[1:4]) for row in actual] == expected
    shard_sizes = Counter(row.shard for row in actual)
    expected_slots = {
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    }
    assert {(row.shard, row.slot) for row in actual} == expected_slots
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}


def test_token_files_match_reference_tokenizer_in_document_order(report, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    )
    offset = 0
    for row, text in zip(report(queries.token_file_round_trip), texts):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert tuple(row[1:]) == (offset, len(ids), zlib.crc32(ids))
        offset += len(ids)


def test_quality_filter_agrees_with_labels(report, texts, sample):
    actual = report(queries.quality_verdicts)
    assert [tuple(row[1:6]) for row in actual] == [
        reference_counts(text) for text in texts
    ]
    is_high_quality = {
        label["doc_id"]: label["quality"] == 1 for label in sample("labels")
    }
    eval_rows = [
        row for row in actual if row.doc_id in is_high_quality and not row.base_failed
    ]
    assert (
        np.mean([row.kept == is_high_quality[row.doc_id] for row in eval_rows]) > 0.97
    )


def test_flags_exactly_the_documents_containing_benchmark_items(report, texts, sample):
    items = [item["text"] for item in sample("benchmark")]
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    assert [row.contaminated for row in report(queries.benchmark_leaks)] == expected


def test_duplicate_clusters_match_brute_force(report, texts):
    actual = report(queries.near_duplicate_classes)
    expected = [actual[min_index].doc_id for min_index in brute_force_clusters(texts)]
    assert [row.class_id for row in actual] == expected


def test_repeated_passages_match_brute_force(report, texts):
    expected = reference_passage_removal(texts, 400)
    for row, text in zip(report(queries.repeated_passages), texts):
        (spans, kept_bytes), size = expected[text], len(text.encode())
        assert row[1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_passage_length_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic data: 80-word passages of random hex digits.
    short, long = (
        random.Random(size).randbytes(200).hex(" ", 2)[:size] for size in (399, 400)
    )
    docs_df = make_numbered_docs(
        spark, [f"({short})", f"[{short}]", f"({long})", f"[{long}]"]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in actual] == [(401, 0, 0)] * 2 + [(402, 400, 1)] * 2
