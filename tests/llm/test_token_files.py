"""Tests for PFOR blocks and token files: lossless round trips, random access and document order."""

import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from loanmart.llm import pfor
from loanmart.llm.encoders import WordEncoder, resolve_vocabulary_path
from loanmart.llm.queries import WORD_VOCABULARY
from loanmart.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_numbered_docs,
    table,
    with_clashing_columns,
)

END = 1


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(resolve_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(WORD_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=60),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_any_slice(pattern, percentile, data):
    values = np.array(pattern * 7, np.uint32)
    packed, index = pfor.pack(values, percentile)
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert pfor.unpack(packed, index, 0, len(values)).tolist() == values.tolist()
    assert pfor.unpack(packed, index, start, end).tolist() == values[start:end].tolist()


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64)
    values[2] = 1000 + 6
    packed, index = pfor.pack(values)
    header = struct.pack("<IBB", 1000, 1, 1)
    low_bits = b"\xaa" * 16
    patch = struct.pack("<BI", 2, 3)
    assert (packed, index.tolist()) == (header + low_bits + patch, [0, 27])


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"])
        | st.sampled_from(" \n'.,*sJÉß_1\u030c")
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, library_ids, text):
    assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_word_encoder_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(resolve_vocabulary_path("byte_bpe_50k.json"))


def test_preserves_document_order_across_files(
    spark, tmp_path, encoder, library_ids, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        *(PROSE.text(40, seed) for seed in range(40)),
        PROSE.text(150_000, 0),
    ]
    rows = [
        (-5, "first"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
        (None, "last"),
    ]
    docs_df = with_clashing_columns(table(spark, reversed(rows)))
    write_token_files(docs_df, tmp_path / "store", encoder, END, tokens_per_file=200)

    actual = read_token_files(spark, tmp_path / "store").orderBy("start").collect()

    expected = [[*library_ids(text), END] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.ids for row in actual] == expected
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected))][:-1]
    files = [
        TokenFile(file.read_bytes()) for file in tmp_path.glob("store/tokens/part-*")
    ]
    assert len(files) > 12
    assert sum(len(file.doc_ids) for file in files) == len(rows)


def test_failed_task_attempt_leaves_no_partial_file(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})

    class FailOnceEncoder(WordEncoder):
        def split(self, texts):
            if "last" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure made up for the test")
            return super().split(texts)

    encoder = FailOnceEncoder(resolve_vocabulary_path(WORD_VOCABULARY))
    docs_df = make_numbered_docs(spark, ["one", "two", "last"])
    write_token_files(docs_df, tmp_path / "store", encoder, END, tokens_per_file=1)
    actual = (
        read_token_files(spark, tmp_path / "store").select("doc_id", "start").collect()
    )
    assert sorted(actual) == [(0, 0), (1, 2), (2, 4)]
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(next(tmp_path.glob("store/tokens/part-*")).read_bytes()[:-1])


def test_empty_input_writes_empty_store(spark, tmp_path, encoder):
    write_token_files(make_numbered_docs(spark, []), tmp_path / "store", encoder, END)
    assert read_token_files(spark, tmp_path / "store").collect() == []
