"""Tests for byte-level BPE: parity with tiktoken and a reference merge, and decode round trips."""

import base64
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmart.llm import encoders
from loanmart.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBPE,
    with_decoded_bytes,
    with_round_trip,
    with_token_ids,
)
from loanmart.llm.encoders import resolve_vocabulary_path
from loanmart.llm.pair_merging import PairMerger
from loanmart.llm.queries import BYTE_VOCABULARY
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PROSE,
    has_clashing_columns_intact,
    make_numbered_docs,
    table,
    with_clashing_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBPE.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, resolve_vocabulary_path(BYTE_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    tokens = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[left + right], pos)
        for pos, (left, right) in enumerate(zip(tokens, tokens[1:]))
        if left + right in ranks
    ]:
        _, pos = min(pairs)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return [ranks[token] for token in tokens]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, PROSE.text(400_000, 1), "ab" * 30_000, " " * 5000 + "x"]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    encoded_df = with_token_ids(with_clashing_columns(table(spark, rows)), vocabulary)
    actual = with_decoded_bytes(encoded_df, vocabulary).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert all(row.ids == library.encode_ordinary(row.text or "") for row in actual)
    assert all(row.decoded == (row.text or "").encode() for row in actual)
    assert has_clashing_columns_intact(actual)

    round_trip = with_round_trip(
        with_clashing_columns(table(spark, rows)), vocabulary
    ).collect()
    assert round_trip == [
        (*row, struct.pack(f"<{len(row.ids)}I", *row.ids)) for row in actual
    ]


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" 's\n")
        )
    )
)
def test_arbitrary_text_matches_tiktoken(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_short_and_long_pieces_merge_leftmost_lowest_rank_pair_first(tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [
        (text * 130)[:length].encode() for length in (0, 1, 2, 7, 8, 127, 128, 200)
    ]
    merged = PairMerger(ranks).merge(pa.array(pieces, pa.binary()))
    assert merged.to_pylist() == [reference_bpe_merge(piece, ranks) for piece in pieces]


def test_piece_in_vocabulary_encodes_without_intermediate_merges():
    vocabulary = ByteBPE(SINGLE_BYTES | {b"abc": 256})
    assert vocabulary.encode(pa.array(["abc", "abca"])).to_pylist() == [
        [256],
        [97, 98, 99, 97],
    ]


def test_cache_eviction_does_not_change_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 3000)
    for text in (PROSE.text(100, seed) for seed in range(5)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    ids_df = table(
        spark, [([],), (None,), ([64, None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    decoded = [row.decoded for row in with_decoded_bytes(ids_df, vocabulary).collect()]
    assert decoded == [b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert with_token_ids(make_numbered_docs(spark, []), vocabulary).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="each single byte"):
        ByteBPE({b"a": 0})
