"""Byte-level BPE: encode text to token IDs using a merge rank file, and decode IDs to bytes."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from loanmart.frames import quoted_col
from loanmart.llm.batches import sliced_udf, list_offsets, build_list_array
from loanmart.llm.columns import (
    select_with_passthrough,
    clean_text_col,
    restore_with_results,
)
from loanmart.llm.encoders import ENCODER_SLICE_SIZE, PieceEncoder, id_bytes
from loanmart.llm.pair_merging import PairMerger

# Pre-tokenization pattern of GPT-2 and related models. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBPE(PieceEncoder):
    """Byte-level BPE tokenizer defined by merge ranks and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._merger = PairMerger(ranks)
        self._pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBPE":
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        pieces = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        return pa.array(pieces, pa.list_(pa.string()))

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each piece, preferring an exact vocabulary match even if no merges produce it."""
        exact_match_ids = pc.index_in(pieces.cast(pa.binary()), self._tokens)
        single_token_lists = build_list_array(
            exact_match_ids, np.arange(len(exact_match_ids) + 1)
        )
        return pc.if_else(
            exact_match_ids.is_valid(), single_token_lists, self._merger.merge(pieces)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = pa.array(list_offsets(id_lists), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def with_token_ids(
    df: DataFrame, tokenizer: ByteBPE, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token IDs of each full text, without a shuffle.

    Null or empty text produces no IDs. Special token strings are encoded as ordinary text. A piece
    of n bytes takes O(n log n) time, so very long texts without spaces remain efficient. Each row
    is encoded independently, including duplicates, and empty input returns an empty DataFrame.
    """
    encode_udf = sliced_udf(tokenizer.encode, "array<int>", ENCODER_SLICE_SIZE)
    return df.withColumn("ids", encode_udf(clean_text_col(df, text_col)))


def with_decoded_bytes(
    df: DataFrame, tokenizer: ByteBPE, ids_col: str = "ids"
) -> DataFrame:
    """Decode token IDs into a binary `decoded` column. Partial sequences may not be valid UTF-8.

    The result is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    ids = quoted_col(df, ids_col)
    return df.withColumn("decoded", sliced_udf(tokenizer.decode, "binary")(ids))


def with_round_trip(
    df: DataFrame, tokenizer: ByteBPE, text_col: str = "text"
) -> DataFrame:
    """Add `ids`, `decoded` and `id_bytes` (the IDs packed as little-endian 32-bit integers).

    Equivalent to `with_token_ids` followed by `with_decoded_bytes`, but uses one Python worker
    per task instead of two.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        columns = ids, tokenizer.decode(ids), id_bytes(ids)
        return pa.StructArray.from_arrays(columns, ["ids", "decoded", "id_bytes"])

    round_trip_udf = sliced_udf(
        round_trip,
        "ids array<int>, decoded binary, id_bytes binary",
        ENCODER_SLICE_SIZE,
    )
    return restore_with_results(
        select_with_passthrough(
            df, result=round_trip_udf(clean_text_col(df, text_col))
        ),
        "result.*",
    )
