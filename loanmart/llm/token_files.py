"""Store a corpus as one token id stream in binary files of patched frame-of-reference blocks.

`<path>/tokens` contains the files, and the Parquet table `<path>/manifest` records each file's
offset in the stream. Each file holds whole documents and can be read independently. The file
layout is as follows, with all numbers little-endian:

    "PFOR", partition i32, file index within the partition i32, document count i32, token count i64,
    document ids (i64 each), id validity flags (u8 each),
    token offset of each document, plus the end offset (i64 each),
    byte offset of each block, plus the end offset (i64 each),
    blocks (see `pfor`), "PFOR"
"""

import math
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    substring,
    substring_index,
    xxhash64,
)

from loanmart.frames import quoted_col
from loanmart.llm import pfor
from loanmart.llm.batches import (
    SLICE_ROWS,
    chunk_by_weight,
    build_list_array,
    map_records,
    lengths_to_offsets,
    slice_batches,
)
from loanmart.llm.columns import clean_text_col
from loanmart.llm.encoders import (
    ENCODER_SLICE_SIZE,
    TOKEN_ID_DTYPE,
    PieceEncoder,
    id_bytes,
)
from loanmart.sources.scratch import materialize

MAGIC = b"PFOR"
_HEADER_FORMAT = "<4siiiq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FILE_METADATA_SCHEMA = "name string, part int, file int, n_docs int, n_tokens long"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: PieceEncoder,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_per_file: int = 1 << 22,
    percentile: float = 90,
) -> None:
    """Tokenize each document in full, append `end_id`, and write in ascending document id order.

    `path` must not already exist. Documents are range-partitioned in a single shuffle, then encoded
    and packed within each partition. Spark's built-in writer commits the files, so any file system
    works and task retries leave no duplicates. That writer gives the files a `.txt` extension.

    Null or empty text is stored as just `end_id`. Null ids sort last. Rows with duplicate ids are
    all stored, ordered by text hash. A very long document produces a larger file, and empty input
    produces a dataset that reads back as empty.
    """
    texts_df = docs.select(
        quoted_col(docs, id_col).cast("long").alias("doc_id"),
        clean_text_col(docs, text_col).alias("text"),
    )
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    pack_partition = partial(_pack_files, encoder, end_id, tokens_per_file, percentile)
    files_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .mapInArrow(pack_partition, "content binary")
    )
    # The text writer does not validate bytes. Its line separator supplies the trailing magic bytes.
    writer = files_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{path}/tokens", compression="none", lineSep=MAGIC.decode())
    _build_manifest(_read_binary_files(docs.sparkSession, path)).write.parquet(
        f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the full stream, and its `ids`.

    `ids` is an array or, with `as_bytes`, a tensor-ready buffer of little-endian 32-bit integers.
    """
    manifest_df = spark.read.schema(f"{_FILE_METADATA_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    files_df = (
        _read_binary_files(spark, path)
        .join(manifest_df, "name")
        .select("content", "start")
    )
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return files_df.mapInArrow(partial(_unpack_documents, as_bytes), schema)


class TokenFile:
    """Reader for a single token file, with random access to any token range."""

    def __init__(self, content: bytes | memoryview):
        if not bytes(content[: len(MAGIC)]) == bytes(content[-len(MAGIC) :]) == MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        *_, n_docs, n_tokens = struct.unpack_from(_HEADER_FORMAT, content)
        tables = np.frombuffer(
            content, _tables_dtype(n_docs, n_tokens), 1, _HEADER_BYTES
        )[0]
        self.doc_ids = pa.array(tables["ids"].copy(), mask=~tables["has_id"])
        self.doc_offsets = tables["doc_offsets"]
        self._index = tables["block_offsets"]
        self._blocks = memoryview(content)[_HEADER_BYTES + tables.nbytes : -len(MAGIC)]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, relative to the start of this file."""
        return pfor.unpack(self._blocks, self._index, start, end)


def _tables_dtype(n_docs: int, n_tokens: int) -> np.dtype:
    return np.dtype(
        [
            ("ids", "<i8", (n_docs,)),
            ("has_id", "?", (n_docs,)),
            ("doc_offsets", "<i8", (n_docs + 1,)),
            ("block_offsets", "<i8", (math.ceil(n_tokens / pfor.BLOCK_SIZE) + 1,)),
        ]
    )


def _pack_files(
    encoder: PieceEncoder,
    end_id: int,
    tokens_per_file: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        batch.drop_columns("text").append_column("ids", encoder.encode(batch["text"]))
        for batch in slice_batches(batches, "text", ENCODER_SLICE_SIZE)
    )
    sliced_batches = slice_batches(encoded_batches, "ids", tokens_per_file // 8)
    file_chunks = chunk_by_weight(
        sliced_batches,
        tokens_per_file,
        lambda batch: len(batch["ids"].flatten()) + len(batch),
    )
    for file_index, file_batches in enumerate(file_chunks):
        # Release memory that encoding left in Arrow's pool, since NumPy cannot reuse it for packing.
        pa.default_memory_pool().release_unused()
        content = _serialize_file(
            pa.concat_batches(file_batches), file_index, end_id, percentile
        )
        yield pa.record_batch({"content": pa.array([content], pa.binary())})


def _serialize_file(
    docs: pa.RecordBatch, file_index: int, end_id: int, percentile: float
) -> bytes:
    lengths = docs["ids"].value_lengths().to_numpy()
    tokens = np.insert(docs["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id)
    tables = np.zeros((), _tables_dtype(len(docs), len(tokens)))
    tables["ids"] = docs["doc_id"].fill_null(0).to_numpy()
    tables["has_id"] = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    tables["doc_offsets"] = lengths_to_offsets(lengths + 1)
    blocks, tables["block_offsets"] = pfor.pack(tokens, percentile)
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        docs["part"][0].as_py(),
        file_index,
        len(docs),
        len(tokens),
    )
    return b"".join([header, tables.tobytes(), blocks])


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").load(f"{path}/tokens").filter(col("length") > 0)
    )
    return files_df.select(substring_index("path", "/", -1).alias("name"), "content")


def _build_manifest(files_df: DataFrame) -> DataFrame:
    """Return each file's header fields and `start` offset in the token stream.

    The unpartitioned window runs in a single task, but only receives one total per partition.
    """

    def parse_headers(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (file.name, *struct.unpack(_HEADER_FORMAT, file.header)[1:])
            for file in records
        )

    headers_df = files_df.select(
        "name", substring("content", 1, _HEADER_BYTES).alias("header")
    )
    metadata_df = materialize(
        map_records(headers_df, parse_headers, _FILE_METADATA_SCHEMA)
    )
    n_tokens = col("n_tokens")
    part_offsets_df = (
        metadata_df.groupBy("part")
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .select(
            "part",
            (F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens).alias(
                "part_start"
            ),
        )
    )
    offset_in_part = (
        F.sum(n_tokens).over(Window.partitionBy("part").orderBy("file")) - n_tokens
    )
    start = col("part_start") + offset_in_part
    return metadata_df.join(part_offsets_df, "part").select(
        *metadata_df.columns, start.alias("start")
    )


def _unpack_documents(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, file_start in zip(
            batch["content"], batch["start"].to_pylist(), strict=True
        ):
            file = TokenFile(memoryview(content.as_buffer()))
            for first_doc in range(0, len(file.doc_ids), SLICE_ROWS):
                offsets = file.doc_offsets[first_doc : first_doc + SLICE_ROWS + 1]
                tokens = file.tokens(offsets[0], offsets[-1]).view(TOKEN_ID_DTYPE)
                ids = build_list_array(tokens, offsets - offsets[0])
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[first_doc : first_doc + SLICE_ROWS],
                        "start": file_start + offsets[:-1],
                        "ids": id_bytes(ids) if as_bytes else ids,
                    }
                )
