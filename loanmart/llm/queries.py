"""Predefined reports that each run one operator over a full table and summarize its output.

Reports that take `(spark, data_dir)` read the Parquet tables `documents` and `benchmark` from that
directory. Vocabularies are loaded from `$TOKENIZER_DIR`. Large outputs are reduced to counts and
checksums so that results can be compared across runs or systems.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size
from sentencepiece import SentencePieceProcessor

from loanmart.llm.batches import map_records
from loanmart.llm.byte_bpe import ByteBPE, with_round_trip
from loanmart.llm.chat_template import parse_turns, unescape
from loanmart.llm.chat_windows import WindowBudget, build_chat_windows
from loanmart.llm.columns import utf8_bytes_col
from loanmart.llm.decontamination import with_contamination
from loanmart.llm.encoders import TOKEN_ID_DTYPE, WordEncoder, resolve_vocabulary_path
from loanmart.llm.language_id import train_language_model, with_language
from loanmart.llm.near_duplicates import with_duplicate_clusters
from loanmart.llm.quality import with_quality
from loanmart.llm.repeated_passages import with_repeats_removed
from loanmart.llm.sharding import build_uniform_layout, assign_shard, with_shards
from loanmart.llm.token_files import read_token_files, write_token_files
from loanmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    train_url_model,
    with_url_verdicts,
)
from loanmart.sources.scratch import materialize, scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 16
FOLDS, HELD_OUT_FOLD = 4, 2
MIN_REPEAT_BYTES = 400
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = _read_documents(spark, data_dir, "lang")
    model = train_language_model(docs.filter(~held_out))
    return with_language(docs, model).select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = build_round_trip_report(_read_documents(spark, data_dir))
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def build_round_trip_report(docs: DataFrame) -> DataFrame:
    """Return each document's byte-level BPE `ids` along with the `bpe_round_trip` columns."""
    vocabulary = ByteBPE.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    return with_round_trip(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (keyed by id), slot, and shard after scaling out by one."""
    docs = _read_documents(spark, data_dir)
    text_bytes = utf8_bytes_col(docs, "text")
    metadata_df = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = with_shards(
        materialize(metadata_df),
        build_uniform_layout(NUM_SHARDS),
        tie_cols=["size", "text_crc32"],
    )
    return sharded_df.withColumn(
        "grown_shard", assign_shard(col("doc_id"), build_uniform_layout(NUM_SHARDS + 1))
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    path = f"{scratch_folder(spark)}/corpus"
    encoder = WordEncoder(resolve_vocabulary_path(WORD_VOCABULARY))
    write_token_files(
        _read_documents(spark, data_dir), path, encoder, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return with_quality(_read_documents(spark, data_dir, "lang"), keep_text=False).drop(
        "lang"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and best-matching item."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return with_contamination(_read_documents(spark, data_dir), benchmark_df).drop(
        "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return with_duplicate_clusters(_read_documents(spark, data_dir)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts and a digest of the remaining bytes."""
    deduped_df = with_repeats_removed(
        _read_documents(spark, data_dir), MIN_REPEAT_BYTES
    )
    n_bytes = length(utf8_bytes_col(deduped_df, "text")).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_url_report(pages: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Classify each page using `URL_RULES` or a tree model trained on `url` and `blocked`."""
    verdicts_df = with_url_verdicts(
        pages.select("page_id", "url"), train_url_model(labelled_df), URL_RULES
    )
    return verdicts_df.drop("url")


def build_chat_report(
    turns: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Return digests of the turns and loss targets recovered from each conversation's windows.

    Digests are order-dependent, so a single task streams all of a conversation's windows.
    """
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(CHAT_VOCABULARY))
    )
    windows = build_chat_windows(turns, tokenizer, budget)
    return map_records(
        windows.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "window"
        ),
        _digest_conversations,
        f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, n_turns long, "
        "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "n_windows long",
    )


def _digest_conversations(windows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        turns_hash = hashlib.sha256()
        targets_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in conv_windows:
            for role, text in parse_turns(window.text)[window.n_repeated :]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in window.loss_spans:
                target = unescape(window.text[span["start"] : span["end"]])
                targets_hash.update(target.encode())
                loss_chars += len(target)
            formatted_chars += len(window.text)
            n_windows += 1
        summary = n_turns, turns_hash.hexdigest(), loss_chars, targets_hash.hexdigest()
        yield conv_id, *summary, formatted_chars, n_windows
