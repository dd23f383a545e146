"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output
of the previous one, and all but the last preserve their input columns, regardless of name.
Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from loanmart.llm.columns import (
    get_passthrough_alias,
    select_with_passthrough,
    restore_with_results,
)
from loanmart.llm.decontamination import with_contamination
from loanmart.llm.near_duplicates import drop_near_duplicates
from loanmart.llm.quality import WORD_PATTERN, build_language_references, with_quality
from loanmart.llm.queries import build_round_trip_report, read_table
from loanmart.llm.repeated_passages import with_repeats_removed
from loanmart.session import start_session
from loanmart.sources.scratch import discard, materialized

# Sized for 50 three-letter words, so any repeated passage over 50 typical words is removed.
DEDUP_WINDOW_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are kept. Language references are built in a separate pass to avoid
    materializing a copy of the corpus.
    """
    input_df = select_with_passthrough(docs, text=docs["text"], lang=docs["lang"])
    quality_df = with_quality(
        input_df, references=build_language_references(docs), keep_text=False
    )
    return restore_with_results(quality_df.filter("kept"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages from the texts and recompute `n_chars`.

    Documents that lose all their words are dropped. Documents without repeated passages are
    unchanged, including null and empty ones.
    """
    input_df = select_with_passthrough(docs)
    aliases = {
        name: get_passthrough_alias(input_df, name)
        for name in ("doc_id", "text", "n_chars")
    }
    deduped_df = with_repeats_removed(
        input_df,
        DEDUP_WINDOW_BYTES,
        whole_characters=True,
        id_col=aliases["doc_id"],
        text_col=aliases["text"],
    )
    is_unchanged = size("removed") == 0
    remaining_text = col("kept").cast("string")
    updated_cols = [
        when(is_unchanged, col(aliases[name])).otherwise(value).alias(name)
        for name, value in {
            "text": remaining_text,
            "n_chars": length(remaining_text),
        }.items()
        if aliases[name]
    ]
    return restore_with_results(
        deduped_df.filter(is_unchanged | remaining_text.rlike(WORD_PATTERN)),
        *updated_cols
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = with_contamination(
        select_with_passthrough(docs, text=docs["text"]), benchmark_df
    )
    return restore_with_results(flagged_df.filter(~col("contaminated")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded bytes.

    Null text produces no tokens.
    """
    return build_round_trip_report(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory.

    A stage's intermediate tables are deleted when it finishes, and its output is deleted when
    the next stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output_dir)
