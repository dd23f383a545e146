"""Ledger CSV I/O: a single export with a common header, or a folder of separate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, xxhash64

from loanmart.functions.csv_text import ends_inside_quotes
from loanmart.schemas import SchemaError
from loanmart.session import (
    get_compressed_split_settings,
    read_with_settings,
    get_max_split_bytes,
)
from loanmart.sources.csv_lines import read_records
from loanmart.sources.formats import CSV, GZIP_CSV

# A gzipped part file is read by a single task, so its size must not grow with the ledger.
_ROWS_PER_PART = 500_000


def read_ledger_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read an export (one file or a folder of part files), taking column names from its header.

    All values are read as strings, so `007` keeps its leading zeros. No task reads more of a file
    than Spark's split size. Spark's reader can split a larger file only if no value contains a line
    break; otherwise records are reassembled from the file's lines. If `multiline` is None, it is
    detected by scanning the raw lines, stopping at the first multiline value.

    Gzipped files are the exception: they are not splittable, so each is parsed whole in one scan.
    """
    path = str(path)
    whole_file_df = read_with_settings(
        spark,
        get_compressed_split_settings(spark),
        lambda session: CSV.reader(session).load(path),
    )
    if multiline is not False and not _has_large_splittable_file(spark, path):
        return whole_file_df
    if multiline is None:
        multiline = (
            not spark.read.text(path).filter(ends_inside_quotes(col("value"))).isEmpty()
        )
    if not multiline:
        return (
            CSV.reader(spark)
            .option("multiLine", False)
            .schema(whole_file_df.schema)
            .load(path)
        )
    if mismatched_files := CSV.misfits(spark, [path], whole_file_df.schema):
        raise SchemaError(
            f"{', '.join(mismatched_files)} must have the same header as the other parts"
        )
    fields = from_csv("record", whole_file_df.schema.toDDL(), dict(CSV.read_options))
    return read_records(spark, path, len(whole_file_df.columns)).select(
        inline(array(fields))
    )


def _has_large_splittable_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path)
    is_splittable = ~col("path").endswith(".gz")
    return not files.filter(
        is_splittable & (col("length") > get_max_split_bytes(spark))
    ).isEmpty()


def write_ledger_csv(ledger: DataFrame, path: str, gzip: bool = False) -> None:
    """Export ledger rows to a new folder of CSV part files, each with a header.

    With `gzip`, the part files are compressed and the number of rows per file is capped.
    """
    if gzip:
        GZIP_CSV.writer(ledger).option("maxRecordsPerFile", _ROWS_PER_PART).save(
            str(path)
        )
    else:
        CSV.writer(ledger).save(str(path))


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file in a folder as one row, in the schema the delivery jobs expect."""
    return spark.read.text(str(path), wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("csv_text"),
    )
