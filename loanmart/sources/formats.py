"""File formats used by the mart, each with the options needed for a lossless round trip."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
)
from pyspark.sql.types import StructType

from loanmart.functions.csv_text import csv_fields
from loanmart.session import run_in_parallel

_MAX_REPORTED_MISMATCHES = 5


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    def write_partitions(
        self, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = self.writer(df).partitionBy(*partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)

    def misfits(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> list[str]:
        """Return the paths in `folders` that do not match `schema`, or an empty list if all do."""

        def matches_schema(folder: str) -> bool:
            actual_schema = (
                self.reader(spark).option("mergeSchema", "true").load(folder).schema
            )
            return actual_schema.simpleString() == schema.simpleString()

        results = run_in_parallel(spark, matches_schema, folders)
        return [folder for folder, is_match in zip(folders, results) if not is_match]


class CsvFormat(FileFormat):
    """CSV format, where the header's column names are the only schema information."""

    def misfits(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> list[str]:
        text = col("value")
        unquoted_header = ",".join(schema.names).replace('"', "")
        # Compare the text first so that only lines resembling the header are parsed into fields.
        resembles_header = lower(replace(text, lit('"'))) == unquoted_header.lower()
        is_header = resembles_header & (size(csv_fields(text)) == len(schema))
        # IDs follow line order within a task, so a file's lowest ID is its first line.
        lines = (
            spark.read.text(folders)
            .filter("_metadata.file_block_start = 0")
            .select(
                "_metadata.file_path", monotonically_increasing_id().alias("line"), text
            )
        )
        files = lines.groupBy("file_path").agg(min_by(is_header, "line").alias("fits"))
        return [
            file.file_path
            for file in files.filter(~col("fits")).take(_MAX_REPORTED_MISMATCHES)
        ]


# RFC 4180: quotes are doubled, and a quoted value may span lines. Values are never trimmed.
CSV = CsvFormat(
    "csv",
    read_options={
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        # Defaults to NUL, which the reader would then drop from quoted values.
        "charToEscapeQuoteEscaping": '"',
        # Fail on a header mismatch instead of misaligning columns.
        "enforceSchema": "false",
    },
    write_options={
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
)
# Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
GZIP_CSV = CsvFormat(
    "csv",
    CSV.read_options,
    {**CSV.write_options, "compression": "gzip", "zlib.compress.level": "FOUR"},
)
PARQUET = FileFormat("parquet")
GZIP_PARQUET = FileFormat("parquet", write_options={"compression": "gzip"})
