"""Parallel reading of large CSV files whose quoted values contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes. However, any text segment
defines a quote state *transition*: whether it ends inside quotes when it starts outside (`opens`),
and whether starting inside would change that (`varies`). Transitions are composed over the lines
of each split, then over the splits of each file. Only multiline records are reassembled.

A *simple* line has no quotes and as many fields as the header. It leaves the quote state unchanged
and is a complete record unless it lies inside a quoted value. Simple lines therefore go straight
from the file to the reader, and only the others are shuffled and materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanmart.functions.csv_text import ends_inside_quotes
from loanmart.session import read_with_settings
from loanmart.sieve import BloomFilter
from loanmart.sources.scratch import materialize

_SPLIT_KEY = ["file", "split"]
_LINE_KEY = [*_SPLIT_KEY, "line"]


def read_records(spark: SparkSession, path: str, field_count: int) -> DataFrame:
    """Return the raw text of each CSV record as `record`, skipping headers and empty lines."""
    text = col("value")
    line = col("line")
    is_header = col("is_header")
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    is_simple = ~text.contains('"') & (comma_count == field_count - 1)
    lines = _read_numbered_lines(spark, path)
    simple_lines = lines.filter(is_simple)
    boundaries = _find_record_boundaries(lines, is_simple)

    first_simple_line = line + text.isNotNull().cast("long")
    quoted_line_keys = materialize(
        boundaries.filter(~col("ends") & (first_simple_line <= col("through"))).select(
            *_SPLIT_KEY, explode(sequence(first_simple_line, "through")).alias("line")
        )
    )
    fragments = boundaries.filter(text.isNotNull() & ~is_header).select(
        *_LINE_KEY, text, "begins", "ends"
    )
    if not quoted_line_keys.isEmpty():
        mid_record_flags = dict.fromkeys(["begins", "ends"], lit(False))
        bloom_filter = BloomFilter(quoted_line_keys, *_LINE_KEY)
        candidates = materialize(bloom_filter.passed(simple_lines, *_LINE_KEY))
        fragments = fragments.unionByName(
            candidates.join(quoted_line_keys, _LINE_KEY, "semi").withColumns(
                mid_record_flags
            )
        )
        simple_lines = bloom_filter.held_back(simple_lines, *_LINE_KEY).unionByName(
            candidates.join(quoted_line_keys, _LINE_KEY, "anti")
        )
    # Safe to broadcast: one row per file is smaller than the file listing Spark already holds.
    headers = broadcast(materialize(boundaries.filter(is_header).select(*_LINE_KEY)))

    is_complete = col("begins") & col("ends")
    partial_records = fragments.filter(~is_complete).withColumn(
        "place", struct("split", "line")
    )
    reassembled = materialize(_reassemble_records(partial_records, _SPLIT_KEY))
    # At most two fragments per split remain to be merged across splits.
    cross_split_records = _reassemble_records(
        reassembled.filter(~is_complete), ["file"]
    )
    records = (
        simple_lines.join(headers, _LINE_KEY, "anti")
        .select(text)
        .union(boundaries.filter(is_complete & ~is_header).select(text))
        .union(reassembled.filter(is_complete).select(text))
        .union(cross_split_records.select(text))
    )
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.select(record.alias("record")).filter(col("record") != "")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its `file`, `split` and `line` number, which are stable across scans."""

    def read_lines(session: SparkSession) -> DataFrame:
        return session.read.text(path, lineSep="\n").select(
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            # Within a split, IDs are consecutive and follow line order.
            monotonically_increasing_id().alias("line"),
            "value",
        )

    # Keep split boundaries stable when the executor count or the caller's settings change.
    parallelism = str(spark.sparkContext.defaultParallelism)
    return read_with_settings(
        spark, {"spark.sql.files.minPartitionNum": parallelism}, read_lines
    )


def _find_record_boundaries(lines: DataFrame, is_simple: Column) -> DataFrame:
    """Return all non-simple lines, plus the first simple line of each split with null text.

    `begins` and `ends` flag whether the line starts and ends a record. `through` is the last line
    number in the run of simple lines that follows it.
    """
    text, line = col("value"), col("line")
    opens_quote = ends_inside_quotes(text)
    stays_in_quotes = ends_inside_quotes(concat(lit('"'), text))
    segments = (
        lines.groupBy(
            *_SPLIT_KEY, when(~is_simple, line), when(~is_simple, text).alias("value")
        )
        .agg(F.min(line).alias("line"), F.max(line).alias("through"))
        .select(
            *_LINE_KEY,
            "through",
            text,
            (text.isNotNull() & opens_quote).alias("opens"),
            (
                text.isNull() | ~text.contains('"') | (opens_quote != stays_in_quotes)
            ).alias("varies"),
        )
    )
    split_window = Window.partitionBy(*_SPLIT_KEY)
    ordered_window = split_window.orderBy("line")
    position_columns = {
        "is_header": (col("split") == 0) & (row_number().over(ordered_window) == 1),
        "through": coalesce(
            lead(line).over(ordered_window) - 1, F.max("through").over(split_window)
        ),
    }
    segments = materialize(
        _with_cumulative_quote_state(segments, ordered_window).withColumns(
            position_columns
        )
    )

    split_transitions = segments.groupBy(*_SPLIT_KEY).agg(
        *(max_by(f"after.{name}", "line").alias(name) for name in ("opens", "varies"))
    )
    split_states = _with_cumulative_quote_state(
        split_transitions, Window.partitionBy("file").orderBy("split")
    )
    mid_quote_splits = materialize(
        split_states.filter("before.opens").select(
            *_SPLIT_KEY, lit(True).alias("inside")
        )
    )

    def is_inside_quotes(transition: Column) -> Column:
        return transition["opens"] != (transition["varies"] & col("inside").isNotNull())

    return segments.join(mid_quote_splits, _SPLIT_KEY, "left").select(
        *_LINE_KEY,
        *position_columns,
        text,
        (~is_inside_quotes(col("before"))).alias("begins"),
        (~is_inside_quotes(col("after"))).alias("ends"),
    )


def _with_cumulative_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative transition excluding (`before`) and including (`after`) each segment.

    The state is the parity of the `opens` count, starting at the last segment with `varies` false.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens_flag = col("opens").cast("long")
    open_count = col("count")
    base_count = col("base")
    is_odd = (open_count - zeroifnull(base_count)) % 2 == 1
    after = struct(is_odd.alias("opens"), base_count.isNull().alias("varies"))
    identity = struct(lit(False).alias("opens"), lit(True).alias("varies"))
    return (
        segments.withColumn("count", F.sum(opens_flag).over(running_window))
        .withColumn(
            "base",
            F.max(when(~col("varies"), open_count - opens_flag)).over(running_window),
        )
        .withColumn("after", after)
        .withColumn("before", coalesce(lag("after").over(window), identity))
        .drop("opens", "varies", "count", "base")
    )


def _reassemble_records(fragments: DataFrame, partition_by: list[str]) -> DataFrame:
    """Concatenate each record's fragments in order within each `partition_by` group."""
    record_id = count_if("begins").over(
        Window.partitionBy(*partition_by).orderBy("place")
    )
    sorted_values = sort_array(collect_list(struct("place", "value")))["value"]
    return (
        fragments.withColumn("record", record_id)
        .groupBy(*partition_by, "record")
        .agg(
            F.min("place").alias("place"),
            array_join(sorted_values, "\n").alias("value"),
            F.max("begins").alias("begins"),
            F.max("ends").alias("ends"),
        )
    )
