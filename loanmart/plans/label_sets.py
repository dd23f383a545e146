"""Labels for multiple definitions, partitioned by definition and snapshot date."""

from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from loanmart.dates import Dates, as_dates
from loanmart.frames import create_empty_df
from loanmart.operators.bronze import filter_by_snapshot_dates
from loanmart.operators.labels import build_labels_for_definitions
from loanmart.session import run_in_parallel
from loanmart.sources.folders import Folder
from loanmart.sources.snapshots import GOLD, PARTITION, SnapshotStore

_DEFINITION_PARTITION = "definition"
# Maps each partition column to the data column it duplicates.
_PARTITION_SOURCE_COLUMNS = {
    _DEFINITION_PARTITION: "label_def",
    PARTITION: "snapshot_date",
}


class LabelSets:
    """One gold store per definition, at `<path>/definition=<name>`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def store(self, name: str) -> SnapshotStore:
        """Return the label store for the named definition."""
        return SnapshotStore(
            self.spark, f"{self._folder.path}/{_DEFINITION_PARTITION}={name}", GOLD
        )

    def build(self, silver: DataFrame, dates: Dates, definitions: DataFrame) -> None:
        """Overwrite `dates` for each definition in one write, leaving other partitions unchanged.

        `definitions` should be the output of `get_complete_definitions`.
        """
        dates = as_dates(dates)
        eligible_df = filter_by_snapshot_dates(silver, dates).join(
            definitions, col("mob") == col("at_mob"), "semi"
        )
        counts_df = eligible_df.groupBy("mob", "snapshot_date").count()
        row_counts = Counter(
            {(mob, day): count for mob, day, count in counts_df.collect()}
        )
        labels_df = build_labels_for_definitions(
            filter_by_snapshot_dates(silver, dates), definitions
        )
        labels_df = labels_df.hint("rebalance", *_PARTITION_SOURCE_COLUMNS.values())
        output_df = labels_df.withColumns(
            {
                partition: col(name)
                for partition, name in _PARTITION_SOURCE_COLUMNS.items()
            }
        )
        GOLD.file_format.write_partitions(
            output_df, self._folder.path, list(_PARTITION_SOURCE_COLUMNS)
        )

        def finalize_snapshots(definition: Row) -> None:
            counts = {day: row_counts[definition.at_mob, day] for day in dates}
            self.store(definition.label_def).finish(GOLD.schema, counts)

        run_in_parallel(self.spark, finalize_snapshots, definitions.toLocalIterator())

    def read(self) -> DataFrame:
        """Read labels for all definitions. Filters on `label_def` and the date prune partitions."""
        stores = [
            self.store(name)
            for name in self._folder.partition_values(_DEFINITION_PARTITION)
        ]
        if not stores:
            return create_empty_df(self.spark, GOLD.schema)
        for store in stores:
            store.require_finished(store.dates())
        partition_fields = [
            StructField(partition, GOLD.schema[name].dataType)
            for partition, name in _PARTITION_SOURCE_COLUMNS.items()
        ]
        reader = GOLD.file_format.reader(self.spark).schema(
            StructType([*GOLD.schema, *partition_fields])
        )
        labels_df = reader.load(self._folder.path)
        partition_columns = {
            name: col(partition)
            for partition, name in _PARTITION_SOURCE_COLUMNS.items()
        }
        return labels_df.withColumns(partition_columns).drop(*_PARTITION_SOURCE_COLUMNS)
