"""Reconcile the row counts of the stored layers against the source."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanmart.dates import Dates, as_dates
from loanmart.operators.source_audits import (
    GOLD_DISPOSITIONS,
    SILVER_DISPOSITIONS,
    count_rows_by_disposition,
)
from loanmart.plans.mart import Mart
from loanmart.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reconciliation:
    """Source row counts by disposition, and each layer's actual minus expected row count."""

    fates: DataFrame
    surplus: dict[str, int]

    @property
    def balances(self) -> bool:
        return not any(self.surplus.values())


def reconcile(source: DataFrame, mart: Mart, dates: Dates) -> Reconciliation:
    """Compare each layer's actual row count with the count expected from the source."""
    dates = as_dates(dates)
    dispositions_df = materialize(
        count_rows_by_disposition(source, dates, mart.definition)
    )
    counts = {row.fate: row.row_count for row in dispositions_df.collect()}
    count_diffs = {}
    for store, dispositions in zip(
        mart.stores, (SILVER_DISPOSITIONS, SILVER_DISPOSITIONS, GOLD_DISPOSITIONS)
    ):
        expected = sum(counts[name] for name in dispositions)
        actual = store.read(dates).count()
        count_diffs[store.layer.name] = actual - expected
        level = logging.INFO if actual == expected else logging.WARNING
        log.log(
            level,
            "%s holds %d rows; the source calls for %d",
            store.path,
            actual,
            expected,
        )
    return Reconciliation(dispositions_df, count_diffs)
