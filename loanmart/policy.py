"""The lender's business rules, used as default arguments by the operators."""

from dataclasses import dataclass
from datetime import date

from loanmart.dates import month_starts


@dataclass(frozen=True)
class LabelDefinition:
    """A loan is bad if it is at least `min_dpd` days past due in month on book `at_mob`."""

    min_dpd: int
    at_mob: int

    @property
    def name(self) -> str:
        return f"{self.min_dpd}dpd_{self.at_mob}mob"


# The monthly snapshots that the mart covers.
CALENDAR = tuple(month_starts("2023-01-01", "2024-12-01"))
LATEST_SNAPSHOT = CALENDAR[-1]

# A loan is bad at 30+ days past due. It is labelled at month on book 6; its outcome is final at 10.
BAD_DPD = 30
STANDARD_LABEL = LabelDefinition(min_dpd=BAD_DPD, at_mob=6)
FINAL_MOB = 10

# Loans disbursed before this date have had time to mature within the calendar.
COMPLETED_BEFORE = date(2024, 1, 1)

# Retention cutoff: borrowers last seen before this date have been inactive for a year and are purged.
RETAIN_FROM = date(2024, 1, 1)

# Maximum difference at which two amounts are treated as equal during reconciliation.
MONEY_TOLERANCE = 0.05
