"""Date argument parsing and the monthly snapshot calendar."""

import re
from collections.abc import Iterable
from datetime import date

DateLike = date | str
Dates = DateLike | Iterable[DateLike]

DATE_ARGUMENT_PATTERN = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def as_date(value: DateLike) -> date:
    """Parse a date argument, raising ValueError unless it is a valid year-month-day date."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    match = re.fullmatch(DATE_ARGUMENT_PATTERN, str(value))
    if not match:
        raise ValueError(f"{value!r} is not a date written year-month-day")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real day: {error}") from None


def as_dates(values: Dates) -> list[date]:
    """Parse one or more date arguments into a sorted, deduplicated list."""
    if isinstance(values, date | str):
        return [as_date(values)]
    return sorted({as_date(value) for value in values})


def month_starts(start: DateLike, end: DateLike) -> list[date]:
    """Return the first day of each month from the month of `start` through the month of `end`."""
    start_month, end_month = (
        bound.year * 12 + bound.month - 1 for bound in (as_date(start), as_date(end))
    )
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(start_month, end_month + 1)
    ]
