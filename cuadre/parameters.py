"""Date and month parsing for job parameters, and the default reporting period."""

import re
from datetime import date, datetime

Day = date | str

# Default reporting dates, used when the caller provides none.
TODAY = "2026-12-15"
YEAR_START = "2026-01-01"
YEAR_END = "2026-12-31"
CLOSING_MONTH = "2026-11"


def parse_day(value: Day) -> date:
    """Parse a date object or YYYY-MM-DD string. Raise `ValueError` for any other input."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return date.fromisoformat(value)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{value!r} is not a day in YYYY-MM-DD form") from error
    raise ValueError(f"{value!r} is not a day in YYYY-MM-DD form")


def parse_optional_day(value: Day | None) -> date | None:
    """Parse like `parse_day`, but return None for None or an empty string."""
    return parse_day(value) if value else None


def parse_month(value: str) -> date:
    """Parse a YYYY-MM string and return the first day of that month."""
    try:
        return parse_day(f"{value}-01")
    except ValueError as error:
        raise ValueError(f"{value!r} is not a month in YYYY-MM form") from error


def parse_month_range(start_month: str, end_month: str) -> tuple[date, date]:
    """Return the first days of both months. Raise `ValueError` if `end_month` precedes `start_month`."""
    start = parse_month(start_month)
    end = parse_month(end_month)
    if end < start:
        raise ValueError(
            f"the last month {end_month} lies before the first month {start_month}"
        )
    return start, end


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the one containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
