"""Date and time helpers, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.columns import ColumnOrName, column, string_array_literal

# Month names as displayed in reports.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Sentinel values that the HR system uses for missing dates.
PLACEHOLDER_DATES = (date(1900, 1, 1), date(1900, 1, 2), date(1990, 1, 1))


def timestamp_ntz_literal(day: date, time_of_day: str = "00:00:00") -> Column:
    """Build a TIMESTAMP_NTZ literal. Comparisons against it support predicate pushdown."""
    return F.lit(f"{day.isoformat()} {time_of_day}").cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def real_date(
    day: ColumnOrName, placeholders: tuple[date, ...] = PLACEHOLDER_DATES
) -> Column:
    """Replace placeholder dates with null."""
    day = column(day)
    return F.when(~day.isin(*placeholders), day)


def month_name(day: ColumnOrName, names: tuple[str, ...] = SPANISH_MONTHS) -> Column:
    """Return the month name for a date."""
    return F.get(string_array_literal(names), F.month(day) - 1)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring_index(day_of(day).cast("string"), "-", 2)


def first_of_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day_of(day), "month")


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from `start` to `end` inclusive (both month starts), or none if `end` is earlier."""
    return F.explode(
        F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    )


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Compute age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    birth_yyyymmdd = (
        F.year(birth_date) * 10000
        + F.month(birth_date) * 100
        + F.dayofmonth(birth_date)
    )
    as_of_yyyymmdd = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return ((F.lit(as_of_yyyymmdd) - birth_yyyymmdd) / 10000).cast("int")


def strip_fractional_seconds(time_of_day: ColumnOrName) -> Column:
    """Strip fractional seconds from a time string, leaving HH:mm:ss."""
    return F.substring_index(time_of_day, ".", 1)
