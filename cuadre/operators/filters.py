"""Optional report filters. A None or empty parameter leaves the query plan unchanged.

Reports use different end-of-day boundaries, and downstream consumers rely on each report's convention.
All date predicates compare the stored timestamp with a literal to allow predicate pushdown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import timestamp_ntz_literal
from cuadre.functions.text import matches_search
from cuadre.parameters import Day, month_start, parse_day, parse_optional_day

EFFECTIVE_TIME = "fechaaplicacion"


def where_equal(df: DataFrame, col_name: str, value: str | None) -> DataFrame:
    """Keep rows where the column equals `value`."""
    return df.filter(F.col(col_name) == str(value)) if value else df


def where_matches(df: DataFrame, col_name: str, search: str | None) -> DataFrame:
    """Keep rows where the column contains the search text; see `matches_search`."""
    return df.filter(matches_search(col_name, search)) if search else df


def _filter_date_range(
    df: DataFrame, since: Day | None, until: Day | None, end_time: str
) -> DataFrame:
    start_date = parse_optional_day(since)
    end_date = parse_optional_day(until)
    if start_date:
        df = df.filter(F.col(EFFECTIVE_TIME) >= timestamp_ntz_literal(start_date))
    if end_date:
        df = df.filter(
            F.col(EFFECTIVE_TIME) <= timestamp_ntz_literal(end_date, end_time)
        )
    return df


def within_days(
    df: DataFrame, since: Day | None = None, until: Day | None = None
) -> DataFrame:
    """Keep rows with an effective time from the start of `since` to the end of `until`, inclusive."""
    return _filter_date_range(df, since, until, "23:59:59.999999")


def between_midnights(
    df: DataFrame, since: Day | None = None, until: Day | None = None
) -> DataFrame:
    """Keep rows with an effective time from the start of `since` to the start of `until`, inclusive."""
    return _filter_date_range(df, since, until, "00:00:00")


def until_cutoff(df: DataFrame, cutoff: Day) -> DataFrame:
    """Keep rows with an effective time up to 23:59:59 on `cutoff`, excluding later fractions of that second."""
    return _filter_date_range(df, None, parse_day(cutoff), "23:59:59")


def within_month(df: DataFrame, day: Day) -> DataFrame:
    """Keep rows with an effective time in the calendar month containing `day`."""
    start_date = month_start(parse_day(day))
    effective_time = F.col(EFFECTIVE_TIME)
    return df.filter(
        (effective_time >= timestamp_ntz_literal(start_date))
        & (effective_time < timestamp_ntz_literal(month_start(start_date, 1)))
    )
