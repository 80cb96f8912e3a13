"""Helpers for cleaning manually entered text. Trimming removes leading and trailing spaces, but not tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.columns import ColumnOrName, column


def is_non_blank(text: ColumnOrName) -> Column:
    """Build a predicate that filters out null, empty and space-only strings."""
    return F.trim(text) != ""


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim text and convert empty strings to null, so that blank join keys never match."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase text, preserving accents."""
    return F.upper(F.trim(text))


def label(text: ColumnOrName) -> Column:
    """Normalize a grouping key such as category or city, converting blanks to null."""
    return F.upper(trim_to_null(text))


def id_number(text: ColumnOrName) -> Column:
    """Parse an ID as a bigint, returning null unless it is 1 to 18 digits after trimming."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def digits_value(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint, returning null if it is space-padded, signed or out of range."""
    text = column(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def decimal_from_text(
    text: ColumnOrName, digits: int = 16, decimals: int = 2
) -> Column:
    """Parse a string as an exact decimal, returning null if it is blank, malformed or would require rounding."""
    fraction_pattern = rf"(\.[0-9]{{1,{decimals}}})?" if decimals else ""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A-?[0-9]{{1,{digits}}}{fraction_pattern}\z"),
        trimmed.try_cast(f"decimal({digits + decimals},{decimals})"),
    )


def yes_no(flag: ColumnOrName) -> Column:
    """Map true to SI, and false or null to NO."""
    return F.when(column(flag), "SI").otherwise("NO")


def snake_case(text: ColumnOrName) -> Column:
    """Convert a header to snake_case. Accented letters act as separators: UBICACIÓN becomes ubicaci_n."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), F.lit("_"))


def strip_accents(text: ColumnOrName) -> Column:
    """Uppercase text and strip Spanish vowel accents, for matching against user input."""
    return F.translate(F.upper(text), "ÁÉÍÓÚÜ", "AEIOUU")


def matches_search(text: ColumnOrName, search_term: str) -> Column:
    """Check whether text contains the search term, ignoring case. `_` and `%` act as SQL LIKE wildcards."""
    return column(text).ilike("%" + search_term.replace("\\", "\\\\") + "%")
