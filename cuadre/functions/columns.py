"""Helpers for column references and literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Coerce a Column or column name to a Column, so helpers accept either, like Spark's built-in functions."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces, common in headers, are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM as a single value to avoid one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
