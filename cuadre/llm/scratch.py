"""Helpers for the corpus operators' intermediate tables, whose shuffle files are too large to leave on disk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.sources.workspace import materialize, eager_shuffle_cleanup


def save(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and read it back."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def totals(rows: DataFrame, *aggregates: Column) -> list[int]:
    """Compute global aggregates, replacing null results (e.g. from an empty DataFrame) with 0."""
    return [value or 0 for value in rows.agg(*aggregates).first()]


def most_frequent(counts_df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest counts. Tied rows are either all kept or all dropped.

    The cutoff comes from a histogram of the counts. Sorting would send `limit` rows from every partition to one task.
    """
    total = 0
    for value, freq in (
        counts_df.groupBy(count_col)
        .agg(F.count("*"))
        .orderBy(F.desc(count_col))
        .limit(limit + 1)
        .collect()
    ):
        total += freq
        if total > limit:
            return counts_df.filter(F.col(count_col) > value)
    return counts_df


def bounded_sample(rows: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Sample at most `limit` of `row_count` rows in pseudorandom order. Hashing the key makes this deterministic."""
    unit_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 53)) / (1 << 53)
    return (
        rows.filter(unit_hash < (1.2 * limit + 100) / max(row_count, 1))
        .orderBy(unit_hash, key)
        .limit(limit)
    )
