"""Sorting and ranking.

The ERP database sorts null as the largest value and Spark as the smallest,
so every sort in this library specifies its null ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import ColumnOrName, column

MAGNITUDES_PER_DOUBLING = 3


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [column(name).asc_nulls_last() for name in columns]


def descending(*columns: ColumnOrName) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [column(name).desc_nulls_first() for name in columns]


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Sort without sending all tied rows to a single task.

    Ties are broken by source partition ID, so tied rows stay as distributed as in the input.
    Unlike a random salt, the partition ID is stable across task retries.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `place`.

    For `n` up to 1000, Spark applies the per-key limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def magnitude_bucket(amount: ColumnOrName) -> Column:
    """Map an amount to a monotonically non-decreasing logarithmic bucket, preserving nulls."""
    value = column(amount).cast("double")
    return (F.signum(value) * F.log2(1 + F.abs(value)) * MAGNITUDES_PER_DOUBLING).cast(
        "int"
    )


def top_magnitude_buckets(
    counts_df: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    """Return the buckets containing each key's top `n` amounts, given a `rows` count per key and `magnitude`.

    Counting requires no sort, and only the rows in these buckets need to be ranked. Null amounts sort last.
    """
    descending_window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("magnitude")
    )
    preceding_count = F.sum("rows").over(descending_window) - F.col("rows")
    return (
        counts_df.withColumn("higher", preceding_count)
        .filter(F.col("higher") < n)
        .select(*keys, "magnitude")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order, 1).drop("place")


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the global top `n` rows, with a 1-based row number in `place`. The limit is applied before the window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )
