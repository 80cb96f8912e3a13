"""Exact quantiles per key that, unlike Spark's `percentile`, do not buffer a key's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import skew_join
from cuadre.operators.running import with_running_aggregates, running_sum
from cuadre.sources.workspace import materialize


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's distinct non-null values with their positions among its `n` sorted values.

    Group the result by `keys` and aggregate it with `nearest_rank` or `interpolated`.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .count()
    )
    counts_df = materialize(counts_df, "value-counts")
    ranked_df = with_running_aggregates(
        counts_df, keys, ["value"], {"last_position": running_sum("count")}
    )
    return skew_join(
        ranked_df,
        counts_df.groupBy(*keys).agg(F.sum("count").alias("n")),
        keys,
        "inner",
        null_safe=True,
    )


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("last_position") >= position, F.col("value")))


def nearest_rank(share: float) -> Column:
    """Return an aggregate for the nearest-rank quantile: the value at 1-based position `ceil(n * share)`."""
    return _value_at(F.ceil(F.col("n") * F.lit(share).cast("decimal(7,6)")))


def interpolated(share: float) -> Column:
    """Return an aggregate for the quantile, linearly interpolated between the two nearest values."""
    offset = (F.col("n") - 1) * share
    lower = _value_at(F.floor(offset) + 1)
    upper = _value_at(F.ceil(offset) + 1)
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(offset - F.floor(offset))
    )
