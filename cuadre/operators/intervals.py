"""Point-in-interval lookup that avoids a range join between each key's days and intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Added to the days since the Unix epoch so that every date maps to a positive number.
_DAY_OFFSET = 2**31


def max_covering_candidate(
    days_df: DataFrame, intervals_df: DataFrame, key: str
) -> DataFrame:
    """Return the maximum `candidate` among the key's intervals that cover each distinct (`key`, `day`).

    Intervals span `first_day` to `last_day`; both bounds are inclusive and non-null. Days not
    covered by any interval are omitted.

    The date range is recursively bisected into aligned blocks. Each interval is split at the
    coarsest block boundary it contains, leaving a suffix of one block and a prefix of the next.
    Whether a suffix or prefix covers a day depends on only one endpoint, so the result is a running
    maximum within the block. Both inputs are pre-aggregated, so the rows per key are bounded by the
    date range regardless of input size.
    """
    endpoints_df = _split_at_boundary(intervals_df, key)
    levels_df = endpoints_df.select(key, "level").distinct()
    probes_df = days_df.select(key, "day").dropna().distinct().join(levels_df, key)
    events_df = endpoints_df.unionByName(
        probes_df.withColumn("number", _day_number("day")), allowMissingColumns=True
    )

    block = F.expr("shiftright(number, level)")
    sweep_order = F.when(block % 2 == 0, F.col("number")).otherwise(-F.col("number"))
    running_max_df = events_df.withColumn(
        "candidate",
        F.max("candidate").over(
            Window.partitionBy(key, "level", block).orderBy(sweep_order)
        ),
    )
    covered_df = running_max_df.filter(
        F.col("day").isNotNull() & F.col("candidate").isNotNull()
    )
    return covered_df.groupBy(key, "day").agg(F.max("candidate").alias("candidate"))


def _day_number(date_col: str) -> Column:
    return F.unix_date(date_col).cast("bigint") + _DAY_OFFSET


def _split_at_boundary(intervals_df: DataFrame, key: str) -> DataFrame:
    """Explode intervals into their endpoints, with `level` as the highest bit in which the day numbers differ."""
    start = _day_number("first_day")
    end = _day_number("last_day")
    endpoints_df = intervals_df.filter(start <= end).select(
        key,
        (F.length(F.bin(start.bitwiseXOR(end))) - 1).alias("level"),
        F.explode(F.array(start, end)).alias("number"),
        "candidate",
    )
    return endpoints_df.groupBy(key, "level", "number").agg(
        F.max("candidate").alias("candidate")
    )
