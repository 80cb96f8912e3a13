"""Skew-tolerant running sums and maxima per key.

A window partitioned by employee sorts each employee's rows in a single task, and one account can hold
a third of the ledger. To avoid this skew, rows are split into similarly sized slices by (key, order):

1. A small, single-pass random sample provides the cut points (slice boundaries). They only affect
   how the work is distributed, never the result.
2. The window is partitioned by key and slice.
3. The few keys that contain a cut point get the aggregate of their preceding slices from a lookup
   table with at most three rows per cut point.

The input rows are shuffled once, as with a regular window.
"""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cuadre.functions.columns import ColumnOrName, column, quoted

# Multiple slices per task balance out variance in slice size. The cap limits the data collected and broadcast.
SLICES_PER_PARTITION = 8
MAX_CUTS = 30_000
# Minimum rows per task for sorted output, to avoid over-partitioning.
MIN_TASK_ROWS = 4096
# A partition of n rows contributes roughly this value times log(n) sample candidates.
ENTRIES_PER_PARTITION = 1024

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Measure(NamedTuple):
    """A running aggregate: its input value, aggregate function and function for merging two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> Measure:
    """Define a running sum that ignores nulls. The sum is null until the first non-null value."""
    return Measure(
        column(value), F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: ColumnOrName) -> Measure:
    """Define a running maximum that ignores nulls."""
    return Measure(column(value), F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Measure],
    spread_like: DataFrame | None = None,
    sort: bool = False,
    spread_ties_by: Column | None = None,
    compute_once: bool = False,
) -> DataFrame:
    """Add a column for each measure, aggregated over the key's rows up to and including the current sort position.

    Equivalent to `aggregate OVER (PARTITION BY key ORDER BY order)`: the order is ascending with
    nulls first, null keys form their own group, and tied rows share the same value.

    Sampling the cut points eagerly scans the key and order columns once. If `rows` is expensive to
    compute, pass a cheaper DataFrame with those columns and a similar distribution as `spread_like`.

    With `sort`, slices are range-partitioned instead of hash-partitioned, so the same shuffle also
    sorts the result by `key` (nulls last) and then by `order`. If `compute_once` is also set, the
    slice totals reuse that shuffle instead of a second, column-pruned scan of `rows`.

    A large group of tied rows keeps its input distribution, unless `spread_ties_by` is given to salt it.
    """
    cut_points = _CutPoints(rows if spread_like is None else spread_like, key, order)

    # Rows equal to a cut point form a slice of ties, so they all take that slice's closing value.
    # They need no window, so even a very large group of ties can stay distributed across many tasks.
    is_cut_point = F.col("_slice") % 2 == 1
    tie_salt = F.spark_partition_id() if spread_ties_by is None else spread_ties_by
    sliced_df = cut_points.assign_slices(rows, of_all_keys=sort).withColumn(
        "_spread", F.when(is_cut_point, tie_salt)
    )
    partition_cols = [*key, "_slice", "_spread"]
    if sort:
        sliced_df = sliced_df.withColumns(
            {
                "_task": cut_points.task(),
                **{f"_no_{name}": F.isnull(name) for name in key},
            }
        )
        partition_cols = [
            "_task",
            *(col for name in key for col in (f"_no_{name}", name)),
            "_slice",
            "_spread",
        ]
        sliced_df = sliced_df.repartitionById(cut_points.tasks, "_task")
    if sort and compute_once:
        # The generator blocks column pruning by either consumer, so Spark reuses the same shuffle for both.
        totals_input_df = sliced_df = sliced_df.select(
            "_task", F.inline(F.array(F.struct(*sliced_df.drop("_task").columns)))
        )
    else:
        totals_input_df = cut_points.assign_slices(rows)
    totals_df = _compute_slice_totals(
        totals_input_df.filter(cut_points.key_is_cut), key, measures
    )
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order)
    partial_df = sliced_df.withColumns(
        {
            f"_local_{name}": m.aggregate(m.value).over(slice_window)
            for name, m in measures.items()
        }
    )
    join_condition = (F.struct(*key) == F.col("_cut_key")) & (
        F.col("_slice") == F.col("_cut_slice")
    )
    result_cols = [
        F.when(is_cut_point, F.col(f"_closing_{name}"))
        .otherwise(measure.combine(F.col(f"_opening_{name}"), F.col(f"_local_{name}")))
        .alias(name)
        for name, measure in measures.items()
    ]
    return partial_df.join(F.broadcast(totals_df), join_condition, "left").select(
        *rows.columns, *result_cols
    )


def _get_partition_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _sample_positions(positions_df: DataFrame, num_buckets: int) -> DataFrame:
    """Sample up to `num_buckets` rows without a row count, keeping the lowest random priority (`ticket`) per bucket.

    The priority threshold decreases as a row's offset within its partition grows, so few rows pass
    the initial filter.
    """
    row_offset = F.monotonically_increasing_id() % (1 << 33)
    candidates_df = positions_df.withColumn("ticket", F.rand(0)).withColumn(
        "bar", F.col("ticket") * row_offset
    )
    bucket = F.pmod(F.xxhash64("ticket"), F.lit(num_buckets))
    sampled_row = F.min_by(F.struct(*positions_df.columns, "ticket"), "ticket").alias(
        "winner"
    )
    return (
        candidates_df.filter(F.col("bar") < ENTRIES_PER_PARTITION)
        .groupBy(bucket)
        .agg(sampled_row)
        .select("winner.*")
    )


class _CutPoints:
    """Up to `MAX_CUTS` sampled slice boundaries, embedded as plan literals so they are stable across task retries."""

    def __init__(
        self, rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
    ) -> None:
        sort_cols = [*(col for name in key for col in (F.isnull(name), name)), *order]
        self.position = F.struct(
            *(column(col).alias(f"p{index}") for index, col in enumerate(sort_cols))
        )
        key_hash_sql = f"xxhash64({', '.join(map(quoted, key))})"
        positions_df = rows.select(
            self.position.alias("position"), F.expr(key_hash_sql).alias("key_hash")
        )
        num_partitions = _get_partition_count(rows.sparkSession)
        sample_df = (
            _sample_positions(
                positions_df, min(SLICES_PER_PARTITION * num_partitions, MAX_CUTS)
            )
            .orderBy("position")
            .limit(MAX_CUTS)
        )
        samples = sample_df.select(
            F.to_json("position", _TIMESTAMP_FORMAT_OPTIONS).alias("text"),
            "key_hash",
            "ticket",
        ).collect()
        key_hashes = {row.text: row.key_hash for row in samples}
        self.draws_below = list(
            itertools.accumulate(
                Counter(row.text for row in samples).values(), initial=0
            )
        )
        estimated_rows = (
            len(samples) ** 2 / sum(row.ticket for row in samples) if samples else 1
        )
        self.tasks = min(num_partitions, math.ceil(estimated_rows / MIN_TASK_ROWS))

        hash_literals = ", ".join(
            f"{key_hash}L" for key_hash in sorted(set(key_hashes.values()))
        )
        self.key_is_cut = (
            F.expr(f"{key_hash_sql} IN ({hash_literals})")
            if hash_literals
            else F.lit(False)
        )

        def parse_positions(json_positions: list[str]) -> Column:
            array_type = ArrayType(positions_df.schema["position"].dataType)
            return F.from_json(F.lit(f"[{','.join(json_positions)}]"), array_type)

        # Build the levels of a binary search tree: the midpoint, then the two quarter points, and so on.
        points = list(key_hashes)
        steps = [2**bit for bit in reversed(range(len(points).bit_length()))]
        self.levels = [parse_positions(points[step - 1 :: 2 * step]) for step in steps]
        self.points = parse_positions(points)

    def task(self) -> Column:
        """Map slices to partition IDs in ascending order. A frequently sampled point spans a range of partitions."""
        cumulative_counts = F.from_json(F.lit(str(self.draws_below)), "array<bigint>")
        start, end = (
            F.get(cumulative_counts, F.shiftright(F.col("_slice") + offset, 1))
            for offset in (0, 1)
        )
        sample_index = start + F.when(
            end > start, F.pmod(F.xxhash64("_spread"), end - start)
        ).otherwise(0)
        return (sample_index * self.tasks / (self.draws_below[-1] + 1)).cast("int")

    def assign_slices(self, rows: DataFrame, of_all_keys: bool = False) -> DataFrame:
        """Add `_slice`: twice the number of cut points below the row, plus 1 if the row equals a cut point.

        Keys without a cut point get slice 0, unless `of_all_keys` is set.

        The binary search uses one projection per level to stay within codegen. Its result passes through
        a single-row generator as an optimizer barrier; otherwise every level would be inlined into the next.
        """
        row_position = F.col("_position")
        node = F.col("_slice")
        position_expr = (
            self.position if of_all_keys else F.when(self.key_is_cut, self.position)
        )
        rows = rows.withColumns({"_position": position_expr, "_slice": F.lit(0)})
        for level in self.levels:
            rows = rows.withColumn(
                "_slice",
                2 * node + F.when(row_position > F.get(level, node), 1).otherwise(0),
            )
        is_cut_point = F.when(row_position == F.get(self.points, node), 1).otherwise(0)
        return rows.withColumn(
            "_slice", F.explode(F.array(2 * node + is_cut_point))
        ).drop("_position")


def _compute_slice_totals(
    sliced_df: DataFrame, key: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute each measure's opening and closing value per slice of the split keys (at most 3 x `MAX_CUTS` rows)."""
    per_slice_df = sliced_df.groupBy(*key, F.col("_slice").alias("_cut_slice")).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    cumulative_window = Window.partitionBy(*key).orderBy("_cut_slice")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    return per_slice_df.select(
        F.struct(*key).alias("_cut_key"),
        "_cut_slice",
        *(
            m.aggregate(name).over(preceding_window).alias(f"_opening_{name}")
            for name, m in measures.items()
        ),
        *(
            m.aggregate(name).over(cumulative_window).alias(f"_closing_{name}")
            for name, m in measures.items()
        ),
    )
