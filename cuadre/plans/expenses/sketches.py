"""Approximate aggregations using mergeable sketches, computed in a single pass with minimal shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import first_of_month, month_label
from cuadre.functions.documents import area_of, cost_object, line_amount
from cuadre.functions.money import cast_money
from cuadre.functions.text import label, is_non_blank
from cuadre.plans.expenses.lines import read_reported_lines
from cuadre.sources.schemas import LEDGER, LINES
from cuadre.sources.tables import read_table

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096
# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch tracking this many values has a count error of at most 0.05% of the total row count.
TRACKED_COST_OBJECTS = 6000
# Number of groups used to merge frequent-items sketches in parallel before the final merge.
MERGE_GROUPS = 256


def approx_expense_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of expense amounts per category and city."""
    # The sketch stores integer cents, so each percentile exactly matches an amount in the group.
    amount_cents = (line_amount() * 100).cast("bigint")
    sketches_df = (
        read_reported_lines(spark, source)
        .groupBy(label("categoria").alias("categoria"), label("ciudad").alias("ciudad"))
        .agg(
            F.count("*").alias("line_count"),
            F.kll_sketch_agg_bigint(amount_cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    percentile_columns = [
        cast_money(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).cast(
                "decimal(20,0)"
            )
            / 100
        ).alias(name)
        for name, quantile in PERCENTILES.items()
    ]
    return sketches_df.select("categoria", "ciudad", "line_count", *percentile_columns)


def approx_distinct_travellers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of employees with ledger activity per area, by month, by year and overall."""
    monthly_df = (
        read_table(spark, source, LEDGER)
        .filter(F.col("fechaaplicacion").isNotNull() & is_non_blank("empleado"))
        .groupBy(
            area_of("numerodocumento").alias("area"),
            first_of_month("fechaaplicacion").alias("month"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg(F.trim("empleado"), DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    month = month_label("month")
    periods = F.array(month, F.substring_index(month, "-", 1), F.lit("all"))
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("area", "period")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers"),
        )
    )


def approx_frequent_cost_objects(
    spark: SparkSession, source: str, *, min_share: float = 0.005
) -> DataFrame:
    """Return the work orders and cost centres that appear on at least `min_share` of lines, with approximate counts.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    error_bound = 0.0005
    if not 2 * error_bound <= min_share <= 1:
        raise ValueError(f"min_share must lie between {2 * error_bound} and 1")
    share_threshold = min_share - error_bound
    cost_objects_df = read_table(spark, source, LINES).select(
        cost_object().alias("ot_cc"),
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group"),
    )
    partial_sketches_df = cost_objects_df.groupBy("merge_group").agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k_accumulate(ot_cc, {TRACKED_COST_OBJECTS})").alias(
            "sketch"
        ),
    )
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("all_lines"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_COST_OBJECTS})").alias("sketch"),
    )
    candidates_df = merged_df.select(
        "all_lines",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {TRACKED_COST_OBJECTS})")),
    )
    return candidates_df.filter(
        F.col("count") >= F.col("all_lines") * share_threshold
    ).select(
        F.col("item").alias("ot_cc"), F.col("count").alias("line_count"), "all_lines"
    )
