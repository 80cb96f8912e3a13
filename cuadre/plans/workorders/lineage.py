"""Trace the lineage of renumbered work orders back to the original order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.documents import line_amount
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import trim_to_null
from cuadre.operators.hierarchy import trace_to_root
from cuadre.operators.joins import flag_selected_keys
from cuadre.sources.schemas import LINES, ORDER_MASTER
from cuadre.sources.tables import read_tables


def build_order_lineage(master: DataFrame, expense_lines: DataFrame) -> DataFrame:
    """Return each order's predecessor, original order and total travel spending across itself and its ancestors."""
    edges = master.select(
        trim_to_null("orden").alias("node"),
        trim_to_null("orden_vieja_nueva").alias("replaced"),
    )
    edges = edges.filter(F.col("node").isNotNull())
    has_valid_parent = (F.col("is_listed") == 1) & (F.col("replaced") != F.col("node"))
    orders = (
        flag_selected_keys(
            edges,
            edges.select(F.col("node").alias("replaced")),
            "replaced",
            "is_listed",
        )
        .groupBy("node")
        .agg(F.min(F.when(has_valid_parent, F.col("replaced"))).alias("parent"))
    )
    spending_by_order = expense_lines.groupBy(trim_to_null("ot").alias("node")).agg(
        F.sum(line_amount()).alias("spent")
    )
    return trace_to_root(
        orders.join(spending_by_order, "node", "left").withColumn(
            "amount", coalesce_zero("spent")
        )
    ).select(
        F.col("node").alias("orden"),
        F.col("parent").alias("predecessor"),
        F.col("root").alias("original"),
        F.col("depth").cast("int").alias("renewals"),
        F.col("path_total").alias("chain_spent"),
        "circular",
    )


def work_order_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace renumbered work orders back to the original order and compute cumulative travel spending."""
    return build_order_lineage(*read_tables(spark, source, ORDER_MASTER, LINES))
