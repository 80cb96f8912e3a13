"""Detect duplicate and outlier expense lines for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import day_of
from cuadre.functions.documents import line_amount
from cuadre.functions.money import cast_money
from cuadre.functions.text import label, is_non_blank
from cuadre.operators.joins import skew_join
from cuadre.operators.quantiles import nearest_rank, ranked_values
from cuadre.plans.expenses.lines import read_reported_lines
from cuadre.sources.schemas import LINES
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import materialize

# Tukey's outer fence: this many interquartile ranges above the third quartile.
IQR_FENCE_MULTIPLIER = 3


def duplicate_expense_claims(spark: SparkSession, source: str) -> DataFrame:
    """Find expenses with the same date, category and amount that an employee claimed on multiple reports."""
    return (
        read_reported_lines(spark, source)
        .filter(
            is_non_blank("empleado")
            & F.col("fecharealgasto").isNotNull()
            & (line_amount() > 0)
        )
        .groupBy(
            F.trim("empleado").alias("cedula"),
            day_of("fecharealgasto").alias("spent_on"),
            label("categoria").alias("categoria"),
            cast_money(line_amount()).alias("amount"),
        )
        .agg(
            F.count_distinct("codigo").alias("reports"),
            F.count("*").alias("line_count"),
            F.min("codigo").alias("first_report"),
            F.max("codigo").alias("last_report"),
        )
        .filter(F.col("reports") > 1)
    )


def expense_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find expense lines above their category's upper Tukey fence, computed from exact quartiles."""
    lines_df = (
        read_table(spark, source, LINES)
        .withColumns({"categoria": label("categoria"), "amount": line_amount()})
        .select("legalizacion", "ot", "fecharealgasto", "categoria", "amount")
        .filter(F.col("amount") > 0)
    )
    q1, q3 = nearest_rank(0.25), nearest_rank(0.75)
    fences_df = (
        ranked_values(lines_df, ["categoria"], "amount")
        .groupBy("categoria")
        .agg(cast_money(q3 + IQR_FENCE_MULTIPLIER * (q3 - q1)).alias("fence"))
    )
    # Materializing gives the fences a known size, so Spark can broadcast them and avoid shuffling the lines.
    joined_df = skew_join(
        lines_df, materialize(fences_df, "fences"), "categoria", "inner", null_safe=True
    )
    return joined_df.filter(F.col("amount") > F.col("fence")).withColumn(
        "amount", cast_money("amount")
    )
