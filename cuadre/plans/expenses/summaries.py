"""Expense summaries by month, employee, category, cost centre and work order."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import SPANISH_MONTHS, first_of_month, month_name
from cuadre.functions.documents import (
    POSTED,
    amount_if,
    area_of,
    has_status,
    line_amount,
)
from cuadre.functions.money import cast_money, coalesce_zero, total
from cuadre.functions.text import label, trim_to_null
from cuadre.operators.filters import within_days
from cuadre.operators.joins import skew_join, split_by_bloom_filter
from cuadre.operators.ordering import (
    ascending,
    descending,
    top_magnitude_buckets,
    magnitude_bucket,
    top_per_key,
)
from cuadre.parameters import TODAY, Day, month_start, parse_day
from cuadre.plans.expenses.lines import (
    read_reported_lines,
    join_lines_to_reports,
    aggregate_report_totals,
)
from cuadre.sources.schemas import LINES, ORDER_MASTER, REPORTS
from cuadre.sources.tables import read_table, read_tables
from cuadre.sources.workspace import materialize


def reports_per_month(
    spark: SparkSession, source: str, *, chronological: bool = False
) -> DataFrame:
    """Count expense reports per month, latest year first; months sort by name descending unless `chronological`."""
    monthly_counts = (
        read_table(spark, source, REPORTS)
        .groupBy(first_of_month("fechaaplicacion").alias("month"))
        .count()
    )
    labeled = monthly_counts.withColumns(
        {"anio": F.year("month"), "mes": month_name("month")}
    )
    ordered = labeled.orderBy(
        descending("month") if chronological else descending("anio", "mes")
    )
    return ordered.select("anio", "mes", F.col("count").alias("total_legalizaciones"))


def expense_total_per_employee(spark: SparkSession, source: str) -> DataFrame:
    """Sum expenses per employee ID and name variant, largest first. Lines with either amount null are not summed."""
    lines, reports = read_tables(spark, source, LINES, REPORTS)
    spent = F.sum(F.col("valorconfactura") + F.col("valorsinfactura"))
    return (
        join_lines_to_reports(
            lines.groupBy("legalizacion").agg(spent.alias("spent")), reports
        )
        .groupBy("empleado", "nombreempleado")
        .agg(cast_money(F.sum("spent")).alias("total_gastos"))
        .orderBy(*descending("total_gastos"), *ascending("empleado", "nombreempleado"))
    )


def expense_report_trend(
    spark: SparkSession, source: str, *, today: Day = TODAY, months: int = 3
) -> DataFrame:
    """Return expense report counts and amounts for the latest months up to `today`, with month-over-month changes."""
    if months < 1:
        raise ValueError("the trend needs at least one month")
    as_of = parse_day(today)
    month_starts = [month_start(as_of, -offset) for offset in range(months, -1, -1)]
    reports = within_days(read_table(spark, source, REPORTS), month_starts[0], as_of)
    month = first_of_month("fechaaplicacion")
    counts = [F.count_if(month == start) for start in month_starts]
    amounts = [total(amount_if(month == start, "valortotal")) for start in month_starts]
    trend = [
        F.struct(
            F.lit(month_starts[index]).alias("month_start"),
            counts[index].alias("reports"),
            amounts[index].alias("amount"),
            (counts[index] - counts[index - 1]).alias("reports_change"),
            cast_money(amounts[index] - amounts[index - 1]).alias("amount_change"),
        )
        for index in range(1, len(month_starts))
    ]
    return reports.agg(F.array(trend).alias("trend")).select(F.inline("trend"))


def reports_over_threshold(
    spark: SparkSession, source: str, *, threshold: Decimal = Decimal(1_000_000)
) -> DataFrame:
    """Return the expense reports whose line total exceeds `threshold`."""
    lines, reports = read_tables(spark, source, LINES, REPORTS)
    over_threshold = aggregate_report_totals(lines).filter(
        F.col("lines_total") > F.lit(threshold)
    )
    headers = reports.select(
        "codigo", "codigolegalizacion", "empleado", "nombreempleado", "fechaaplicacion"
    )
    return headers.join(over_threshold, "codigo").withColumnRenamed(
        "lines_total", "aprobado"
    )


def top_expenses_by_category(
    spark: SparkSession, source: str, *, count: int = 5
) -> DataFrame:
    """Return the top `count` expense lines by amount in each category, with the category total.

    The aggregation for the totals also counts lines per magnitude bucket, so only the top buckets need sorting.
    """
    lines, reports = read_tables(spark, source, LINES, REPORTS)
    bucket_key = ["categoria", "magnitude"]
    amount = line_amount()
    lines = lines.withColumns(
        {
            "categoria": label("categoria"),
            "amount": amount,
            "magnitude": magnitude_bucket(amount),
        }
    )
    bucket_stats = (
        join_lines_to_reports(lines, reports)
        .groupBy(bucket_key)
        .agg(F.count("*").alias("rows"), total("amount").alias("sum"))
    )
    bucket_stats = materialize(bucket_stats, "category-sums")
    top_bucket_lines, _ = split_by_bloom_filter(
        lines, top_magnitude_buckets(bucket_stats, ["categoria"], count), bucket_key
    )
    candidates = join_lines_to_reports(top_bucket_lines, reports).withColumnRenamed(
        "codigolegalizacion", "radicado"
    )
    top_lines = top_per_key(
        candidates, ["categoria"], [*descending("amount"), *ascending("codigo")], count
    )
    category_totals = bucket_stats.groupBy("categoria").agg(
        total("sum").alias("category_total")
    )
    return skew_join(
        top_lines, category_totals, "categoria", "inner", null_safe=True
    ).select(
        "categoria",
        "place",
        "codigo",
        "radicado",
        "empleado",
        cast_money("amount").alias("amount"),
        "category_total",
    )


def expense_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot expenses to one row per year, area and category, with one column per month."""
    lines = read_reported_lines(spark, source).withColumn(
        "spent_at", F.coalesce("fecharealgasto", "fechaaplicacion")
    )
    monthly_totals = (
        lines.filter(F.col("spent_at").isNotNull())
        .groupBy(
            F.year("spent_at").alias("anio"),
            area_of("codigolegalizacion").alias("area"),
            label("categoria").alias("categoria"),
            F.month("spent_at").alias("month"),
        )
        .agg(F.sum(line_amount()).alias("amount"))
    )
    month_columns = [
        total(amount_if(F.col("month") == number, "amount")).alias(name.lower())
        for number, name in enumerate(SPANISH_MONTHS, start=1)
    ]
    return monthly_totals.groupBy("anio", "area", "categoria").agg(
        *month_columns, total("amount").alias("total")
    )


def cost_center_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Sum posted expenses with and without invoice per sub-centre, with cost-centre subtotals and a grand total."""
    lines, reports = read_tables(spark, source, LINES, REPORTS)
    per_report = lines.groupBy("legalizacion", "centrocosto", "subcentrocosto").agg(
        F.count("*").alias("line_count"),
        F.sum("valorconfactura").alias("with_invoice"),
        F.sum("valorsinfactura").alias("without_invoice"),
    )
    posted = join_lines_to_reports(per_report, reports.filter(has_status(POSTED)))
    # Flag each report's first row per cost centre and overall, so the rollup needs no distinct count.
    report_window = Window.partitionBy("codigo").orderBy("centrocosto")
    row_number = F.row_number().over(report_window)
    flagged = posted.withColumns(
        {
            "opens_center": row_number == F.rank().over(report_window),
            "opens_report": row_number == 1,
        }
    )
    # A rollup of empty input has no grand total, so add a row of nulls and filter out its extra groups afterwards.
    padded = flagged.unionByName(
        spark.range(1, numPartitions=1), allowMissingColumns=True
    )
    tier = (
        F.when(F.grouping_id() == 0, "subcenter")
        .when(F.grouping_id() == 1, "center")
        .otherwise("all")
    )
    report_count = (
        F.when(F.grouping_id() == 0, F.count("codigo"))
        .when(F.grouping_id() == 1, F.count_if("opens_center"))
        .otherwise(F.count_if("opens_report"))
    )
    return (
        padded.rollup("centrocosto", "subcentrocosto")
        .agg(
            tier.alias("tier"),
            coalesce_zero(F.sum("line_count")).alias("line_count"),
            report_count.alias("reports"),
            total("with_invoice").alias("with_invoice"),
            total("without_invoice").alias("without_invoice"),
        )
        .filter((F.col("line_count") > 0) | (F.col("tier") == "all"))
        .select(
            "tier",
            "centrocosto",
            "subcentrocosto",
            "line_count",
            "reports",
            "with_invoice",
            "without_invoice",
        )
    )


def work_order_spend_vs_contract(spark: SparkSession, source: str) -> DataFrame:
    """Compare posted travel spending per work order with its contracted value in the work-order master."""
    lines, reports, order_master = read_tables(
        spark, source, LINES, REPORTS, ORDER_MASTER
    )
    per_report = (
        lines.groupBy("legalizacion", trim_to_null("ot").alias("orden"))
        .agg(F.sum(line_amount()).alias("spent"))
        .filter(F.col("orden").isNotNull())
    )
    spending = (
        join_lines_to_reports(per_report, reports.filter(has_status(POSTED)))
        .groupBy("orden")
        .agg(total("spent").alias("spent"), F.count("*").alias("reports"))
    )
    contract_value = F.col("vr_contratado")
    contracts = order_master.groupBy(trim_to_null("orden").alias("orden")).agg(
        F.lit(True).alias("in_master"),
        F.max(F.when(F.abs(contract_value) < float("inf"), contract_value)).alias(
            "vr_contratado"
        ),
    )
    return spending.join(contracts, "orden", "left").withColumns(
        {
            "in_master": F.col("in_master").isNotNull(),
            "spent_share": F.when(
                contract_value > 0, F.col("spent").cast("double") / contract_value
            ),
        }
    )
