"""Accounting load files: travel costs per report and work order, with generated keys."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.documents import POSTED, cost_object, line_amount
from cuadre.functions.money import whole_pesos
from cuadre.functions.text import id_number, is_non_blank
from cuadre.operators.filters import between_midnights, where_equal
from cuadre.operators.running import with_running_aggregates, running_sum
from cuadre.parameters import Day
from cuadre.plans.expenses.lines import read_reported_lines
from cuadre.session import run_concurrently
from cuadre.sources.reports import TYPED_ID, Report
from cuadre.sources.workspace import materialize

# The columns, headers and sort order that the accounting system expects for each load file.
COST_DETAIL = Report(
    "work_order_cost_detail",
    {
        "documento_identidad": "DOCUMENTO DE IDENTIDAD",
        "ot_cc": "OT-CC",
        "centro_costo": "CENTRO DE COSTO",
        "sub_centro": "SUB CENTRO",
        "radicado": "RADICADO",
        "valor_ot": "VALOR OT",
    },
    order=("radicado", "ot_cc"),
    numeric_id="documento_identidad",
)
COST_SUMMARY = Report(
    "work_order_cost_summary",
    {
        "empleado": "EMPLEADO",
        "aprobado": "APROBADO",
        "ot_cc": "OT-CC",
        "cc": "CC",
        "sub_centro": "SUB CENTRO",
        "cedula": "CEDULA",
        "radicado": "RADICADO",
        "llave": "LLAVE",
    },
    order=("nombreempleado", "radicado"),
    numeric_id="cedula",
)
DATALOAD = Report(
    "monthly_dataload",
    {
        "radicado": "RADICADO",
        "documento_identidad": "DOCUMENTO DE IDENTIDAD",
        "ot_cc": "OT-CC",
        "aprobado": "APROBADO",
        "llave": "LLAVE",
    },
    order=("fechaaplicacion", "radicado", "llave"),
)
PERIOD_DATALOAD = replace(DATALOAD, name="monthly_dataload_for_period")

_CHARGE_KEY_COLUMNS = (
    "empleado",
    "codigolegalizacion",
    "ot",
    "centrocosto",
    "subcentrocosto",
)


def posted_order_charges(lines_df: DataFrame) -> DataFrame:
    """Return posted lines charged to a work order, with their `amount`. Whitespace-padded statuses do not match."""
    posted_df = lines_df.filter(is_non_blank("ot") & (F.upper("estado") == POSTED))
    return posted_df.select(
        *_CHARGE_KEY_COLUMNS, "nombreempleado", line_amount().alias("amount")
    )


def build_cost_detail(charges_df: DataFrame) -> DataFrame:
    """Sum charges by employee, report, work order and cost centre."""
    return (
        charges_df.groupBy(*_CHARGE_KEY_COLUMNS)
        .agg(whole_pesos(F.sum("amount")).alias("valor_ot"))
        .toDF(TYPED_ID, "radicado", "ot_cc", "centro_costo", "sub_centro", "valor_ot")
        .withColumn("documento_identidad", id_number(TYPED_ID))
    )


def build_cost_summary(charges_df: DataFrame) -> DataFrame:
    """Like `build_cost_detail`, but also group by the raw employee name and add the ID-ORDER-AMOUNT match key."""
    separator = F.lit("-")
    return (
        charges_df.groupBy(*_CHARGE_KEY_COLUMNS, "nombreempleado")
        .agg(whole_pesos(F.sum("amount")).alias("aprobado"))
        .toDF(
            TYPED_ID,
            "radicado",
            "ot_cc",
            "cc",
            "sub_centro",
            "nombreempleado",
            "aprobado",
        )
        .withColumns(
            {
                "empleado": F.upper("nombreempleado"),
                "cedula": id_number(TYPED_ID),
                "llave": F.concat(
                    TYPED_ID,
                    separator,
                    "ot_cc",
                    separator,
                    F.col("aprobado").cast("string"),
                ),
            }
        )
    )


def build_keyed_dataload(lines_df: DataFrame) -> DataFrame:
    """Sum lines by report and cost object, and add a CODE-NUMBER key numbered within each document code."""
    charges_df = lines_df.groupBy(
        F.col("codigolegalizacion").alias("radicado"),
        F.col("empleado").alias("documento_identidad"),
        "fechaaplicacion",
        cost_object().alias("ot_cc"),
    ).agg(whole_pesos(F.sum(line_amount())).alias("aprobado"))
    # Any number of reports can share a reused or blank code, so number rows with a running count to handle the skew.
    sort_columns = ["ot_cc", F.isnull("documento_identidad"), "documento_identidad"]
    sort_columns += [F.isnull("fechaaplicacion"), "fechaaplicacion"]
    numbered_df = with_running_aggregates(
        materialize(charges_df, "charges"),
        ["radicado"],
        sort_columns,
        {"number": running_sum(F.lit(1))},
    )
    return numbered_df.withColumn(
        "llave", F.concat("radicado", F.lit("-"), F.col("number").cast("string"))
    ).drop("number")


def work_order_cost_detail(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the load file of posted travel costs per employee, work order, cost centre and report."""
    charges_df = posted_order_charges(read_reported_lines(spark, source))
    return COST_DETAIL.publish(build_cost_detail(charges_df), output)


def work_order_cost_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the posted travel costs per work order with the employee's name and a match key."""
    charges_df = posted_order_charges(read_reported_lines(spark, source))
    return COST_SUMMARY.publish(build_cost_summary(charges_df), output)


def work_order_cost_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh the work-order cost detail and summary from a single source read, and return their control totals."""
    charges_df = posted_order_charges(read_reported_lines(spark, source))
    charges_df = materialize(
        charges_df.groupBy(*_CHARGE_KEY_COLUMNS, "nombreempleado").agg(
            F.sum("amount").alias("amount")
        ),
        "charges",
    )

    def refresh_report(report: Report, df: DataFrame, amount_column: str) -> DataFrame:
        return report.publish(df, output).agg(
            F.lit(report.name).alias("report"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(amount_column), F.lit(0)).alias("total"),
        )

    detail_totals_df, summary_totals_df = run_concurrently(
        spark,
        lambda: refresh_report(COST_DETAIL, build_cost_detail(charges_df), "valor_ot"),
        lambda: refresh_report(
            COST_SUMMARY, build_cost_summary(charges_df), "aprobado"
        ),
    )
    return detail_totals_df.unionByName(summary_totals_df)


def monthly_dataload(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the load file of all expenses per report and work order or cost centre, with sequential line keys."""
    return DATALOAD.publish(
        build_keyed_dataload(read_reported_lines(spark, source)), output
    )


def monthly_dataload_for_period(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: Day | None = "2024-01-01",
    until: Day | None = "2025-12-31",
    employee: str | None = None,
) -> DataFrame:
    """Publish the keyed load file for a date range ending at 00:00 on `until`, optionally filtered to one employee."""
    lines_df = where_equal(
        between_midnights(read_reported_lines(spark, source), since, until),
        "empleado",
        employee,
    )
    return PERIOD_DATALOAD.publish(build_keyed_dataload(lines_df), output)
