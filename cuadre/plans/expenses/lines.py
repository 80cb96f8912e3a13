"""Join expense lines to their reports and build the full and short listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import day_of, month_name
from cuadre.functions.documents import area_of, cost_object, line_amount
from cuadre.functions.money import cast_money, coalesce_zero, total, whole_pesos
from cuadre.functions.text import id_number
from cuadre.operators.joins import skew_join, hint_merge_unless_small, skew_left_join
from cuadre.operators.ordering import descending, sort_rows
from cuadre.sources.reports import TYPED_ID, Report
from cuadre.sources.schemas import KNOWN_ORDERS, LINES, REPORTS
from cuadre.sources.tables import read_tables

# Output columns and their user-facing headers.
EXPENSE_LINES = Report(
    "expense_lines_report",
    {
        "fecha_entrega": "FECHA ENTREGA REPORTE",
        "nombre": "NOMBRE",
        "documento_identidad": "DOCUMENTO DE IDENTIDAD",
        "ot_cc": "OT-CC",
        "fecha_gasto": "FECHA REAL DEL GASTO",
        "anio": "AÑO",
        "mes": "MES",
        "semana": "SEMANA DEL AÑO",
        "obra": "OBRA",
        "ciudad": "CIUDAD",
        "centro_costo": "CENTRO DE COSTO",
        "sub_centro": "SUB CENTRO",
        "descripcion": "DESCRIPCION",
        "valor_factura": "VALOR TOTAL FACTURA",
        "valor_sin_factura": "VALOR SIN FACTURA",
        "aprobado": "APROBADO",
        "solicitado": "SOLICITADO",
        "radicado": "RADICADO",
        "area": "AREA",
        "diferencia": "DIFERENCIA",
    },
    numeric_id="documento_identidad",
)


def join_lines_to_reports(lines_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Inner join expense lines to their reports. `centrocosto` comes from the line, not the report."""
    headers_df = hint_merge_unless_small(reports_df).drop("centrocosto")
    joined_df = skew_join(
        lines_df.withColumnRenamed("legalizacion", "codigo"),
        headers_df,
        "codigo",
        "inner",
    )
    return joined_df.withColumn("legalizacion", F.col("codigo"))


def read_reported_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the expense lines and reports from `source` and join them with `join_lines_to_reports`."""
    return join_lines_to_reports(*read_tables(spark, source, LINES, REPORTS))


def aggregate_report_totals(lines_df: DataFrame) -> DataFrame:
    """Compute `line_count` and `lines_total` for each report `codigo`."""
    return lines_df.groupBy(F.col("legalizacion").alias("codigo")).agg(
        F.count("*").alias("line_count"), total(line_amount()).alias("lines_total")
    )


def enrich_expense_lines(
    lines_df: DataFrame, reports_df: DataFrame, known_orders_df: DataFrame
) -> DataFrame:
    """Enrich lines with report fields, calendar fields, client and city, sorted newest first.

    Duplicate work orders in the lookup table produce duplicate lines. Derived columns are computed
    after the sort, which evaluates its input twice (once to sample range partition boundaries).
    """
    sites_df = known_orders_df.select(
        F.col("numero").alias("ot"), "cliente", F.col("ciudad").alias("site")
    )
    expense_date = day_of(F.coalesce("fecharealgasto", "fechaaplicacion"))
    approved_amount = whole_pesos(line_amount())
    joined_df = skew_left_join(
        join_lines_to_reports(lines_df, reports_df), sites_df, "ot", keys_from=lines_df
    )
    return sort_rows(joined_df, *descending("fechaaplicacion")).select(
        F.col("empleado").alias(TYPED_ID),
        day_of("fechaaplicacion").alias("fecha_entrega"),
        F.upper("nombreempleado").alias("nombre"),
        id_number("empleado").alias("documento_identidad"),
        cost_object(missing_center=None).alias("ot_cc"),
        expense_date.alias("fecha_gasto"),
        F.year(expense_date).alias("anio"),
        month_name(expense_date).alias("mes"),
        F.weekofyear(expense_date).alias("semana"),
        F.col("cliente").alias("obra"),
        F.col("site").alias("ciudad"),
        F.col("centrocosto").alias("centro_costo"),
        F.col("subcentrocosto").alias("sub_centro"),
        F.col("categoria").alias("descripcion"),
        whole_pesos(coalesce_zero("valorconfactura")).alias("valor_factura"),
        whole_pesos(coalesce_zero("valorsinfactura")).alias("valor_sin_factura"),
        approved_amount.alias("aprobado"),
        approved_amount.alias("solicitado"),
        F.col("codigolegalizacion").alias("radicado"),
        area_of("codigolegalizacion").alias("area"),
        F.lit(0).cast("bigint").alias("diferencia"),
    )


def expense_lines_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish every expense line with its report, calendar fields, work order, client and city."""
    lines_df = enrich_expense_lines(
        *read_tables(spark, source, LINES, REPORTS, KNOWN_ORDERS)
    )
    return EXPENSE_LINES.publish(lines_df, output)


def expense_lines_short(spark: SparkSession, source: str) -> DataFrame:
    """Return the main columns of each expense line, newest first. The amount is null if either component is null."""
    lines_df = read_reported_lines(spark, source).select(
        F.col("codigolegalizacion").alias("radicado"),
        "nombreempleado",
        "fechaaplicacion",
        cost_object(missing_center=None).alias("ot_cc"),
        "categoria",
        cast_money(F.col("valorconfactura") + F.col("valorsinfactura")).alias(
            "valor_aprobado"
        ),
    )
    return sort_rows(lines_df, *descending("fechaaplicacion"))
