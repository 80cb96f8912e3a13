"""Pre-load spreadsheet checks: header validation, profiling, amount audits and snapshot diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import looks_dotted_decimal, coalesce_zero, parse_currency
from cuadre.functions.text import is_non_blank
from cuadre.operators.grids import extract_data_rows, unique_column_names
from cuadre.operators.ordering import ascending, descending
from cuadre.operators.profile import profile_columns
from cuadre.operators.snapshots import snapshot_diff
from cuadre.plans.workorders.sheets import (
    AMOUNT_COLUMNS,
    DATA_COLUMNS,
    POSITION_COLUMNS,
    PRIMARY_SHEET,
    SERVICE_SHEET,
    extract_primary_cells,
    get_primary_grid,
    find_primary_headers,
    detect_primary_layouts,
    parse_primary_orders,
    find_service_headers,
)
from cuadre.sources.schemas import ORDER_MASTER, SHEETS
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import materialize


def _read_with_layouts(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    sheets = read_table(spark, source, SHEETS)
    return sheets, materialize(detect_primary_layouts(sheets), "layouts")


def sheet_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Find each primary workbook's header row and report any missing columns."""
    sheets, layouts = _read_with_layouts(spark, source)
    row_counts = (
        extract_data_rows(get_primary_grid(sheets), layouts, {})
        .groupBy("libro")
        .count()
    )
    return layouts.join(row_counts, "libro", "left").select(
        "libro",
        "header_row",
        coalesce_zero("count").alias("data_rows"),
        "missing_columns",
        "loadable",
    )


def sheet_column_names(spark: SparkSession, source: str) -> DataFrame:
    """Build a layout catalog that maps each workbook's raw headers to normalized, unique column names."""
    sheets = read_table(spark, source, SHEETS)
    primary_headers = find_primary_headers(sheets).withColumn(
        "hoja", F.lit(PRIMARY_SHEET)
    )
    service_headers = find_service_headers(sheets).withColumn(
        "hoja", F.lit(SERVICE_SHEET)
    )
    return (
        primary_headers.unionByName(service_headers)
        .select(
            "*",
            F.posexplode(unique_column_names(F.col("headings"))).alias(
                "cell_index", "column_name"
            ),
        )
        .select(
            "libro",
            "hoja",
            "cell_index",
            F.get("headings", "cell_index").alias("heading"),
            "column_name",
        )
    )


def sheet_amount_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the spreadsheet amounts that the load would fail to parse or parse incorrectly."""
    amount_cells = (
        extract_primary_cells(*_read_with_layouts(spark, source), AMOUNT_COLUMNS)
        .unpivot(list(POSITION_COLUMNS), list(AMOUNT_COLUMNS), "column_name", "cell")
        .filter(is_non_blank("cell"))
        .withColumn("parsed", parse_currency("cell"))
    )
    issue_type = F.when(F.col("parsed").isNull(), "unreadable").when(
        looks_dotted_decimal("cell"), "dotted_decimal"
    )
    return amount_cells.withColumn("problem", issue_type).filter(
        F.col("problem").isNotNull()
    )


def work_order_sheet_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute column statistics for the cleaned primary spreadsheets."""
    text_columns = [name for name in DATA_COLUMNS if name not in AMOUNT_COLUMNS]
    return profile_columns(
        parse_primary_orders(*_read_with_layouts(spark, source)),
        AMOUNT_COLUMNS,
        text_columns,
    )


def work_order_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the cleaned primary spreadsheets per status, largest count first."""
    return (
        extract_primary_cells(*_read_with_layouts(spark, source), ["estado"])
        .groupBy("estado")
        .agg(F.count("*").alias("orders"))
        .orderBy(*descending("orders"), *ascending("estado"))
    )


def work_order_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Diff the primary spreadsheets against the master table to find new, removed and changed orders."""
    orders = parse_primary_orders(*_read_with_layouts(spark, source))
    diff = snapshot_diff(
        orders, read_table(spark, source, ORDER_MASTER), "orden", DATA_COLUMNS
    )
    return diff.withColumnsRenamed({"new_rows": "sheet_rows", "old_rows": "table_rows"})
