"""Parse the primary and after-sales service spreadsheets into the work-order master schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.functions.money import parse_currency
from cuadre.functions.text import digits_value
from cuadre.operators.grids import (
    discover_headers,
    fixed_headers,
    extract_data_rows,
    sheet_grid,
    resolve_workbook_layouts,
)
from cuadre.operators.shaping import conform_to_schema
from cuadre.sources.schemas import ORDER_MASTER, SCHEMAS, SHEETS

MASTER_COLUMNS = tuple(SCHEMAS[ORDER_MASTER].names)
DATA_COLUMNS = tuple(name for name in MASTER_COLUMNS if name != "fuente")
AMOUNT_COLUMNS = ("vr_contratado", "cajas_menores")
POSITION_COLUMNS = ("libro", "row_idx")
SHEET_ORDER_SCHEMA = StructType(
    [SCHEMAS[SHEETS][name] for name in POSITION_COLUMNS] + SCHEMAS[ORDER_MASTER].fields
)

# Primary cost sheet: sheet name, source tag in the master table and header detection keywords.
PRIMARY_SHEET = "BASE"
PRIMARY_SOURCE = "BASE_GENERAL"
HEADER_KEYWORDS = ("ORDEN", "VR. CONTRATADO", "DESCRIPCION", "OP")

# Service sheet: sheet name, source tag in the master table, header row index and number of columns to read.
SERVICE_SHEET = "SERVICIO"
SERVICE_SOURCE = "POSTVENTA"
SERVICE_HEADER_ROW = 2
SERVICE_WIDTH = 16

# Mapping from service sheet headers to master columns, in sheet order.
SERVICE_COLUMNS = {
    "numero_os": "orden",
    "cliente": "cliente",
    "ciudad": "ubicaci_n",
    "clasificacion_servicio": "clasificacion_de_la_orden",
    "cc": "cc",
    "subc_costos": "scc",
    "subindice": "sub_indice",
    "fecha_apertura": "apertura_siigo",
    "fecha_de_cierre": "cierre_siigo",
    "valor_presupuestado": "vr_contratado",
}

# Accounting codes by service cost subcenter, and the business unit assigned to early service orders.
ACCOUNTING_CODES = {20: "31", 10: "30"}
EARLY_ORDER_UNIT = "ADN"
LAST_EARLY_ORDER = 17000


def get_primary_grid(sheets: DataFrame) -> DataFrame:
    """Return the rows of all primary sheets."""
    return sheet_grid(sheets, PRIMARY_SHEET)


def get_service_grid(sheets: DataFrame) -> DataFrame:
    """Return the rows of all service sheets, truncated to `SERVICE_WIDTH` cells."""
    return sheet_grid(sheets, SERVICE_SHEET, SERVICE_WIDTH)


def find_primary_headers(sheets: DataFrame) -> DataFrame:
    """Return the header row of each primary workbook that has one."""
    return discover_headers(get_primary_grid(sheets), HEADER_KEYWORDS)


def find_service_headers(sheets: DataFrame) -> DataFrame:
    """Return the header row of each service workbook that has one."""
    return fixed_headers(get_service_grid(sheets), SERVICE_HEADER_ROW)


def detect_primary_layouts(sheets: DataFrame) -> DataFrame:
    """Detect each primary workbook's header row, missing columns and whether it has an order number column."""
    return resolve_workbook_layouts(
        get_primary_grid(sheets), find_primary_headers(sheets), DATA_COLUMNS, "orden"
    )


def detect_service_layouts(sheets: DataFrame) -> DataFrame:
    """Detect each service workbook's header row, missing columns and whether it has an order number column."""
    return resolve_workbook_layouts(
        get_service_grid(sheets),
        find_service_headers(sheets),
        list(SERVICE_COLUMNS),
        "numero_os",
    )


def extract_primary_cells(
    sheets: DataFrame, layouts: DataFrame, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Extract data rows as unparsed strings from the primary workbooks that have an order number column."""
    columns_by_index = {DATA_COLUMNS.index(name): name for name in columns}
    return extract_data_rows(
        get_primary_grid(sheets), layouts.filter("loadable"), columns_by_index
    )


def parse_primary_orders(sheets: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse primary data rows into the master schema, keeping their workbook and row index."""
    parsed_amounts = {name: parse_currency(name) for name in AMOUNT_COLUMNS}
    return extract_primary_cells(sheets, layouts).withColumns(
        {**parsed_amounts, "fuente": F.lit(PRIMARY_SOURCE)}
    )


def parse_service_orders(sheets: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse service data rows into the master schema, keeping their workbook and row index."""
    raw_orders = extract_data_rows(
        get_service_grid(sheets), layouts, dict(enumerate(SERVICE_COLUMNS.values()))
    )
    accounting_code_exprs = [
        F.when(digits_value("scc") == subcenter, code)
        for subcenter, code in ACCOUNTING_CODES.items()
    ]
    orders = raw_orders.withColumns(
        {
            "vr_contratado": parse_currency("vr_contratado"),
            "b": F.coalesce(*accounting_code_exprs),
            "uen": F.when(digits_value("orden") <= LAST_EARLY_ORDER, EARLY_ORDER_UNIT),
            "fuente": F.lit(SERVICE_SOURCE),
        }
    )
    return conform_to_schema(orders, SHEET_ORDER_SCHEMA)
