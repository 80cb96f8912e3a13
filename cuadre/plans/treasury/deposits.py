"""Treasury reports on posted advances, their bank levy and payment selections."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import day_of, month_name
from cuadre.functions.documents import ADVANCE, is_type, status_contains_posted
from cuadre.functions.money import levy, whole_pesos, with_levy
from cuadre.functions.text import id_number
from cuadre.operators.joins import flag_selected_keys
from cuadre.sources.reports import TYPED_ID, Report
from cuadre.sources.schemas import ADVANCES, LEDGER, PAYMENT_SELECTIONS
from cuadre.sources.tables import read_table, read_tables

# Mappings from column names to treasury report headers.
_CALENDAR_HEADINGS = {"anio": "AÑO", "mes": "MES", "dia": "DIA", "fecha": "FECHA"}
_DEPOSIT_HEADINGS = {
    "cedula": "CEDULA",
    "empleado": "EMPLEADO",
    "contrato": "CONTRATO",
    "consignacion": "CONSIGNACION",
}
_PAYMENT_HEADINGS = {
    "imp_4x1000": "IMP 4 X 1000",
    "total_consignacion": "TOTAL CONSIGNACION",
    "viatico_a_pagar": "VIATICO A PAGAR?",
}
_AMOUNT_COLUMNS = ("consignacion", "imp_4x1000", "total_consignacion")

CONTRACT_LIST_REPORT = Report("deposit_contract_list", _DEPOSIT_HEADINGS)
SIMPLE_REPORT = Report(
    "deposits_simple",
    _CALENDAR_HEADINGS | _DEPOSIT_HEADINGS,
    order=("fechaaplicacion",),
    newest_first=True,
    totals=("consignacion",),
    numeric_id="cedula",
)
LEVY_REPORT = replace(
    SIMPLE_REPORT,
    name="deposits_with_levy",
    headings=_CALENDAR_HEADINGS | _DEPOSIT_HEADINGS | _PAYMENT_HEADINGS,
    totals=_AMOUNT_COLUMNS,
)
MARKED_FOR_PAYMENT_REPORT = Report(
    "deposits_marked_for_payment",
    {"codigo": "CODIGO", "fecha": "FECHA"} | _DEPOSIT_HEADINGS | _PAYMENT_HEADINGS,
    totals=_AMOUNT_COLUMNS,
)


def levy_columns() -> list[Column]:
    """Return a ledger entry's amount, levy and total columns, each rounded independently."""
    return [
        whole_pesos("valor").alias("consignacion"),
        levy("valor").alias("imp_4x1000"),
        with_levy("valor").alias("total_consignacion"),
    ]


def get_posted_advance_names(advances: DataFrame) -> DataFrame:
    """Return the code (`numerodocumento`) and employee display `name` of each advance treasury considers posted."""
    return advances.filter(status_contains_posted()).select(
        F.col("codigoconsignacion").alias("numerodocumento"),
        F.upper(F.coalesce("nombreempleado", F.lit(""))).alias("name"),
    )


def get_posted_deposits(ledger: DataFrame, advances: DataFrame) -> DataFrame:
    """Join the ledger's advance entries to posted advances on document code. Duplicate join keys fan out."""
    return (
        ledger.filter(is_type(ADVANCE))
        .join(get_posted_advance_names(advances), "numerodocumento")
        .select(
            "codigo",
            "fechaaplicacion",
            F.year("fechaaplicacion").alias("anio"),
            month_name("fechaaplicacion").alias("mes"),
            F.dayofmonth("fechaaplicacion").alias("dia"),
            day_of("fechaaplicacion").alias("fecha"),
            F.col("empleado").alias(TYPED_ID),
            id_number("empleado").alias("cedula"),
            F.col("name").alias("empleado"),
            F.col("numerodocumento").alias("contrato"),
            *levy_columns(),
        )
    )


def deposit_contract_list(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a list of all advances with employee, document code and amount."""
    advances = read_table(spark, source, ADVANCES).select(
        "empleado", "nombreempleado", "codigoconsignacion", "valor"
    )
    return CONTRACT_LIST_REPORT.publish(
        advances.toDF("cedula", "empleado", "contrato", "consignacion"), output
    )


def deposits_simple(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the treasury report of posted advances, newest first."""
    return SIMPLE_REPORT.publish(
        get_posted_deposits(*read_tables(spark, source, LEDGER, ADVANCES)), output
    )


def deposits_with_levy(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the treasury report of posted advances with the 4-per-1000 levy and a null payment flag."""
    deposits = get_posted_deposits(*read_tables(spark, source, LEDGER, ADVANCES))
    unflagged_deposits = deposits.withColumn(
        "viatico_a_pagar", F.lit(None).cast("string")
    )
    return LEVY_REPORT.publish(unflagged_deposits, output)


def deposits_marked_for_payment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish posted advances with their payment flags. Only flagged rows are returned and included in totals."""
    ledger, advances, payment_selections = read_tables(
        spark, source, LEDGER, ADVANCES, PAYMENT_SELECTIONS
    )
    deposits = flag_selected_keys(
        get_posted_deposits(ledger, advances),
        payment_selections,
        "contrato",
        "viatico_a_pagar",
    )
    return MARKED_FOR_PAYMENT_REPORT.publish(
        deposits, output, shown=F.col("viatico_a_pagar") == 1
    )
