"""Shared staff table transformations used by multiple reports."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.text import decimal_from_text, id_number, trim_to_null
from cuadre.operators.ordering import descending, first_per_key
from cuadre.sources.schemas import BENEFITS, CONTRACTS, EMPLOYEES

BENEFIT_AMOUNT_COLUMNS = (
    "salario",
    "auxilioalimentacionmensual",
    "auxilioalimentacionquincenal",
    "auxiliovivienda",
    "rodamiento",
    "baserodamiento",
    "valormaximobono",
    "capacidadendeudamiento",
)
ACCOUNT_NUMBER_COLUMNS = ("cuenta", "tipocontable", "cuentanomina")

# Parsers for the numeric columns that the staff system stores as strings, by table.
NUMERIC_PARSERS = {
    EMPLOYEES: dict.fromkeys(("nrocedula", "nrohijos"), id_number),
    CONTRACTS: {
        **dict.fromkeys(
            ACCOUNT_NUMBER_COLUMNS, partial(decimal_from_text, digits=30, decimals=0)
        ),
        "riesgoarl": partial(decimal_from_text, digits=12, decimals=6),
    },
    BENEFITS: dict.fromkeys(BENEFIT_AMOUNT_COLUMNS, decimal_from_text),
}


def parse_numeric_columns(table: str) -> dict[str, Column]:
    """Return expressions that parse a staff table's numeric columns. Blank or invalid values become null."""
    return {name: parser(name) for name, parser in NUMERIC_PARSERS[table].items()}


def is_active() -> Column:
    """Check whether a contract's or benefit's `estado` is exactly "Activo"."""
    return F.col("estado") == "Activo"


def add_employee_key(df: DataFrame, id_column: str) -> DataFrame:
    """Add the trimmed `id_column` as the `cedula` key and drop rows where it is null or blank."""
    return df.withColumn("cedula", trim_to_null(id_column)).filter(
        F.col("cedula").isNotNull()
    )


def get_latest_records(employees: DataFrame) -> DataFrame:
    """Return the latest employee record (highest `codigo`) for each `cedula`."""
    return first_per_key(
        add_employee_key(employees, "nrocedula"), ["cedula"], descending("codigo")
    )
