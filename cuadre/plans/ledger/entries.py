"""Ledger and document transformations shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.documents import ADVANCE, EXPENSE, signed_amount
from cuadre.functions.money import total
from cuadre.functions.text import trim_to_null


def deduplicate_records(df: DataFrame, *columns: str) -> DataFrame:
    """Select `codigo` and the given columns, deduplicating redelivered rows.

    Rows with the same `codigo` are exact duplicates, so a distinct over the needed columns is enough,
    and partial aggregation merges duplicates before the shuffle.
    """
    return df.select("codigo", *columns).distinct()


def union_documents(advances: DataFrame, reports: DataFrame) -> DataFrame:
    """Union advances and expense reports using the ledger schema, plus name, status and notes."""

    def to_ledger_schema(
        df: DataFrame, document_type: str, code_column: str, amount_column: str
    ) -> DataFrame:
        return df.select(
            "codigo",
            "fechaaplicacion",
            "empleado",
            F.col(code_column).alias("numerodocumento"),
            F.lit(document_type).alias("tipodocumento"),
            F.col(amount_column).alias("valor"),
            "nombreempleado",
            "estado",
            "observaciones",
        )

    return to_ledger_schema(
        advances, ADVANCE, "codigoconsignacion", "valor"
    ).unionByName(
        to_ledger_schema(reports, EXPENSE, "codigolegalizacion", "valortotal")
    )


def compute_employee_balances(ledger: DataFrame) -> DataFrame:
    """Compute the all-time `saldo` and the `last_movement` timestamp of any entry type per trimmed ID (`cedula`)."""
    entries = deduplicate_records(
        ledger, "empleado", "fechaaplicacion", "tipodocumento", "valor"
    )
    return (
        entries.groupBy(trim_to_null("empleado").alias("cedula"))
        .agg(
            total(signed_amount()).alias("saldo"),
            F.max("fechaaplicacion").alias("last_movement"),
        )
        .filter(F.col("cedula").isNotNull())
    )
