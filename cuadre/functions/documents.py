"""Business rules for advances (consignaciones), expense reports (legalizaciones) and their line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.columns import ColumnOrName, column
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import id_number, is_non_blank, normalize_text

# Document types in the ledger.
ADVANCE = "CONSIGNACION"
EXPENSE = "LEGALIZACION"

# Document statuses.
POSTED = "CONTABILIZADO"
SIGNED = "EN FIRME"
PENDING = "PENDIENTE"
REJECTED = "RECHAZADO"


def is_type(*doc_types: str) -> Column:
    """Check whether `tipodocumento` exactly matches one of the given types."""
    return F.col("tipodocumento").isin(*doc_types)


def has_status(status: str) -> Column:
    """Check whether `estado` equals `status` after trimming and uppercasing."""
    return normalize_text("estado") == status


def status_contains_posted() -> Column:
    """Treasury's looser test of `estado`: it contains the word, as NO CONTABILIZADO also does."""
    return F.upper("estado").contains(POSTED)


def amount_if(condition: Column, amount: ColumnOrName = "valor") -> Column:
    """Return the amount (possibly null) when the condition is true, otherwise 0."""
    return F.when(condition, column(amount)).otherwise(0)


def signed_amount(amount: ColumnOrName = "valor") -> Column:
    """Return the change in the employee's debt: positive for advances, negative for expenses, otherwise 0."""
    amount = column(amount)
    return F.when(is_type(ADVANCE), amount).when(is_type(EXPENSE), -amount).otherwise(0)


def line_amount() -> Column:
    """Sum an expense line's invoiced and non-invoiced amounts, treating nulls as 0."""
    return coalesce_zero("valorconfactura") + coalesce_zero("valorsinfactura")


def cost_object(missing_center: str | None = "") -> Column:
    """Return a line's cost object: its work order, falling back to its cost center prefixed with C.

    If both are missing, the result is just C by default, or null if `missing_center` is None.
    """
    cost_center = F.concat(F.lit("C"), F.coalesce("centrocosto", F.lit(missing_center)))
    return F.when(is_non_blank("ot"), F.col("ot")).otherwise(cost_center)


def area_of(code: ColumnOrName) -> Column:
    """Extract the area (the prefix before the first dash) from an AREA-NUMBER document code."""
    return F.substring_index(code, "-", 1)


def quarantine_reason() -> Column:
    """Return the reason to quarantine a document or ledger entry at ingestion, or null if it is valid."""
    return F.when(F.col("fechaaplicacion").isNull(), "no_date").when(
        id_number("empleado").isNull(), "bad_employee"
    )
