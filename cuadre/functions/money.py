"""Exact arithmetic for peso amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.columns import ColumnOrName, column

MONEY_TYPE = "decimal(38,2)"

# The levy that banks charge on every transfer: 4 per 1000.
LEVY_RATE = Decimal("0.004")


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def cast_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for report totals, preserving nulls."""
    return column(amount).cast(MONEY_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return cast_money(coalesce_zero(F.sum(amount)))


def whole_pesos(amount: ColumnOrName) -> Column:
    """Round to whole pesos, half away from zero. A plain cast would truncate the cents."""
    return F.round(amount, 0).cast("bigint")


def levy(amount: ColumnOrName) -> Column:
    """Compute the bank levy on a transfer, in whole pesos."""
    return whole_pesos(column(amount) * F.lit(LEVY_RATE))


def with_levy(amount: ColumnOrName) -> Column:
    """Add the levy to a transfer and round once. The result can differ by 1 from rounding each separately."""
    return whole_pesos(column(amount) * F.lit(1 + LEVY_RATE))


def parse_currency(text: ColumnOrName) -> Column:
    """Read text like `$ 1.234.567,89` as a double; null if it is no plain number.

    Every dot is taken as a thousands separator, so `1500.5` reads as 15005.
    `looks_dotted_decimal` finds the cells where that is probably not what was meant.
    """
    normalized = F.translate(text, ",$. ", ".")
    return F.when(
        normalized.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), normalized.try_cast("double")
    )


def looks_dotted_decimal(text: ColumnOrName) -> Column:
    """Check whether an amount string has no comma and ends with a dot followed by one or two digits."""
    return F.trim(text).rlike(r"\A[^,]*\.[0-9]{1,2}\z")


def format_pesos(amount: ColumnOrName) -> Column:
    """An amount as people here write it: `$ 1.234.567,89`."""
    return F.concat(F.lit("$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))
