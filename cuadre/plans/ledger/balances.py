"""Employee balances at a cut-off date or at each month end, and the employee names in the ledger.

The cut-off report counts a ledger entry once per combination of advance and report matching its document code.
This join fan-out is computed from counts per code, without generating the joined rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import explode_months, first_of_month, timestamp_ntz_literal
from cuadre.functions.documents import (
    ADVANCE,
    EXPENSE,
    amount_if,
    is_type,
    signed_amount,
)
from cuadre.functions.money import cast_money, total
from cuadre.functions.text import is_non_blank
from cuadre.operators.filters import until_cutoff
from cuadre.operators.joins import skew_join, filter_known_keys
from cuadre.parameters import Day, month_start, parse_day, parse_month_range
from cuadre.plans.ledger.entries import union_documents, deduplicate_records
from cuadre.sources.reports import Report
from cuadre.sources.schemas import ADVANCES, LEDGER, REPORTS
from cuadre.sources.tables import read_table, read_tables

DEFAULT_CUTOFF = "2025-01-31"

BALANCES_REPORT = Report(
    "balance_at_cutoff",
    {"cedula": "CEDULA", "empleado": "EMPLEADO", "saldo": "SALDO"},
    order=("cedula",),
    totals=("saldo",),
)
EMPLOYEE_NAMES_REPORT = Report(
    "ledger_employee_names", {"empleado": "EMPLEADO"}, order=("empleado",)
)


def _count_join_combinations(advances: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the number of advance/report `combinations` and their maximum employee name per document code.

    A combination falls back to the report's name only if there is no advance or the advance's name is null.
    """
    name = F.col("nombreempleado")
    advance_count = F.count_if(is_type(ADVANCE))
    report_count = F.count_if(is_type(EXPENSE))
    use_report_name = (advance_count == 0) | F.bool_or(is_type(ADVANCE) & name.isNull())
    max_name = F.greatest(
        F.max(F.when(is_type(ADVANCE), name)),
        F.when(use_report_name, F.max(F.when(is_type(EXPENSE), name))),
    )
    combinations = F.greatest(advance_count, F.lit(1)).cast(
        "decimal(19,0)"
    ) * F.greatest(report_count, F.lit(1))
    return (
        union_documents(advances, reports)
        .groupBy("numerodocumento")
        .agg(combinations.alias("combinations"), max_name.alias("nombreempleado"))
    )


def _apply_join_fanout(
    document_totals: DataFrame, advances: DataFrame, reports: DataFrame
) -> DataFrame:
    joined = skew_join(
        document_totals, _count_join_combinations(advances, reports), "numerodocumento"
    )
    return joined.withColumn(
        "multiplied", F.col("movement") * F.coalesce("combinations", F.lit(1))
    )


def compute_cutoff_balances(
    ledger: DataFrame, advances: DataFrame, reports: DataFrame, cutoff: Day
) -> DataFrame:
    """Compute each account's cut-off balance, including duplicate entries and the fan-out from duplicate codes."""
    document_totals = (
        until_cutoff(ledger, cutoff)
        .groupBy(F.col("empleado").alias("cedula"), "numerodocumento")
        .agg(F.sum(signed_amount()).alias("movement"))
    )
    return (
        _apply_join_fanout(document_totals, advances, reports)
        .groupBy("cedula")
        .agg(
            F.max("nombreempleado").alias("empleado"),
            cast_money(F.sum("multiplied")).alias("saldo"),
        )
    )


def compute_deduplicated_balances(
    ledger: DataFrame, advances: DataFrame, reports: DataFrame, cutoff: Day
) -> DataFrame:
    """Compute each account's deduplicated balance and the `excess` that `compute_cutoff_balances` reports over it."""
    entries = (
        until_cutoff(ledger, cutoff)
        .groupBy(
            "codigo", "empleado", "numerodocumento", signed_amount().alias("signed")
        )
        .agg(F.count("*").alias("copies"))
    )
    document_totals = entries.groupBy(
        F.col("empleado").alias("cedula"), "numerodocumento"
    ).agg(
        F.sum("signed").alias("once"),
        F.sum(F.col("signed") * F.col("copies")).alias("movement"),
    )
    return (
        _apply_join_fanout(document_totals, advances, reports)
        .groupBy("cedula")
        .agg(
            total("once").alias("saldo"),
            cast_money(total("multiplied") - total("once")).alias("excess"),
        )
    )


def get_ledger_employee_names(
    ledger: DataFrame, advances: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the distinct non-blank names on the ledger's documents, preferring an advance's name to a report's."""
    named_advance_codes = (
        advances.groupBy(F.col("codigoconsignacion").alias("numerodocumento"))
        .agg(F.bool_and(F.col("nombreempleado").isNotNull()).alias("hides_reports"))
        .filter("hides_reports")
    )
    names = union_documents(advances, reports).select(
        "numerodocumento", "tipodocumento", "nombreempleado"
    )
    ledger_names = filter_known_keys(
        names.filter(is_non_blank("nombreempleado")), ledger, "numerodocumento"
    )
    preferred_names = skew_join(
        ledger_names, named_advance_codes, "numerodocumento"
    ).filter(is_type(ADVANCE) | F.col("hides_reports").isNull())
    return preferred_names.select(F.col("nombreempleado").alias("empleado")).distinct()


def compute_monthly_balances(
    ledger: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly opening balance, advances, expenses and closing balance from each account's first entry on."""
    end = month_start(last_month, 1)
    entries = ledger.filter(
        is_type(ADVANCE, EXPENSE)
        & (F.col("fechaaplicacion") < timestamp_ntz_literal(end))
    )
    # Aggregate all earlier history into the month before `first_month`, so the windows below
    # process at most one row per reported month, plus one, for each account.
    month = F.greatest(
        first_of_month("fechaaplicacion"), F.lit(month_start(first_month, -1))
    )
    active_months = (
        deduplicate_records(
            entries.withColumn("active_month", month),
            "empleado",
            "active_month",
            "tipodocumento",
            "valor",
        )
        .groupBy(F.col("empleado").alias("cedula"), "active_month")
        .agg(
            total(amount_if(is_type(ADVANCE))).alias("advances"),
            total(amount_if(is_type(EXPENSE))).alias("expenses"),
        )
    )
    account_window = Window.partitionBy("cedula").orderBy("active_month")
    balance_periods = active_months.withColumns(
        {
            "closing": F.sum(F.col("advances") - F.col("expenses")).over(
                account_window
            ),
            "quiet_until": F.add_months(
                F.coalesce(F.lead("active_month").over(account_window), F.lit(end)), -1
            ),
        }
    )
    months = balance_periods.withColumn(
        "month",
        explode_months(
            F.greatest("active_month", F.lit(first_month)), F.col("quiet_until")
        ),
    )
    is_active = F.col("month") == F.col("active_month")
    advances = amount_if(is_active, "advances")
    expenses = amount_if(is_active, "expenses")
    return months.select(
        "cedula",
        F.last_day("month").alias("month_end"),
        cast_money(F.col("closing") - advances + expenses).alias("opening"),
        cast_money(advances).alias("advances"),
        cast_money(expenses).alias("expenses"),
        cast_money("closing").alias("closing"),
    )


def balance_at_cutoff(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: Day = DEFAULT_CUTOFF
) -> DataFrame:
    """Publish each employee's advance balance at a cut-off date, with the grand total."""
    cutoff_date = parse_day(cutoff)
    balances = compute_cutoff_balances(
        *read_tables(spark, source, LEDGER, ADVANCES, REPORTS), cutoff_date
    )
    return BALANCES_REPORT.publish(
        balances, output, captions=[F.lit(cutoff_date).alias("FECHA DE CORTE")]
    )


def balance_at_cutoff_deduplicated(
    spark: SparkSession, source: str, *, cutoff: Day = DEFAULT_CUTOFF
) -> DataFrame:
    """Return deduplicated balances at a cut-off date, and the difference duplicates cause in the standard report."""
    return compute_deduplicated_balances(
        *read_tables(spark, source, LEDGER, ADVANCES, REPORTS), cutoff
    )


def ledger_employee_names(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the employee names that occur in the ledger, for the statement's name picker."""
    return EMPLOYEE_NAMES_REPORT.publish(
        get_ledger_employee_names(
            *read_tables(spark, source, LEDGER, ADVANCES, REPORTS)
        ),
        output,
    )


def month_end_balances(
    spark: SparkSession,
    source: str,
    *,
    first_month: str = "2024-01",
    last_month: str = "2026-12"
) -> DataFrame:
    """Return each employee's opening balance, advances, expenses and closing balance per month."""
    return compute_monthly_balances(
        read_table(spark, source, LEDGER), *parse_month_range(first_month, last_month)
    )
