"""Month-end close: publish a month's balances, advances and expenses, with control totals.

    month_end_close/2026-11/balances/   one versioned dataset per report, containing `rows` and `totals`
                            deposits/
                            expenses/
                            closed/     control totals for all three reports, published last

Each close of a month has a version number, shared by all of its reports. A report that already has
the pending version was completed by an interrupted run and is skipped. Once `closed` also has that
version, the next run starts a new close from the current state of the source tables.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import timestamp_ntz_literal
from cuadre.functions.documents import (
    ADVANCE,
    POSTED,
    cost_object,
    has_status,
    is_type,
    line_amount,
    signed_amount,
)
from cuadre.functions.money import cast_money, coalesce_zero, total, with_levy
from cuadre.operators.filters import within_month
from cuadre.operators.joins import filter_known_keys
from cuadre.parameters import CLOSING_MONTH, month_start, parse_month
from cuadre.plans.expenses.lines import read_reported_lines
from cuadre.plans.ledger.entries import deduplicate_records
from cuadre.session import run_concurrently
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import ADVANCES, LEDGER
from cuadre.sources.tables import read_table, read_tables
from cuadre.sources.workspace import resolve_job_folder


def closing_balances(spark: SparkSession, source: str, month: date) -> DataFrame:
    """Return the month-end balance for each account."""
    entries_df = read_table(spark, source, LEDGER).filter(
        F.col("fechaaplicacion") < timestamp_ntz_literal(month_start(month, 1))
    )
    deduplicated_df = deduplicate_records(
        entries_df, "empleado", "tipodocumento", "valor"
    )
    return deduplicated_df.groupBy("empleado").agg(
        total(signed_amount()).alias("amount")
    )


def closing_deposits(spark: SparkSession, source: str, month: date) -> DataFrame:
    """Return the month's ledger entries for posted advances, with the levy included in `amount`."""
    ledger_df, advances_df = read_tables(spark, source, LEDGER, ADVANCES)
    posted_keys_df = advances_df.filter(has_status(POSTED)).select(
        F.col("codigoconsignacion").alias("numerodocumento")
    )
    entries_df = within_month(ledger_df, month).filter(is_type(ADVANCE)).distinct()
    return filter_known_keys(entries_df, posted_keys_df, "numerodocumento").withColumn(
        "amount", cast_money(with_levy(coalesce_zero("valor")))
    )


def closing_expenses(spark: SparkSession, source: str, month: date) -> DataFrame:
    """Return the lines of the month's posted expense reports."""
    lines_df = within_month(read_reported_lines(spark, source), month).filter(
        has_status(POSTED)
    )
    return lines_df.select(
        "codigo",
        "codigolegalizacion",
        "fechaaplicacion",
        "empleado",
        cost_object().alias("ot_cc"),
        "categoria",
        cast_money(line_amount()).alias("amount"),
    )


CLOSING_REPORTS: dict[str, Callable[[SparkSession, str, date], DataFrame]] = {
    "balances": closing_balances,
    "deposits": closing_deposits,
    "expenses": closing_expenses,
}


def month_end_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    month: str = CLOSING_MONTH,
) -> DataFrame:
    """Publish a month's balances, advances and expenses, resuming any interrupted run, and return their totals."""
    first_day = parse_month(month)
    month_path = f"{resolve_job_folder(spark, output, 'month_end_close')}/{month}"
    closed_dataset = VersionedDataset(spark, f"{month_path}/closed")
    version_number = closed_dataset.next_number()

    def publish_report(report_name: str) -> DataFrame:
        dataset = VersionedDataset(spark, f"{month_path}/{report_name}")
        if dataset.next_number() > version_number:
            return dataset.read("totals")
        with dataset.replace(version_number) as version:
            report_df = version.write(
                "rows", CLOSING_REPORTS[report_name](spark, source, first_day)
            )
            agg_exprs = F.count("*").alias("row_count"), total("amount").alias("total")
            return version.write(
                "totals", report_df.agg(F.lit(report_name).alias("report"), *agg_exprs)
            )

    totals_dfs = run_concurrently(
        spark,
        *(partial(publish_report, report_name) for report_name in CLOSING_REPORTS),
    )
    with closed_dataset.replace(version_number) as version:
        return version.write("totals", reduce(DataFrame.unionByName, totals_dfs))
