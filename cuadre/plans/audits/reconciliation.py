"""Reconcile amounts that the ERP stores twice: documents against the ledger, and reports against their lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.documents import ADVANCE, EXPENSE, POSTED, has_status, is_type
from cuadre.functions.money import cast_money, coalesce_zero
from cuadre.plans.expenses.lines import aggregate_report_totals
from cuadre.plans.ledger.entries import union_documents
from cuadre.sources.schemas import ADVANCES, LEDGER, LINES, REPORTS
from cuadre.sources.tables import read_tables


def ledger_document_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find per-document discrepancies between the ledger and the posted advances and expense reports."""
    ledger_df, advances_df, reports_df = read_tables(
        spark, source, LEDGER, ADVANCES, REPORTS
    )
    keys = [
        F.col("tipodocumento").alias("tipo"),
        F.col("numerodocumento").alias("radicado"),
    ]
    posted_df = (
        union_documents(advances_df, reports_df)
        .filter(has_status(POSTED))
        .select(*keys, coalesce_zero("valor").alias("stated"))
    )
    booked_df = ledger_df.filter(is_type(ADVANCE, EXPENSE)).select(
        *keys, coalesce_zero("valor").alias("booked")
    )
    totals_df = (
        posted_df.unionByName(booked_df, allowMissingColumns=True)
        .filter(F.col("radicado").isNotNull())
        .groupBy("tipo", "radicado")
        .agg(
            cast_money(F.sum("stated")).alias("document_amount"),
            cast_money(F.sum("booked")).alias("ledger_amount"),
        )
    )
    document_amount = F.col("document_amount")
    ledger_amount = F.col("ledger_amount")
    finding = F.when(ledger_amount.isNull(), "not_in_ledger").when(
        document_amount.isNull(), "no_posted_document"
    )
    return totals_df.filter(~document_amount.eqNullSafe(ledger_amount)).select(
        "tipo",
        "radicado",
        finding.otherwise("amount_differs").alias("finding"),
        document_amount,
        ledger_amount,
        cast_money(coalesce_zero(ledger_amount) - coalesce_zero(document_amount)).alias(
            "difference"
        ),
    )


def report_total_vs_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find expense reports whose stated total does not match the sum of their lines."""
    reports_df, lines_df = read_tables(spark, source, REPORTS, LINES)
    report_total = F.col("valortotal")
    lines_total = F.col("lines_total")
    finding = (
        F.when(lines_total.isNull(), "no_lines")
        .when(report_total.isNull(), "no_total")
        .when(report_total != lines_total, "differs")
    )
    return (
        reports_df.join(aggregate_report_totals(lines_df), "codigo", "left")
        .filter(finding.isNotNull())
        .select(
            "codigo",
            "codigolegalizacion",
            finding.alias("finding"),
            report_total,
            coalesce_zero("line_count").alias("line_count"),
            cast_money(coalesce_zero(lines_total)).alias("lines_total"),
            cast_money(report_total - coalesce_zero(lines_total)).alias("difference"),
        )
    )
