"""Headcount and payroll cost reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import explode_months, first_of_month, real_date
from cuadre.functions.money import coalesce_zero, total
from cuadre.functions.text import decimal_from_text, normalize_text, trim_to_null
from cuadre.operators.joins import skew_join
from cuadre.parameters import parse_month_range
from cuadre.plans.staff.records import is_active, add_employee_key
from cuadre.sources.schemas import BENEFITS, CONTRACTS
from cuadre.sources.tables import read_table, read_tables

PAY_COLUMNS = ("salario", "auxilioalimentacionmensual", "auxiliovivienda", "rodamiento")


def compute_headcounts(
    contracts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count distinct month-end employees, starters and leavers per company and month.

    Each contract produces at most four events, regardless of its duration. A running sum per employee
    merges overlapping contracts into one employment period, and a running sum per company gives the
    headcount. In both windows, a partition holds at most one row per reported month.
    """
    contract_periods = (
        add_employee_key(contracts, "establecimiento")
        .select(
            normalize_text("empresa").alias("empresa"),
            "cedula",
            real_date("fechainicio").alias("start"),
            real_date("fecharetiro").alias("end"),
        )
        .filter(F.col("start").isNotNull())
    )
    employee_months = (
        _explode_contract_events(contract_periods, first_month)
        .filter(F.col("month").between(first_month, last_month))
        .groupBy("empresa", "cedula", "month")
        .agg(
            F.sum("opened").alias("opened"),
            F.max("started").alias("started"),
            F.max("left").alias("left"),
        )
        .withColumn(
            "open",
            F.sum("opened").over(
                Window.partitionBy("empresa", "cedula").orderBy("month")
            ),
        )
    )
    is_employed = F.col("open") > 0
    was_employed = F.col("open") > F.col("opened")
    headcount_deltas = employee_months.withColumn(
        "change", is_employed.cast("int") - was_employed.cast("int")
    )
    month_spine = (
        contract_periods.select("empresa")
        .distinct()
        .withColumn("month", explode_months(F.lit(first_month), F.lit(last_month)))
    )
    return (
        headcount_deltas.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("empresa", "month")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("change", "started", "left")
            )
        )
        .select(
            F.last_day("month").alias("month_end"),
            "empresa",
            F.sum("change")
            .over(Window.partitionBy("empresa").orderBy("month"))
            .alias("headcount"),
            F.col("started").alias("starters"),
            F.col("left").alias("leavers"),
        )
    )


def _explode_contract_events(
    contract_periods: DataFrame, first_month: date
) -> DataFrame:
    def build_event(
        month: Column, opened: int = 0, started: int = 0, left: int = 0
    ) -> Column:
        flags = {"opened": opened, "started": started, "left": left}
        return F.struct(
            month.alias("month"),
            *(F.lit(value).alias(name) for name, value in flags.items()),
        )

    start_month = F.greatest(first_of_month("start"), F.lit(first_month))
    end_month_exclusive = first_of_month(F.date_add("end", 1))
    spans_month_end = end_month_exclusive.isNull() | (start_month < end_month_exclusive)
    events = F.array(
        build_event(F.when(spans_month_end, start_month), opened=1),
        build_event(F.when(spans_month_end, end_month_exclusive), opened=-1),
        build_event(first_of_month("start"), started=1),
        build_event(first_of_month("end"), left=1),
    )
    return contract_periods.select("empresa", "cedula", F.inline(events))


def compute_payroll_costs(contracts: DataFrame, benefits: DataFrame) -> DataFrame:
    """Sum pay for active contracts and benefits by company, area and currency. Invalid amounts count as 0."""
    active_contracts = contracts.filter(is_active()).select(
        trim_to_null("numerocontrato").alias("number"),
        normalize_text("empresa").alias("empresa"),
        normalize_text("area").alias("area"),
    )
    pay_by_contract = (
        benefits.filter(is_active())
        .distinct()
        .groupBy(trim_to_null("contrato").alias("number"), "moneda")
        .agg(
            *(F.sum(decimal_from_text(name)).alias(name) for name in PAY_COLUMNS),
            F.count_if(decimal_from_text("salario").isNull()).alias("without_salary"),
        )
    )
    return (
        skew_join(active_contracts.distinct(), pay_by_contract, "number", "inner")
        .groupBy("empresa", "area", "moneda")
        .agg(
            F.count("*").alias("contracts"),
            *(total(name).alias(name) for name in PAY_COLUMNS),
            F.sum("without_salary").alias("without_salary"),
        )
    )


def monthly_headcount(
    spark: SparkSession,
    source: str,
    *,
    first_month: str = "2023-01",
    last_month: str = "2026-12"
) -> DataFrame:
    """Return month-end headcount, starters and leavers per company."""
    return compute_headcounts(
        read_table(spark, source, CONTRACTS),
        *parse_month_range(first_month, last_month),
    )


def payroll_cost_by_area(spark: SparkSession, source: str) -> DataFrame:
    """Sum current salaries and allowances by company, area and currency."""
    return compute_payroll_costs(*read_tables(spark, source, CONTRACTS, BENEFITS))
