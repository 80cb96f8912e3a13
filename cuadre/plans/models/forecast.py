"""Forecast monthly advances per area one year ahead.

A single area's monthly series is too noisy to estimate seasonality, so seasonality and growth are pooled
across all areas and only the level is estimated per area:

    forecast(area, month) = level(area) * seasonality(month)

Historical months are keyed by `age` (years before the forecast year) and calendar month number.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import explode_months, first_of_month
from cuadre.functions.documents import POSTED, amount_if, area_of, has_status
from cuadre.functions.money import cast_money, coalesce_zero, total
from cuadre.plans.ledger.entries import deduplicate_records
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import ADVANCES
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import resolve_job_folder, materialize

# Exponential decay factor for an area's level: the weight of each year relative to the following year.
YEAR_DISCOUNT = 0.7
# Number of advances at which seasonality and growth get 50% credibility. It approaches 100% with more data.
HALF_CREDIBILITY_ROWS = 500
# Fraction of historical growth expected to continue, and the bounds that observed growth is clamped to.
GROWTH_DAMPING = 0.8
GROWTH_RANGE = (0.7, 1.4)
# All historical years are used, but growth is compounded over at most this many years.
GROWTH_YEARS = 10


def aggregate_monthly_advances(advances: DataFrame) -> DataFrame:
    """Return the total `amount` and count of posted `advances` per area and month."""
    posted = advances.filter(
        has_status(POSTED) & F.col("codigoconsignacion").contains("-")
    ).withColumns(
        {
            "area": F.upper(area_of("codigoconsignacion")),
            "month_start": first_of_month("fechaaplicacion"),
        }
    )
    return (
        deduplicate_records(
            posted.dropna(subset="month_start"), "area", "month_start", "valor"
        )
        .groupBy("area", "month_start")
        .agg(total("valor").alias("amount"), F.count("*").alias("advances"))
    )


def _estimate_growth(
    amounts: Mapping[tuple[int, int], float], credibility: float
) -> float:
    """Estimate the year-over-year growth factor from months that also have data for the prior year."""
    comparable_months = [
        (age, month) for age, month in amounts if (age + 1, month) in amounts
    ]
    current_total = sum(amounts[age, month] for age, month in comparable_months)
    prior_total = sum(amounts[age + 1, month] for age, month in comparable_months)
    observed = (
        min(max(current_total / prior_total, GROWTH_RANGE[0]), GROWTH_RANGE[1])
        if prior_total > 0
        else 1.0
    )
    return 1 + (observed - 1) * GROWTH_DAMPING * credibility


def _estimate_seasonality(
    amounts: Mapping[tuple[int, int], float], growth: float, credibility: float
) -> list[float]:
    """Estimate each calendar month's seasonal index relative to the average month; 1 if it has no data."""
    monthly_means = {
        month: fmean(
            max(amount, 0) * growth ** min(age, GROWTH_YEARS)
            for (age, observed_month), amount in amounts.items()
            if observed_month == month
        )
        for month in {month for _, month in amounts}
    }
    mean = fmean(monthly_means.values()) if monthly_means else 0
    return [
        1 + (monthly_means.get(month, mean) / mean - 1) * credibility if mean else 1.0
        for month in range(1, 13)
    ]


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Return the monthly `forecast`, `flat` baseline and `actual` amount in `year` for each area with history."""
    past = monthly.withColumns(
        {"age": year - F.year("month_start"), "month": F.month("month_start")}
    ).filter("age > 0")
    # Safe to collect: one row per historical month, regardless of table size.
    pooled = (
        past.groupBy("age", "month").agg(F.sum("amount"), F.sum("advances")).collect()
    )
    amounts = {(age, month): float(amount) for age, month, amount, _ in sorted(pooled)}
    advance_count = sum(row[-1] for row in pooled)
    credibility = advance_count / (advance_count + HALF_CREDIBILITY_ROWS)
    growth = _estimate_growth(amounts, credibility)
    seasonality = _estimate_seasonality(amounts, growth, credibility)

    min_age = min((age for age, _ in amounts), default=1)
    exposure = (
        sum(
            YEAR_DISCOUNT ** (age - min_age) * seasonality[month - 1]
            for age, month in amounts
        )
        or 1.0
    )
    weight = F.pow(YEAR_DISCOUNT, F.col("age") - min_age) * F.pow(
        growth, F.least("age", F.lit(GROWTH_YEARS))
    )
    area_levels = past.groupBy("area").agg(
        F.greatest(F.sum(F.col("amount") * weight) / exposure, F.lit(0.0)).alias(
            "level"
        ),
        (total(amount_if(F.col("age") == 1, "amount")).cast("double") / 12).alias(
            "flat"
        ),
    )
    months = area_levels.withColumn(
        "month_start", explode_months(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 1)))
    )
    return months.join(monthly, ["area", "month_start"], "left").select(
        "area",
        "month_start",
        cast_money(coalesce_zero("amount")).alias("actual"),
        (
            F.col("level") * F.element_at(F.lit(seasonality), F.month("month_start"))
        ).alias("forecast"),
        "flat",
    )


def deposit_demand_forecast(
    spark: SparkSession, source: str, output: str | None = None, *, year: int = 2026
) -> DataFrame:
    """Forecast a year's monthly advances per area from prior years, for treasury cash planning.

    The dataset version also includes `errors`: the total absolute error of this forecast and of a flat
    baseline (one twelfth of the previous year's total).
    """
    monthly = materialize(
        aggregate_monthly_advances(read_table(spark, source, ADVANCES)),
        "monthly-advances",
    )
    forecast = forecast_year(monthly, year)
    errors = forecast.agg(
        *(
            F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "flat")
        )
    )
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "deposit_demand_forecast")
    ).replace() as version:
        return version.write_all(rows=forecast.drop("flat"), errors=errors)["rows"]
