"""FIFO matching of advances to expenses, and aging of outstanding advances."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import day_of
from cuadre.functions.documents import ADVANCE, EXPENSE, amount_if, is_type
from cuadre.functions.money import cast_money, total
from cuadre.operators.filters import within_days
from cuadre.operators.running import with_running_aggregates, running_max, running_sum
from cuadre.parameters import YEAR_END, Day, parse_day
from cuadre.plans.ledger.entries import deduplicate_records
from cuadre.sources.schemas import LEDGER
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import materialize

# Inclusive age range of each bucket, in days; the last bucket has no upper bound.
AGING_BUCKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, None),
}


def _filter_settleable_entries(ledger: DataFrame) -> DataFrame:
    """Keep advances and expenses with a positive amount and a non-null account and date."""
    return ledger.filter(is_type(ADVANCE, EXPENSE) & (F.col("valor") > 0)).filter(
        F.col("empleado").isNotNull() & F.col("fechaaplicacion").isNotNull()
    )


def match_advances_fifo(ledger: DataFrame) -> DataFrame:
    """Match advances to expenses in FIFO order, returning one row per pair with the `matched` amount.

    Each entry is an interval of the cumulative amount for its account and document type. An overlap begins
    at the later of two intervals' starts, so each entry only needs the interval of the other type
    that contains its own start. This takes two running aggregations and no range join.
    """
    settleable = _filter_settleable_entries(ledger)
    entries = deduplicate_records(
        settleable, "empleado", "fechaaplicacion", "tipodocumento", "valor"
    )
    intervals = with_running_aggregates(
        entries,
        ["empleado", "tipodocumento"],
        ["fechaaplicacion", "codigo"],
        {"end": running_sum("valor")},
        settleable,
    ).select(
        "empleado",
        "tipodocumento",
        (F.col("end") - F.col("valor")).alias("start"),
        "end",
        "codigo",
        day_of("fechaaplicacion").alias("day"),
    )
    interval = F.struct("end", "codigo", "day")
    active_intervals = with_running_aggregates(
        materialize(intervals, "stretches"),
        ["empleado"],
        # Break ties by document type so that two intervals with the same start match only once.
        ["start", "tipodocumento"],
        {
            "advance": running_max(F.when(is_type(ADVANCE), interval)),
            "expense": running_max(F.when(is_type(EXPENSE), interval)),
        },
    )
    start = F.col("start")
    return active_intervals.filter(
        (F.col("advance.end") > start) & (F.col("expense.end") > start)
    ).select(
        F.col("advance.codigo").alias("advance_codigo"),
        F.col("expense.codigo").alias("expense_codigo"),
        F.col("empleado").alias("cedula"),
        cast_money(F.least("advance.end", "expense.end") - start).alias("matched"),
        F.datediff("expense.day", "advance.day").alias("days"),
    )


def compute_advance_aging(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute each account's outstanding advance amount per aging bucket."""
    entries = within_days(_filter_settleable_entries(ledger), until=as_of).withColumn(
        "day", day_of("fechaaplicacion")
    )
    # Advances from the same day have the same age, so the windows need only one row per account and day.
    daily_totals = (
        deduplicate_records(entries, "empleado", "day", "tipodocumento", "valor")
        .groupBy(F.col("empleado").alias("cedula"), "day")
        .agg(
            F.sum(amount_if(is_type(ADVANCE))).alias("advanced"),
            F.sum(amount_if(is_type(EXPENSE))).alias("spent"),
        )
    )
    running_window = Window.partitionBy("cedula").orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outstanding = F.sum("advanced").over(running_window) - F.sum("spent").over(
        unbounded_window
    )
    daily_outstanding = daily_totals.withColumn(
        "open", F.least("advanced", outstanding)
    ).filter(F.col("open") > 0)

    def sum_aging_bucket(min_age: int, max_age: int | None) -> Column:
        age = F.datediff(F.lit(as_of), "day")
        return total(
            amount_if(
                age >= min_age if max_age is None else age.between(min_age, max_age),
                "open",
            )
        )

    return daily_outstanding.groupBy("cedula").agg(
        *(
            sum_aging_bucket(*bounds).alias(name)
            for name, bounds in AGING_BUCKETS.items()
        ),
        total("open").alias("open_total"),
        F.min("day").alias("oldest_open"),
    )


def advance_expense_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each employee's expenses to their advances in FIFO order."""
    return match_advances_fifo(read_table(spark, source, LEDGER))


def advance_aging(
    spark: SparkSession, source: str, *, day: Day = YEAR_END
) -> DataFrame:
    """Return the aging report of each employee's outstanding advances as of `day`."""
    return compute_advance_aging(read_table(spark, source, LEDGER), parse_day(day))
