"""Summary reports on advances: by employee, by area, previous month and top employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.documents import area_of, status_contains_posted
from cuadre.functions.money import cast_money, total
from cuadre.functions.text import is_non_blank
from cuadre.operators.filters import within_days, within_month
from cuadre.operators.ordering import ascending, descending, top_rows
from cuadre.parameters import TODAY, Day, month_start, parse_day
from cuadre.sources.schemas import ADVANCES
from cuadre.sources.tables import read_table


def posted_deposits_per_employee(spark: SparkSession, source: str) -> DataFrame:
    """Sum posted advances by employee ID and name, largest first. Each spelling of a name is a separate group."""
    return (
        read_table(spark, source, ADVANCES)
        .filter(status_contains_posted())
        .groupBy("empleado", "nombreempleado")
        .agg(cast_money(F.sum("valor")).alias("total_consignaciones"))
        .orderBy(
            *descending("total_consignaciones"),
            *ascending("empleado", "nombreempleado")
        )
    )


def deposits_per_area(spark: SparkSession, source: str) -> DataFrame:
    """Count advances by requesting area and include the overall count on each row."""
    advances = read_table(spark, source, ADVANCES)
    return (
        advances.groupBy(area_of("codigoconsignacion").alias("area"))
        .agg(F.count("*").alias("total"))
        .withColumn("all_deposits", advances.agg(F.count("*")).scalar())
        .orderBy(*descending("total"), *ascending("area"))
    )


def deposits_last_month(
    spark: SparkSession, source: str, *, today: Day = TODAY
) -> DataFrame:
    """Return advances from the previous calendar month, regardless of status."""
    advances = within_month(
        read_table(spark, source, ADVANCES), month_start(parse_day(today), -1)
    )
    return advances.select(
        "codigo",
        "codigoconsignacion",
        "fechaaplicacion",
        "empleado",
        "nombreempleado",
        "valor",
        "estado",
    )


def top_deposit_employees(
    spark: SparkSession, source: str, *, today: Day = TODAY, count: int = 5
) -> DataFrame:
    """Return the top `count` employees by year-to-date number of advances."""
    as_of_date = parse_day(today)
    employee_totals = (
        within_days(
            read_table(spark, source, ADVANCES),
            as_of_date.replace(month=1, day=1),
            as_of_date,
        )
        .filter(is_non_blank("empleado"))
        .groupBy("empleado")
        .agg(
            F.max("nombreempleado").alias("nombreempleado"),
            F.count("*").alias("deposits"),
            total("valor").alias("amount"),
        )
    )
    top_employees = top_rows(
        employee_totals,
        [*descending("deposits", "amount"), *ascending("empleado")],
        count,
    )
    return top_employees.select("place", *employee_totals.columns)
