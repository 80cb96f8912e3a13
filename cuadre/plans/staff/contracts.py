"""Contract queries: current contracts, point-in-time lookups, expirations and former employees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import day_of, real_date
from cuadre.operators.intervals import max_covering_candidate
from cuadre.operators.joins import skew_join, filter_known_keys
from cuadre.operators.ordering import ascending, descending, first_per_key
from cuadre.parameters import YEAR_END, Day, parse_day
from cuadre.plans.ledger.entries import compute_employee_balances
from cuadre.plans.staff.records import is_active, add_employee_key, get_latest_records
from cuadre.sources.schemas import CONTRACTS, EMPLOYEES, LEDGER, REPORTS
from cuadre.sources.tables import read_tables

# Number of days before an expiration by which HR must act.
NOTICE_DAYS = 35

CERTIFICATE_EXPIRY_COLUMNS = {
    "medical": "fechavencimientoexamenmedico",
    "heights": "fechavencimientoalturas",
    "first_aid": "fechavencimientoprimerosauxilios",
}


def get_current_contracts(employees: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join the latest employee record per raw (untrimmed) ID to its most recently started active contract.

    Both sides are deduplicated before the join to avoid fan-out.
    """
    job_columns = ("cargo", "area", "ciudadcontratacion", "centrocosto")
    active = contracts.filter(is_active()).withColumn(
        "person", F.trim("establecimiento")
    )
    latest = first_per_key(
        active,
        ["person"],
        [F.col("fechainicio").desc_nulls_last(), *ascending(*job_columns)],
    )
    records = first_per_key(employees, ["nrocedula"], descending("codigo")).select(
        "nrocedula",
        "nombre",
        "viaticante",
        "baseviaticos",
        F.trim("nrocedula").alias("person"),
    )
    output_columns = "nrocedula nombre cargo area estado ciudadcontratacion viaticante baseviaticos centrocosto".split()
    return records.join(
        latest.select("person", "estado", *job_columns), "person"
    ).select(output_columns)


def find_expirations(
    employees: DataFrame, contracts: DataFrame, as_of: date, notice_days: int
) -> DataFrame:
    """Find active contracts and active employees' certificates that have expired or expire within `notice_days`."""
    active = add_employee_key(contracts.filter(is_active()), "establecimiento")
    certificates = (
        filter_known_keys(get_latest_records(employees), active, "cedula")
        .select(
            "cedula",
            *(
                F.col(name).alias(kind)
                for kind, name in CERTIFICATE_EXPIRY_COLUMNS.items()
            )
        )
        .unpivot("cedula", list(CERTIFICATE_EXPIRY_COLUMNS), "kind", "expires")
    )
    end_dates = active.select(
        "cedula",
        F.lit("contract").alias("kind"),
        F.col("fechavencimiento").alias("expires"),
    )
    return (
        end_dates.unionByName(certificates)
        .withColumn("days_left", F.datediff(real_date("expires"), F.lit(as_of)))
        .filter(F.col("days_left") <= notice_days)
        .distinct()
    )


def join_effective_contracts(reports: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join each expense report to the contract in effect on its date, using the latest start date on overlaps."""
    report_df = reports.select(
        "codigo",
        F.trim("empleado").alias("cedula"),
        day_of("fechaaplicacion").alias("day"),
    )
    intervals = add_employee_key(contracts, "establecimiento").select(
        "cedula",
        real_date("fechainicio").alias("first_day"),
        F.coalesce(real_date("fecharetiro"), F.lit(date.max)).alias("last_day"),
        F.struct(
            "fechainicio",
            F.trim("numerocontrato").alias("numerocontrato"),
            "centrocosto",
        ).alias("candidate"),
    )
    return skew_join(
        report_df,
        max_covering_candidate(report_df, intervals, "cedula"),
        ["cedula", "day"],
    ).select(
        "codigo",
        "cedula",
        F.col("day").alias("fecha"),
        F.col("candidate").isNotNull().alias("in_force"),
        "candidate.numerocontrato",
        "candidate.fechainicio",
        "candidate.centrocosto",
    )


def find_retired_with_balance(
    ledger: DataFrame, contracts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Find employees with a nonzero advance balance who have contracts but no active one."""
    former_employees = (
        add_employee_key(contracts, "establecimiento")
        .groupBy("cedula")
        .agg(
            F.count_if(is_active()).alias("active"),
            F.max(real_date("fecharetiro")).alias("retired_on"),
        )
        .filter(F.col("active") == 0)
    )
    return (
        former_employees.join(
            compute_employee_balances(ledger).filter(F.col("saldo") != 0), "cedula"
        )
        .join(
            get_latest_records(employees).select("cedula", "nombre"), "cedula", "left"
        )
        .select("cedula", "nombre", "retired_on", "saldo", "last_movement")
    )


def current_contract(
    spark: SparkSession, source: str, *, employee: str | None = None
) -> DataFrame:
    """Return each employee's latest active contract, optionally filtered by trimmed `employee` ID."""
    employees, contracts = read_tables(spark, source, EMPLOYEES, CONTRACTS)
    if employee:
        employee_id = str(employee).strip(" ")
        employees = employees.filter(F.trim("nrocedula") == employee_id)
        contracts = contracts.filter(F.trim("establecimiento") == employee_id)
    return get_current_contracts(employees, contracts)


def hr_expiry_notices(
    spark: SparkSession,
    source: str,
    *,
    day: Day = YEAR_END,
    notice_days: int = NOTICE_DAYS
) -> DataFrame:
    """List active employees' contracts and safety certificates that have expired or expire within the notice period."""
    return find_expirations(
        *read_tables(spark, source, EMPLOYEES, CONTRACTS), parse_day(day), notice_days
    )


def report_contract_in_force(spark: SparkSession, source: str) -> DataFrame:
    """Join each expense report to the contract in effect on its date and flag reports without one."""
    return join_effective_contracts(*read_tables(spark, source, REPORTS, CONTRACTS))


def retired_employees_with_balance(spark: SparkSession, source: str) -> DataFrame:
    """List former employees who have outstanding advances or are owed reimbursements."""
    return find_retired_with_balance(
        *read_tables(spark, source, LEDGER, CONTRACTS, EMPLOYEES)
    )
