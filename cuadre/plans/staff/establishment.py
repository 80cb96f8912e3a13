"""Denormalized staff reports that join employee records to their contracts and benefits.

Each table is cleaned, projected to the output columns and deduplicated before the joins. The result is
therefore already distinct, which avoids fan-out from duplicates and an extra shuffle of the wide rows.
"""

import re
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import quoted
from cuadre.functions.dates import (
    PLACEHOLDER_DATES,
    age_in_years,
    real_date,
    strip_fractional_seconds,
)
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import normalize_text, yes_no
from cuadre.operators.filters import where_matches
from cuadre.operators.joins import skew_join, skew_left_join
from cuadre.parameters import YEAR_END, Day, parse_day
from cuadre.plans.staff.contracts import NOTICE_DAYS
from cuadre.plans.staff.layouts import ESTABLISHMENT_FIELDS, HISTORY_FIELDS
from cuadre.plans.staff.records import parse_numeric_columns
from cuadre.sources.reports import Report
from cuadre.sources.schemas import BENEFITS, CONTRACTS, EMPLOYEES
from cuadre.sources.tables import read_tables

# Staff status codes used in the report output.
ACTIVE = "A"
RETIRED = "RET"

BENEFIT_FLAGS = ("autorizacionrodamiento", "autorizacionhorasextras")


def column_name(header: str) -> str:
    """A heading as a name that needs no quoting: A.R.L is arl, 1A FECHA INGRESO is primera_fecha_ingreso."""
    normalized = (
        header.lower().replace(".", "").replace("ñ", "n").replace("1a ", "primera ")
    )
    return "_".join(re.findall("[a-z0-9]+", normalized))


ESTABLISHMENT = Report(
    "establishment_report",
    {column_name(header): header for header in ESTABLISHMENT_FIELDS},
    order=("estado", "nombre", "contract_age"),
)
ACTIVE_ESTABLISHMENT = replace(ESTABLISHMENT, name="establishment_active")
HISTORY = Report(
    "establishment_history",
    {column_name(header): header for header in HISTORY_FIELDS},
    order=("fecha_de_registro",),
)


def staff_status(benefit_status: Column, contract_status: Column) -> Column:
    """Derive the staff status from the benefit status, passing unrecognized values through unchanged.

    If the benefit status is null or empty, return ACTIVE for an active contract and RETIRED otherwise.
    """
    status = F.coalesce(
        F.nullif(benefit_status, F.lit("")),
        F.when(contract_status == "Activo", contract_status),
    )
    return (
        F.when(status == "Activo", ACTIVE)
        .when(status != "Inactivo", status)
        .otherwise(RETIRED)
    )


def build_establishment(
    employees: DataFrame,
    contracts: DataFrame,
    benefits: DataFrame,
    as_of: date,
    renewal_company: str | None = None,
) -> DataFrame:
    """Left join employee records to their contracts and benefits on trimmed join keys.

    Numeric strings are parsed, with blank or invalid values becoming null. Active contracts of
    `renewal_company` (all companies if None) get a renewal letter due date.
    Placeholder dates are ignored when deriving the renewal letter date and the first start date.
    """
    employee_df = _select_prefixed_fields(
        employees,
        "employee",
        ESTABLISHMENT_FIELDS,
        keys={"person": F.trim("nrocedula")},
        cleaned={
            **parse_numeric_columns(EMPLOYEES),
            "viaticante": yes_no("viaticante"),
            "baseviaticos": coalesce_zero("baseviaticos"),
            "hora": strip_fractional_seconds("hora"),
        },
    )
    contract_df = _select_prefixed_fields(
        contracts,
        "contract",
        ESTABLISHMENT_FIELDS,
        keys={"person": F.trim("establecimiento"), "number": F.trim("numerocontrato")},
        cleaned={
            **parse_numeric_columns(CONTRACTS),
            "numerocontrato": F.trim("numerocontrato"),
            "fechainicioetapaproductiva": real_date(
                "fechainicioetapaproductiva", PLACEHOLDER_DATES[:1]
            ),
            "fecharetiro": real_date("fecharetiro"),
        },
    )
    benefit_df = _select_prefixed_fields(
        benefits,
        "benefit",
        ESTABLISHMENT_FIELDS,
        keys={"number": F.trim("contrato")},
        cleaned={
            **parse_numeric_columns(BENEFITS),
            "contrato": F.trim("contrato"),
            # Format these flags after the join so that contracts without benefits also show NO.
            **{name: F.coalesce(name, F.lit(False)) for name in BENEFIT_FLAGS},
        },
    )
    hire_dates = contracts.groupBy(F.trim("establecimiento").alias("person")).agg(
        F.min(real_date("fechainicio")).alias("derived_first_start")
    )
    needs_letter = F.col("contract_estado") == "Activo"
    if renewal_company:
        needs_letter &= normalize_text("contract_empresa") == normalize_text(
            F.lit(renewal_company)
        )
    person_keys = employees.select(F.trim("nrocedula").alias("person"))
    contract_keys = contracts.select(F.trim("numerocontrato").alias("number"))
    staff = skew_left_join(
        skew_join(employee_df, hire_dates, "person"),
        contract_df,
        "person",
        keys_from=person_keys,
    )
    joined = skew_left_join(
        staff, benefit_df, "number", keys_from=contract_keys
    ).withColumns(
        {
            **{f"benefit_{name}": yes_no(f"benefit_{name}") for name in BENEFIT_FLAGS},
            "derived_status": staff_status(
                F.col("benefit_estado"), F.col("contract_estado")
            ),
            "derived_renewal_letter": F.when(
                needs_letter, real_date("contract_fechavencimiento") - NOTICE_DAYS
            ),
            "derived_birth_month": F.monthname("employee_fechanacimiento"),
            "derived_age": age_in_years("employee_fechanacimiento", as_of),
        }
    )
    return _apply_layout(joined, ESTABLISHMENT_FIELDS)


def build_contract_history(
    employees: DataFrame, contracts: DataFrame, benefits: DataFrame, as_of: date
) -> DataFrame:
    """Inner join employee records, contracts and benefits on untrimmed join keys, leaving text as entered."""
    employee_df = _select_prefixed_fields(
        employees,
        "employee",
        HISTORY_FIELDS,
        keys={"person": F.col("nrocedula")},
        cleaned={
            "viaticante": yes_no("viaticante"),
            "hora": strip_fractional_seconds("hora"),
        },
    )
    contract_df = _select_prefixed_fields(
        contracts,
        "contract",
        HISTORY_FIELDS,
        keys={"person": F.col("establecimiento"), "number": F.col("numerocontrato")},
        cleaned={"pazysalvo": yes_no("pazysalvo")},
    )
    benefit_df = _select_prefixed_fields(
        benefits,
        "benefit",
        HISTORY_FIELDS,
        keys={"number": F.col("contrato")},
        cleaned={name: yes_no(name) for name in BENEFIT_FLAGS},
    )
    # This report omits the contract number, so contracts with identical terms are deduplicated.
    contract_terms = (
        skew_join(contract_df, benefit_df, "number", "inner").drop("number").distinct()
    )
    employees_with_age = employee_df.withColumn(
        "derived_age", age_in_years("employee_fechanacimiento", as_of)
    )
    return _apply_layout(
        skew_join(contract_terms, employees_with_age, "person", "inner"), HISTORY_FIELDS
    )


def _select_prefixed_fields(
    df: DataFrame,
    table: str,
    fields: Mapping[str, str],
    keys: Mapping[str, Column],
    cleaned: Mapping[str, Column],
) -> DataFrame:
    """Select the join keys and the output fields (aliased as `<table>_<column>`), then deduplicate."""
    names = dict.fromkeys(
        field.removeprefix(f"{table}.")
        for field in fields.values()
        if field.startswith(f"{table}.")
    )
    select_exprs = [f"{name} AS {table}_{name}" for name in names]
    return (
        df.withColumns({**keys, **cleaned}).selectExpr(*keys, *select_exprs).distinct()
    )


def _apply_layout(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{field.replace('.', '_')} AS {quoted(column_name(header))}"
            for header, field in fields.items()
        )
    )


def _read_establishment(
    spark: SparkSession, source: str, as_of: Day, renewal_company: str | None
) -> DataFrame:
    """Build the report rows with a `contract_age` sort key (latest contract first, undated contracts last)."""
    day = parse_day(as_of)
    df = build_establishment(
        *read_tables(spark, source, EMPLOYEES, CONTRACTS, BENEFITS),
        day,
        renewal_company,
    )
    return df.withColumn("contract_age", F.datediff(F.lit(day), "fecha_ultimo_ingreso"))


def establishment_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: Day = YEAR_END,
    renewal_company: str | None = None,
) -> DataFrame:
    """Publish the 83-column staff report, sorted with active staff first, then by name and latest contract."""
    return ESTABLISHMENT.publish(
        _read_establishment(spark, source, as_of, renewal_company), output
    )


def establishment_active(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: Day = YEAR_END,
    renewal_company: str | None = None,
) -> DataFrame:
    """Publish the 83-column staff report, filtered to rows with an active status."""
    df = _read_establishment(spark, source, as_of, renewal_company)
    return ACTIVE_ESTABLISHMENT.publish(df.filter(F.col("estado") == ACTIVE), output)


def establishment_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: Day = YEAR_END,
    id_search: str | None = None,
) -> DataFrame:
    """Publish the 71-column contract and pay history, optionally filtered to IDs containing `id_search`."""
    employees, contracts, benefits = read_tables(
        spark, source, EMPLOYEES, CONTRACTS, BENEFITS
    )
    matched_employees = where_matches(employees, "nrocedula", id_search)
    return HISTORY.publish(
        build_contract_history(
            matched_employees, contracts, benefits, parse_day(as_of)
        ),
        output,
    )
