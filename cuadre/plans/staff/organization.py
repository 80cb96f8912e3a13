"""Reporting hierarchy and entity resolution for employee records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import trim_to_null
from cuadre.operators.components import connected_components, link_by_shared_value
from cuadre.operators.hierarchy import descendant_totals, trace_to_root
from cuadre.operators.joins import skew_join
from cuadre.plans.ledger.entries import compute_employee_balances
from cuadre.plans.staff.records import get_latest_records
from cuadre.sources.schemas import EMPLOYEES, LEDGER
from cuadre.sources.tables import read_table, read_tables

IDENTIFIER_COLUMNS = ("nrocedula", "correopersonal", "telefono")


def build_reporting_edges(employees: DataFrame) -> DataFrame:
    """Map each employee (`node`) to the manager (`parent`) on their latest record; null if unknown or themselves."""
    nodes = get_latest_records(employees).select(
        F.col("cedula").alias("node"), F.trim("jefe").alias("named")
    )
    managers = nodes.select(F.col("node").alias("named"), F.col("node").alias("parent"))
    return skew_join(nodes, managers, "named").select(
        "node", F.nullif(F.col("parent"), F.col("node")).alias("parent")
    )


def resolve_reporting_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's manager, top-level manager and hierarchy depth, flagging circular chains."""
    return trace_to_root(
        build_reporting_edges(employees).withColumn("amount", F.lit(0))
    ).select(
        F.col("node").alias("cedula"),
        F.col("parent").alias("boss"),
        F.col("root").alias("top_boss"),
        F.col("depth").cast("int").alias("depth"),
        "circular",
    )


def compute_team_balances(employees: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each manager's own advance balance and the total for their direct and indirect reports."""
    balances = compute_employee_balances(ledger).select(
        F.col("cedula").alias("node"), "saldo"
    )
    edges = build_reporting_edges(employees)
    managers = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("direct_reports")
    )
    return (
        descendant_totals(
            edges.join(balances, "node", "left").withColumn(
                "amount", coalesce_zero("saldo")
            )
        )
        .join(managers, "node")
        .select(
            F.col("node").alias("cedula"),
            "direct_reports",
            F.col("descendants").alias("team_size"),
            F.col("amount").alias("own_balance"),
            F.col("descendant_total").alias("team_balance"),
        )
    )


def cluster_employee_records(employees: DataFrame) -> DataFrame:
    """Assign each record to a person by transitively linking records that share an ID, email or phone number."""
    records = employees.select(
        "codigo",
        *(F.lower(trim_to_null(name)).alias(name) for name in IDENTIFIER_COLUMNS)
    ).distinct()
    identifiers = records.unpivot(
        "codigo", list(IDENTIFIER_COLUMNS), "kind", "value"
    ).dropna(subset="value")
    components = connected_components(
        link_by_shared_value(identifiers, "codigo", ["kind", "value"])
    )
    assignments = records.join(
        components, F.col("codigo") == F.col("node"), "left"
    ).select(
        "codigo", F.coalesce("component", "codigo").alias("person_codigo"), "nrocedula"
    )
    cluster_stats = assignments.groupBy("person_codigo").agg(
        F.count("*").alias("records"), F.count_distinct("nrocedula").alias("id_numbers")
    )
    return skew_join(
        assignments.drop("nrocedula"), cluster_stats, "person_codigo", "inner"
    )


def reporting_chain(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root and flag circular chains."""
    return resolve_reporting_chains(read_table(spark, source, EMPLOYEES))


def manager_balance_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the advance balances of each manager's direct and indirect reports."""
    return compute_team_balances(*read_tables(spark, source, EMPLOYEES, LEDGER))


def employee_record_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate employee records that refer to the same person."""
    return cluster_employee_records(read_table(spark, source, EMPLOYEES))
