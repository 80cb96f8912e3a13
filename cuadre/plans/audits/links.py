"""Referential integrity checks for the foreign keys that the reports join on."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.documents import ADVANCE, EXPENSE, is_type
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import trim_to_null
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import (
    ADVANCES,
    BENEFITS,
    CONTRACTS,
    EMPLOYEES,
    KNOWN_ORDERS,
    LEDGER,
    LINES,
    REPORTS,
)
from cuadre.sources.tables import read_tables
from cuadre.sources.workspace import resolve_job_folder, materialize


class ForeignKey(NamedTuple):
    """A foreign key relationship, optionally restricted to one ledger document type."""

    table: str
    column: str
    target_table: str
    target_column: str
    document_type: str | None = None


FOREIGN_KEYS = {
    "ledger_deposit": ForeignKey(
        LEDGER, "numerodocumento", ADVANCES, "codigoconsignacion", ADVANCE
    ),
    "ledger_report": ForeignKey(
        LEDGER, "numerodocumento", REPORTS, "codigolegalizacion", EXPENSE
    ),
    "ledger_employee": ForeignKey(LEDGER, "empleado", EMPLOYEES, "nrocedula"),
    "line_report": ForeignKey(LINES, "legalizacion", REPORTS, "codigo"),
    "line_order": ForeignKey(LINES, "ot", KNOWN_ORDERS, "numero"),
    "contract_employee": ForeignKey(
        CONTRACTS, "establecimiento", EMPLOYEES, "nrocedula"
    ),
    "benefit_contract": ForeignKey(BENEFITS, "contrato", CONTRACTS, "numerocontrato"),
}
MATCH_STATES = ("blank", "dangling", "matched", "ambiguous")


def _read_key_values(
    spark: SparkSession, source: str, name: str, fk: ForeignKey
) -> DataFrame:
    """Read the trimmed key value of every row in a foreign key's child and parent tables."""
    child_df, parent_df = read_tables(spark, source, fk.table, fk.target_table)
    if fk.document_type:
        child_df = child_df.filter(is_type(fk.document_type))

    def select_keys(df: DataFrame, key_col: str, is_child: bool) -> DataFrame:
        value = trim_to_null(F.col(key_col).cast("string"))
        return df.select(
            F.lit(name).alias("link"),
            value.alias("value"),
            F.lit(is_child).alias("refers"),
        )

    return select_keys(child_df, fk.column, True).unionByName(
        select_keys(parent_df, fk.target_column, False)
    )


def classify_values(key_values_df: DataFrame) -> DataFrame:
    """Assign each foreign key value a match `state` from child and parent counts, with one aggregation and no join."""
    counts_df = key_values_df.groupBy("link", "value").agg(
        F.count_if("refers").alias("row_count"),
        F.count_if(~F.col("refers")).alias("target_rows"),
    )
    match_count = F.col("target_rows")
    state = (
        F.when(F.col("value").isNull(), "blank")
        .when(match_count == 0, "dangling")
        .when(match_count == 1, "matched")
    )
    return counts_df.filter(F.col("row_count") > 0).withColumn(
        "state", state.otherwise("ambiguous")
    )


def link_integrity_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count blank, dangling and ambiguous references per foreign key, and publish the violations for review."""
    key_values_df = reduce(
        DataFrame.unionByName,
        (
            _read_key_values(spark, source, name, fk)
            for name, fk in FOREIGN_KEYS.items()
        ),
    )
    is_violation = F.col("state").isin("dangling", "ambiguous")
    # Valid values are only counted, so the output size scales with the number of violations, not the table sizes.
    detail_cols = [
        F.when(is_violation, F.col(name)).alias(name)
        for name in ("value", "target_rows")
    ]
    findings_df = (
        classify_values(key_values_df)
        .groupBy("link", "state", *detail_cols)
        .agg(F.sum("row_count").alias("row_count"))
    )
    materialized_df = materialize(findings_df, "link-values")
    fk_names_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FOREIGN_KEYS))).alias("link")
    )
    counts_df = (
        materialized_df.unionByName(fk_names_df, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            coalesce_zero(F.sum("row_count")).alias("row_count"),
            *(
                coalesce_zero(
                    F.sum(F.when(F.col("state") == state, F.col("row_count")))
                ).alias(state)
                for state in MATCH_STATES
            ),
        )
    )
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "link_integrity_audit")
    ).replace() as version:
        return version.write_all(
            rows=counts_df, faulty_values=materialized_df.filter(is_violation)
        )["rows"]
