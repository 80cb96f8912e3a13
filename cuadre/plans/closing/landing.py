"""Ingest the large ERP tables into monthly partitions and quarantine invalid rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import month_label
from cuadre.functions.documents import quarantine_reason
from cuadre.functions.money import total
from cuadre.session import run_concurrently
from cuadre.sources.publication import DatasetVersion, VersionedDataset
from cuadre.sources.schemas import ADVANCES, LEDGER, REPORTS
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import resolve_job_folder

# Maps each landed table to the column summed for its control total.
CONTROL_TOTAL_COLUMNS = {ADVANCES: "valor", REPORTS: "valortotal", LEDGER: "valor"}


def route_rows(rows: DataFrame) -> DataFrame:
    """Add the `zone` and `destination` partition columns: valid rows land by month, others are quarantined by reason."""
    reason = quarantine_reason()
    return rows.withColumns(
        {
            "zone": F.when(reason.isNull(), "landed").otherwise("quarantine"),
            "destination": F.coalesce(reason, month_label("fechaaplicacion")),
        }
    )


def _land_table(edition: DatasetVersion, table: str, rows: DataFrame) -> DataFrame:
    written_df = edition.write(
        table, route_rows(rows), partition_by=["zone", "destination"]
    )
    return written_df.selectExpr(
        f"'{table}' AS table_name",
        "destination",
        f"{CONTROL_TOTAL_COLUMNS[table]} AS amount",
    )


def erp_table_landing(
    spark: SparkSession, source: str | None = None, output: str | None = None
) -> DataFrame:
    """Land the advances, expense reports and ledger in monthly partitions, and return their control totals.

    `source` and `output` default to `spark.cuadre.source` and `spark.cuadre.output`. Each table
    is read once and written to `TABLE/zone=landed/destination=YYYY-MM` and
    `TABLE/zone=quarantine/destination=REASON`. All three tables are published in one atomic commit.
    """
    source_dfs = {
        table: read_table(spark, source, table, verify=True)
        for table in CONTROL_TOTAL_COLUMNS
    }
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "erp_table_landing")
    ).replace() as version:
        landed_dfs = run_concurrently(
            spark,
            *(
                partial(_land_table, version, table, df)
                for table, df in source_dfs.items()
            ),
        )
        totals_df = (
            reduce(DataFrame.unionByName, landed_dfs)
            .groupBy("table_name", "destination")
            .agg(F.count("*").alias("row_count"), total("amount").alias("amount"))
        )
        return version.write("totals", totals_df)
