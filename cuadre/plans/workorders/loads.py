"""Load the work-order master table from the spreadsheets.

Each load atomically publishes its table as `rows` together with its audit tables. A failed or
interrupted run leaves the previous version current, and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import is_non_blank, trim_to_null
from cuadre.operators.joins import flag_selected_keys, with_new_key
from cuadre.operators.ordering import descending, first_per_key
from cuadre.operators.snapshots import upsert
from cuadre.plans.workorders.sheets import (
    POSITION_COLUMNS,
    detect_primary_layouts,
    parse_primary_orders,
    detect_service_layouts,
    parse_service_orders,
)
from cuadre.session import run_concurrently
from cuadre.sources import database
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import ORDER_MASTER, SCHEMAS, SHEETS
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import resolve_job_folder


def work_order_primary_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load only the primary spreadsheets and report workbooks with a missing header or column."""
    sheets = read_table(spark, source, SHEETS)
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "work_order_primary_load")
    ).replace() as version:
        layouts = version.write("primary_workbooks", detect_primary_layouts(sheets))
        return version.write("rows", parse_primary_orders(sheets, layouts))


def service_order_mapping(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Map the after-sales service spreadsheets to the master schema and report missing columns."""
    sheets = read_table(spark, source, SHEETS)
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "service_order_mapping")
    ).replace() as version:
        layouts = version.write("service_workbooks", detect_service_layouts(sheets))
        return version.write("rows", parse_service_orders(sheets, layouts))


def work_order_master_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database_url: str | None = None
) -> DataFrame:
    """Overwrite the master table with all primary orders plus any service orders not already among them.

    If `database_url` is set, the published master table is also loaded into the ERP database.
    """
    sheets = read_table(spark, source, SHEETS)
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "work_order_master_load")
    ).replace() as version:
        primary_orders, service_orders = run_concurrently(
            spark,
            lambda: parse_primary_orders(
                sheets,
                version.write("primary_workbooks", detect_primary_layouts(sheets)),
            ),
            lambda: parse_service_orders(
                sheets,
                version.write("service_workbooks", detect_service_layouts(sheets)),
            ),
        )
        # Read existing order numbers from the written rows: a single-column scan avoids reparsing the sheets.
        loaded_orders = version.write("rows", primary_orders.drop(*POSITION_COLUMNS))
        master = version.extend(
            "rows",
            with_new_key(
                service_orders.drop(*POSITION_COLUMNS), loaded_orders, "orden"
            ),
        )
        version.write(
            "counts", master.groupBy("fuente").agg(F.count("*").alias("row_count"))
        )
    if database_url:
        database.replace_table(master, database_url, ORDER_MASTER)
    return master


def work_order_master_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert primary orders into a copy of the master table, retaining orders no longer in the spreadsheets.

    Incoming orders are deduplicated by keeping each order's last row in the last workbook that lists it.
    The first run creates the copy.
    """
    dataset = VersionedDataset(
        spark, resolve_job_folder(spark, output, "work_order_master_upsert")
    )
    if dataset.current() is None:
        with dataset.replace() as version:
            version.write("rows", read_table(spark, source, ORDER_MASTER))
    master = dataset.current().read("rows", SCHEMAS[ORDER_MASTER])
    sheets = read_table(spark, source, SHEETS)
    with dataset.replace() as version:
        orders = parse_primary_orders(
            sheets, version.write("primary_workbooks", detect_primary_layouts(sheets))
        )
        changes = version.write_all(
            changes=first_per_key(
                orders.filter(is_non_blank("orden")),
                ["orden"],
                descending(*POSITION_COLUMNS),
            ),
            without_order=orders.filter(trim_to_null("orden").isNull()),
        )["changes"]
        counts = flag_selected_keys(changes, master, "orden", "known").agg(
            F.count_if(F.col("known").isNull()).alias("inserted"),
            F.count("known").alias("replaced"),
        )
        return version.write_all(rows=upsert(master, changes, "orden"), counts=counts)[
            "rows"
        ]
