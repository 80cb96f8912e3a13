"""Entry points for the streaming jobs. `source` is the landing directory for each table's files."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.schemas import (
    ADVANCES,
    LEDGER,
    LINES,
    ORDER_MASTER,
    REPORTS,
    SHEETS,
)
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import resolve_job_folder
from cuadre.streaming.ledger import (
    DailyLedgerTotals,
    DepositLevyFeed,
    EmployeeBalances,
    LedgerIngestion,
)
from cuadre.streaming.runtime import read_file_stream
from cuadre.streaming.work_orders import NewServiceOrders, WorkOrderCosts


def stream_ledger_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Append incoming ledger entries exactly once to a table partitioned by month, quarantining invalid ones."""
    job = LedgerIngestion(
        spark, resolve_job_folder(spark, output, "stream_ledger_landing"), interval
    )
    return job.run(read_file_stream(spark, source, LEDGER))


def stream_employee_balances(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Maintain each employee's current advance balance as ledger entries arrive."""
    job = EmployeeBalances(
        spark, resolve_job_folder(spark, output, "stream_employee_balances"), interval
    )
    return job.run(read_file_stream(spark, source, LEDGER))


def stream_daily_ledger_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Maintain daily ledger totals per area and document type, updating them as backdated entries arrive."""
    job = DailyLedgerTotals(
        spark, resolve_job_folder(spark, output, "stream_daily_ledger_totals"), interval
    )
    return job.run(read_file_stream(spark, source, LEDGER))


def stream_deposit_levy(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Publish each posted advance and its levy to the treasury feed as ledger entries arrive."""
    job = DepositLevyFeed(
        spark, resolve_job_folder(spark, output, "stream_deposit_levy"), interval
    )
    return job.run(
        read_file_stream(spark, source, LEDGER), read_table(spark, source, ADVANCES)
    )


def stream_work_order_costs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Maintain the posted cost per work order or cost centre from separate report and line streams."""
    job = WorkOrderCosts(
        spark, resolve_job_folder(spark, output, "stream_work_order_costs"), interval
    )
    return job.run(
        read_file_stream(spark, source, REPORTS), read_file_stream(spark, source, LINES)
    )


def stream_new_service_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Add new service orders to a copy of the work-order master as service workbooks arrive.

    Each micro-batch reads all available files, so a workbook's rows are always processed with its header.
    """
    job = NewServiceOrders(
        spark, resolve_job_folder(spark, output, "stream_new_service_orders"), interval
    )
    return job.run(
        read_file_stream(spark, source, SHEETS, files_per_batch=None),
        read_table(spark, source, ORDER_MASTER),
    )
