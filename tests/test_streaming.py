"""Test the streaming jobs across micro-batches, restarts and batch replay after a crash."""

import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cuadre.session import temporary_settings
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import (
    ADVANCES,
    LEDGER,
    LINES,
    ORDER_MASTER,
    REPORTS,
    SHEETS,
)
from cuadre.streaming import jobs
from cuadre.streaming.ledger import EmployeeBalances, LedgerIngestion
from cuadre.streaming.runtime import read_file_stream
from cuadre.streaming.upserts import BlockIndex, UpsertTable, keep_latest_by_key
from cuadre.streaming.work_orders import NewServiceOrders
from tests.compare import assert_same_rows
from tests.tables import (
    make_advance,
    make_ledger_entry,
    make_expense_line,
    make_expense_report,
    make_sheet_rows,
    values,
    write_table,
)


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamingInputDirectory:
    """A file stream source directory that tests append Parquet files to."""

    def __init__(self, folder: Path):
        self.path, self.count = str(folder), 0

    def deliver(self, table, *rows):
        self.count += 1
        write_table(
            Path(self.path, f"{table}.parquet", f"{self.count}.parquet"), table, rows
        )


@pytest.fixture
def arrivals(tmp_path):
    return StreamingInputDirectory(tmp_path / "arrivals")


def simulate_crash_before_commit(output):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output).glob("*/checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


FIRST_ENTRY = make_ledger_entry(1, "2026-03-01", "C", 1000)
UNDATED_ENTRY = make_ledger_entry(2, None, "L", 30, "B-1")
LATE_ENTRY = make_ledger_entry(3, "2023-01-31 23:59:59.5", "C", 125, empleado=" 1")
SAME_DAY_ENTRY = make_ledger_entry(4, "2026-03-01 10:00", "C", None, empleado=None)


def run_ledger_stream(spark, job, input_dir, output):
    input_dir.deliver(LEDGER, FIRST_ENTRY, FIRST_ENTRY)
    job(spark, input_dir.path, output)
    input_dir.deliver(LEDGER, UNDATED_ENTRY, LATE_ENTRY)
    job(spark, input_dir.path, output)
    simulate_crash_before_commit(output)
    input_dir.deliver(LEDGER, FIRST_ENTRY, UNDATED_ENTRY, LATE_ENTRY, SAME_DAY_ENTRY)
    return job(spark, input_dir.path, output)


def test_landing(spark, arrivals, output):
    landed_df = run_ledger_stream(spark, jobs.stream_ledger_landing, arrivals, output)
    assert sorted(values(landed_df, "codigo", "empleado", "period")) == [
        (1, "1", "2026-03"),
        (3, " 1", "2023-01"),
    ]
    assert Path(output, "stream_ledger_landing/ledger/period=2023-01").is_dir()
    quarantine_df = LedgerIngestion(
        spark, f"{output}/stream_ledger_landing"
    ).read_quarantine()
    assert sorted(values(quarantine_df, "codigo", "reason")) == [
        (2, "no_date"),
        (4, "bad_employee"),
    ]


def test_balances(spark, arrivals, output):
    balances_df = run_ledger_stream(
        spark, jobs.stream_employee_balances, arrivals, output
    )
    assert_same_rows(
        values(balances_df, "cedula", "saldo", "entries", "last_movement"),
        [
            ("1", 970, 2, datetime(2026, 3, 1)),
            (" 1", 125, 1, datetime(2023, 1, 31, 23, 59, 59, 500000)),
            (None, 0, 1, datetime(2026, 3, 1, 10)),
        ],
    )


def test_daily_totals(spark, arrivals, output):
    totals_df = run_ledger_stream(
        spark, jobs.stream_daily_ledger_totals, arrivals, output
    )
    expected = [(date(2023, 1, 31), "A", 1, 125), (date(2026, 3, 1), "A", 2, 1000)]
    assert sorted(values(totals_df, "fecha", "area", "entries", "amount")) == expected


def test_levy_feed(spark, arrivals, output):
    arrivals.deliver(
        ADVANCES,
        make_advance(1),
        make_advance(2, nombreempleado=None),
        make_advance(3, code="B-1"),
    )
    feed_df = run_ledger_stream(spark, jobs.stream_deposit_levy, arrivals, output)
    expected = [
        (1, "ANA PRUEBA", 1004),
        (3, "ANA PRUEBA", 126),
        (4, "ANA PRUEBA", None),
    ]
    assert (
        sorted(values(feed_df, "codigo", "empleado", "total_consignacion")) == expected
    )


def test_levy_feed_distributes_skewed_document_code_across_tasks(
    spark, arrivals, output
):
    arrivals.deliver(ADVANCES, make_advance(1))
    arrivals.deliver(
        LEDGER,
        *(
            make_ledger_entry(entry_id, "2026-03-01", "C", 1000)
            for entry_id in range(2000)
        ),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        jobs.stream_deposit_levy(spark, arrivals.path, output)
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in Path(output).glob("*/feed/*/changes/*.parquet")
    ]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 500


def test_small_late_batch_prunes_unrelated_report_blocks(spark, arrivals, output):
    arrivals.deliver(REPORTS, *(make_expense_report(block << 20) for block in range(5)))
    arrivals.deliver(LINES, make_expense_line(0, 1))
    jobs.stream_work_order_costs(spark, arrivals.path, output)
    unrelated_files = list(
        Path(output).glob("*/reports/*/changes/block=[!3]/*.parquet")
    )
    for file in unrelated_files:
        file.write_text("damage made up for the test: reading this file would fail")
    arrivals.deliver(LINES, make_expense_line(3 << 20, 10))
    assert len(unrelated_files) == 4 and values(
        jobs.stream_work_order_costs(spark, arrivals.path, output), "aprobado"
    ) == [11]


def test_index_compacts_only_blocks_modified_by_batch(spark, output):
    index = BlockIndex(
        spark, output, "id bigint", "id", keys_per_block=10, parts_per_block=2
    )
    index.add(spark.range(9, 11), [0, 1], batch_id=0)
    original_files = index.read([0], 0).inputFiles()
    for batch_id in (1, 2, 2, 3):
        index.add(spark.range(10 + batch_id, 11 + batch_id), [1], batch_id)
    assert sorted(values(index.read([0, 1, 2], 3), "id")) == [9, 10, 11, 12, 13]
    assert (
        index.read([0], 3).inputFiles() == original_files
        and len(index.read([1], 3).inputFiles()) == 2
    )


def test_index_deletes_superseded_parts_once_not_needed_for_replay(spark, output):
    index = BlockIndex(spark, output, "id bigint", "id", parts_per_block=2)
    part_counts = []
    for batch_id in range(6):
        index.add(spark.range(batch_id, batch_id + 1), [0], batch_id)
        part_counts.append(len(list(Path(output).rglob("block=0"))))
        assert sorted(values(index.read([0], batch_id - 1), "id")) == list(
            range(batch_id)
        )
    assert part_counts == [1, 2, 3, 2, 3, 2]


def test_costs_include_lines_arriving_before_or_after_their_report(
    spark, arrivals, output
):
    def run_cost_stream():
        costs_df = jobs.stream_work_order_costs(spark, arrivals.path, output)
        return sorted(values(costs_df, "ot_cc", "line_count", "aprobado"))

    arrivals.deliver(
        REPORTS, make_expense_report(1), make_expense_report(3, estado=None)
    )
    arrivals.deliver(
        LINES,
        make_expense_line(2, 10, ot="7"),
        make_expense_line(2, 10, ot="7"),
        make_expense_line(9, 99),
        make_expense_line(None, 99),
    )
    assert run_cost_stream() == []
    arrivals.deliver(REPORTS, make_expense_report(2, estado=" contabilizado"))
    arrivals.deliver(LINES, make_expense_line(1, 1), make_expense_line(3, 99))
    assert run_cost_stream() == [("7", 2, 20), ("C", 1, 1)]
    simulate_crash_before_commit(output)
    arrivals.deliver(LINES, make_expense_line(2, 10, ot="7"))
    assert run_cost_stream() == [("7", 3, 30), ("C", 1, 1)]


def test_service_orders_do_not_depend_on_arrival_order(spark, arrivals, output):
    def ingest_workbook(workbook_id, *orders):
        arrivals.deliver(
            SHEETS,
            *make_sheet_rows(
                workbook_id,
                "SERVICIO",
                [],
                [],
                ["NUMERO OS"],
                *([order] for order in orders),
            ),
        )
        return sorted(
            values(
                jobs.stream_new_service_orders(spark, arrivals.path, output),
                "orden",
                "libro",
                "row_idx",
            )
        )

    arrivals.deliver(
        ORDER_MASTER,
        *[
            dict(orden=order, fuente="BASE_GENERAL")
            for order in ("known", "known", None)
        ],
    )
    assert ingest_workbook(5, "known", "a", "a", " ", None) == [("a", 5, 4)]
    assert ingest_workbook(2, "b", "a") == [("a", 2, 4), ("b", 2, 3)]
    simulate_crash_before_commit(output)
    assert ingest_workbook(9, "b") == [("a", 2, 4), ("b", 2, 3)]
    master_df = NewServiceOrders(
        spark, f"{output}/stream_new_service_orders"
    ).read_master()
    existing_orders = [
        ("known", "BASE_GENERAL"),
        ("known", "BASE_GENERAL"),
        (None, "BASE_GENERAL"),
    ]
    assert_same_rows(
        values(master_df, "orden", "fuente"),
        [*existing_orders, ("a", "POSTVENTA"), ("b", "POSTVENTA")],
    )


def test_query_with_trigger_interval_stays_active(spark, arrivals, output):
    job = EmployeeBalances(spark, output, interval="200 milliseconds")
    arrivals.deliver(LEDGER, FIRST_ENTRY)
    (query,) = job.start(read_file_stream(spark, arrivals.path, LEDGER))
    try:
        query.processAllAvailable()
        time.sleep(0.5)
        assert query.isActive and values(job.read(), "saldo") == [1000]
    finally:
        query.stop()


def test_snapshots_limit_batches_merged_on_read(spark, output):
    table = UpsertTable(
        spark,
        output,
        "key bigint, value int",
        keep_latest_by_key("key"),
        snapshot_every=3,
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 2, 2, 3, 3):
        changes_df = spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )
        table.upsert(changes_df, batch_id)
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert sorted({Path(file).parent.name for file in table.read().inputFiles()}) == [
        "changes",
        "snapshot",
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert [
        version.number for version in VersionedDataset(spark, output).editions()
    ] == [3, 2, 1, 0]
