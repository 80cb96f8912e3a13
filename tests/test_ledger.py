"""Tests for the ledger reports, with one hand-calculated case for each rule on which they differ."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cuadre.plans.ledger import balances, settlement, statements
from cuadre.session import temporary_settings
from cuadre.sources.schemas import ADVANCES, LEDGER, REPORTS
from cuadre.sources.tables import read_tables
from tests.tables import (
    make_advance,
    make_ledger_entry,
    read_published_table,
    make_expense_report,
    values,
)

STATEMENT_JOBS = [
    statements.account_statement,
    statements.account_statement_by_line,
    statements.account_statement_by_status,
    statements.account_statement_posted,
]


def test_statement_balances_and_totals_by_status(spark, source_of, output):
    source = source_of(
        consignacion=[
            make_advance(9001, 5_000_000),
            make_advance(9002, 1_000_000, estado="EN FIRME"),
            make_advance(9003, 500_000, estado="PENDIENTE"),
        ],
        legalizacion=[
            make_expense_report(9004, 800_000, estado="EN FIRME"),
            make_expense_report(9005, 300_000, estado="PENDIENTE"),
        ],
    )
    statements.account_statement_by_status(spark, source, output)
    rows = read_published_table(spark, output, "account_statement_by_status")
    assert [row["SALDO"] for row in rows] == [
        5_000_000,
        6_000_000,
        6_500_000,
        5_700_000,
        5_400_000,
    ]
    assert read_published_table(
        spark, output, "account_statement_by_status", "totals"
    ) == [
        {
            "FILAS": 5,
            "VALOR CONSIGNACION CONTABILIZADO": 5_000_000,
            "VALOR LEGALIZACION CONTABILIZADO": 0,
            "VALOR CONSIGNACION FIRMADAS": 1_000_000,
            "VALOR LEGALIZACION FIRMADAS": 800_000,
            "VALOR CONSIGNACION PENDIENTES": 500_000,
            "VALOR LEGALIZACION PENDIENTES": 300_000,
        }
    ]
    assert values(
        statements.account_statement_posted(spark, source), "codigo", "saldo"
    ) == [(9001, 5_000_000)]


def test_running_balance_is_equal_for_ties_and_includes_all_statuses(spark, source_of):
    source = source_of(
        consignacion=[make_advance(1, 100), make_advance(2, 10, estado="RECHAZADO")],
        legalizacion=[make_expense_report(1, 40)],
    )
    statement_df = statements.account_statement_by_status(spark, source).select(
        "codigo", "consignacion_contabilizado", "saldo"
    )
    assert sorted(statement_df.collect()) == [(1, 0, 60), (1, 100, 60), (2, 0, 70)]


@pytest.mark.parametrize("job", STATEMENT_JOBS)
def test_filters_apply_before_running_balance(spark, source_of, job):
    source = source_of(
        transaccionviaticos=[
            make_ledger_entry(1, "2026-01-31", "C", 100),
            make_ledger_entry(2, "2026-02-02", "L", 7, "A-2"),
            make_ledger_entry(3, "2026-02-05 23:59:59.5", "L", 30, "A-3"),
            make_ledger_entry(4, "2026-02-05", "L", 9, "A-4", empleado="2"),
            make_ledger_entry(5, "2026-02-06", "L", 1, "A-5"),
        ],
        consignacion=[make_advance(1, 100, fechaaplicacion="2026-01-31")],
        legalizacion=[
            make_expense_report(
                2, 7, "A-2", fechaaplicacion="2026-02-02", nombreempleado="Otra Grafía"
            ),
            make_expense_report(3, 30, "A-3", fechaaplicacion="2026-02-05 23:59:59.5"),
            make_expense_report(
                4, 9, "A-4", fechaaplicacion="2026-02-05", empleado="2"
            ),
            make_expense_report(5, 1, "A-5", fechaaplicacion="2026-02-06"),
        ],
    )
    statement_df = job(
        spark,
        source,
        employee="1",
        name="PRUE_A",
        since="2026-02-01",
        until="2026-02-05",
    )
    assert values(statement_df, "codigo", "saldo") == [(3, -30)]


def test_empty_filters_are_ignored_and_malformed_dates_are_rejected(spark, source_of):
    source = source_of(
        transaccionviaticos=[
            make_ledger_entry(1, "2020-01-01", "C", 5),
            make_ledger_entry(2, None, "C", 5),
        ]
    )
    statement_df = statements.account_statement_search(
        spark, source, employee="", name="", since="", until=""
    )
    assert values(statement_df, "codigo") == [1]
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        statements.account_statement_search(spark, source, since="01/02/2026")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        balances.balance_at_cutoff(spark, source, cutoff="2025-1-31")


@pytest.mark.parametrize("job", STATEMENT_JOBS)
def test_statement_files_are_sorted_by_account(spark, rough_source, output, job):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job(spark, rough_source, output)
    rows = read_published_table(spark, output, job.__name__)
    sort_keys = [
        (
            row["CEDULA"] is None,
            row["CEDULA"] or "",
            row["FECHA APLICACION"],
            row["CODIGO"],
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[-1][0]


def test_account_and_date_filters_are_pushed_down(spark, rough_source, capsys):
    tables = read_tables(spark, rough_source, LEDGER, ADVANCES, REPORTS)
    statements.document_statement(
        *tables, statements.Selection("1", since="2026-01-01")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(empleado,1)" in plan
        and "GreaterThanOrEqual(fechaaplicacion,2026-01-01T00:00)" in plan
    )


def test_duplicate_code_double_counts_only_in_reports_with_legacy_fan_out(
    spark, source_of, output
):
    source = source_of(
        transaccionviaticos=[make_ledger_entry(1, "2025-01-05", "C", 100)],
        consignacion=[make_advance(1), make_advance(2)],
    )
    assert values(statements.account_statement(spark, source), "saldo") == [100]
    assert values(statements.account_statement_by_line(spark, source), "saldo") == [
        200,
        200,
    ]
    assert values(balances.balance_at_cutoff(spark, source, output), "saldo") == [200]
    assert values(
        balances.balance_at_cutoff_deduplicated(spark, source), "saldo", "excess"
    ) == [(100, 100)]
    totals = read_published_table(spark, output, "balance_at_cutoff", "totals")
    assert totals == [{"FECHA DE CORTE": date(2025, 1, 31), "FILAS": 1, "SALDO": 200}]


def test_cutoff_excludes_final_fractional_second_of_day(spark, source_of):
    timestamps = ["2026-03-31 12:00", "2026-03-31 23:59:59", "2026-03-31 23:59:59.5"]
    source = source_of(
        transaccionviaticos=[
            make_ledger_entry(n, timestamp, "C", 10**n)
            for n, timestamp in enumerate(timestamps)
        ]
    )
    assert values(
        balances.balance_at_cutoff(spark, source, cutoff="2026-03-31"), "saldo"
    ) == [11]


@pytest.fixture(scope="module")
def settling(source_of):
    duplicated_entry = make_ledger_entry(1, "2025-12-20", "C", 100)
    return source_of(
        transaccionviaticos=[
            *(duplicated_entry, duplicated_entry),
            make_ledger_entry(2, "2026-01-02", "L", 100),
            make_ledger_entry(3, "2026-03-01", "C", 50),
            make_ledger_entry(4, "2026-03-02", "C", 80),
            make_ledger_entry(5, "2026-01-30", "L", 70),
        ]
    )


def test_expenses_settle_advances_in_fifo_order(spark, settling):
    matches_df = settlement.advance_expense_matching(spark, settling).drop("cedula")
    assert sorted(map(tuple, matches_df.collect())) == [
        (1, 2, 100, 13),
        (3, 5, 50, -30),
        (4, 5, 20, -31),
    ]
    assert settlement.advance_aging(spark, settling, day="2026-04-02").collect() == [
        ("1", 0, 60, 0, 0, 60, date(2026, 3, 2))
    ]


def test_balance_carries_forward_through_inactive_months(spark, settling):
    monthly_df = balances.month_end_balances(
        spark, settling, first_month="2026-01", last_month="2026-04"
    )
    assert values(
        monthly_df.orderBy("month_end"), "opening", "advances", "expenses", "closing"
    ) == [
        (100, 0, 170, -70),
        (-70, 0, 0, -70),
        (-70, 130, 0, 60),
        (60, 0, 0, 60),
    ]


@pytest.mark.parametrize("name", [None, "prueba"])
def test_hot_join_key_does_not_skew_line_statement_partitions(spark, source_of, name):
    codes = ["HOT-1" if n % 10 == 0 else f"A-{n}" for n in range(2000)]
    source = source_of(
        consignacion=[make_advance(n, code=code) for n, code in enumerate(codes)],
        legalizacion=[
            make_expense_report(n, code=code) for n, code in enumerate(codes)
        ],
        transaccionviaticos=[
            make_ledger_entry(n, "2026-01-01", "C", 1, code)
            for n, code in enumerate(sorted(set(codes)))
        ],
    )
    tables = read_tables(spark, source, LEDGER, ADVANCES, REPORTS)
    statement_df = statements.build_line_statement(
        *tables, statements.Selection(name=name)
    )
    result_pdf = statement_df.select(
        "saldo", F.spark_partition_id().alias("task")
    ).toPandas()
    assert result_pdf.saldo.tolist() == [
        *range(1, 1801),
        *[1800 + 200 * 200] * 200 * 200,
    ]
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 4


@pytest.mark.parametrize(
    ("statement", "tables"),
    [
        (statements.document_statement, (LEDGER, ADVANCES, REPORTS)),
        (statements.status_statement, (ADVANCES, REPORTS)),
        (statements.posted_statement, (ADVANCES, REPORTS)),
    ],
)
def test_statement_scans_each_table_once_after_sampling_range_bounds(
    spark, rough_source, capsys, statement, tables
):
    statement_df = statement(*read_tables(spark, rough_source, *tables))
    statement_df.collect()
    statement_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == len(tables)
