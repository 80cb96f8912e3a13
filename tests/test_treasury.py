"""Test the treasury reports' sort order, totals, payment flags and auxiliary tables."""

import pytest

from cuadre.plans.treasury import deposits, summaries
from cuadre.sources.publication import VersionedDataset
from tests.tables import make_advance, make_ledger_entry, read_published_table, values


@pytest.fixture(scope="module")
def source(source_of):
    return source_of(
        transaccionviaticos=[
            make_ledger_entry(1, "2026-09-01 08:00", "C", 1000, "A-1"),
            make_ledger_entry(
                2, "2026-09-01 09:00", "C", 2000, "A-2", empleado="CC 77"
            ),
            make_ledger_entry(3, None, "C", 125, "A-1"),
            make_ledger_entry(4, "2026-09-02", "C", 5, "B-3"),
        ],
        consignacion=[
            make_advance(1, 10, "A-1"),
            make_advance(2, 30, "A-2", estado="no contabilizado", empleado="2"),
            make_advance(
                3,
                None,
                "B-3",
                estado="PENDIENTE",
                fechaaplicacion="2025-12-31 23:59:59.9",
            ),
            make_advance(4, None, "A-4", empleado="3"),
        ],
        seleccion_pago=[{"contrato": code} for code in ("A-2", "A-2", "A-1 ", None)],
    )


def test_levy_report_is_newest_first_with_totals_and_invalid_ids(spark, source, output):
    deposits.deposits_with_levy(spark, source, output)
    rows = read_published_table(spark, output, "deposits_with_levy")
    actual = [
        (row["MES"], row["IMP 4 X 1000"], row["TOTAL CONSIGNACION"]) for row in rows
    ]
    assert actual == [(None, 1, 126), ("Septiembre", 8, 2008), ("Septiembre", 4, 1004)]
    assert read_published_table(spark, output, "deposits_with_levy", "totals") == [
        {
            "FILAS": 3,
            "CONSIGNACION": 3125,
            "IMP 4 X 1000": 13,
            "TOTAL CONSIGNACION": 3138,
        }
    ]
    invalid_rows = read_published_table(
        spark, output, "deposits_with_levy", "invalid_ids"
    )
    assert [(row["CEDULA DIGITADA"], row["CONTRATO"]) for row in invalid_rows] == [
        ("CC 77", "A-2")
    ]
    columns = VersionedDataset(spark, f"{output}/deposits_with_levy").read().columns
    assert columns == list(deposits.LEVY_REPORT.headings.values())


def test_payment_report_keeps_all_rows_but_totals_only_flagged_rows(
    spark, source, output
):
    assert values(
        deposits.deposits_marked_for_payment(spark, source, output), "codigo"
    ) == [2]
    rows = read_published_table(spark, output, "deposits_marked_for_payment")
    assert {row["CODIGO"]: row["VIATICO A PAGAR?"] for row in rows} == {
        1: None,
        2: 1,
        3: None,
    }
    assert (
        read_published_table(spark, output, "deposits_marked_for_payment", "totals")[0][
            "TOTAL CONSIGNACION"
        ]
        == 2008
    )


def test_summaries_are_sorted(spark, source):
    assert values(
        summaries.posted_deposits_per_employee(spark, source), "total_consignaciones"
    ) == [None, 30, 10]
    assert summaries.deposits_per_area(spark, source).collect() == [
        ("A", 3, 4),
        ("B", 1, 4),
    ]


def test_relative_periods_use_reference_date(spark, source):
    assert values(
        summaries.deposits_last_month(spark, source, today="2026-01-31"), "codigo"
    ) == [3]
    assert values(
        summaries.top_deposit_employees(spark, source, today="2026-01-10", count=2),
        "empleado",
    ) == ["2", "1"]
    assert summaries.top_deposit_employees(spark, source, today="2026-01-09").isEmpty()
