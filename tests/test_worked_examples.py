"""Tests that run jobs on small synthetic datasets and check hand-calculated results."""

from collections import Counter
from datetime import date, datetime

import pytest

from cuadre.catalog import JOBS
from tests.tables import (
    make_advance,
    make_ledger_entry,
    make_expense_line,
    make_expense_report,
    make_sheet_rows,
)


@pytest.fixture
def run(spark, source_of):
    return lambda job_name, **tables: JOBS[job_name](spark, source_of(**tables))


def assert_rows_equal(actual_df, *expected_rows):
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected_rows)


def make_contract(contract_number, employee_id="1", estado="Activo", **columns):
    return dict(
        numerocontrato=contract_number,
        establecimiento=employee_id,
        estado=estado,
        **columns,
    )


def test_statement_totals(run):
    advances = [
        *[make_advance(1, 10, fechaaplicacion="2026-12-31 23:59:59.5")] * 2,
        make_advance(2, 7, estado=" en firme "),
        make_advance(3, 99, estado="ANULADO"),
        make_advance(4, 99, fechaaplicacion="2027-01-01"),
        make_advance(5, 99, fechaaplicacion=None),
    ]
    reports = [
        make_expense_report(1, None),
        make_expense_report(2, 3, estado="PENDIENTE"),
    ]
    assert_rows_equal(
        run("statement_totals", consignacion=advances, legalizacion=reports),
        (6, 20, 0, 7, 0, 0, 3),
    )


def test_deposit_contract_list(run):
    advances = [
        *[make_advance(1, "2.50", estado="ANULADO")] * 2,
        make_advance(2, None, "", empleado=" ", nombreempleado=None),
    ]
    deposits_df = run("deposit_contract_list", consignacion=advances)
    assert_rows_equal(
        deposits_df, *[("1", "Ana Prueba", "A-1", 2.5)] * 2, (" ", None, "", None)
    )


def test_deposits_simple(run):
    ledger = [
        make_ledger_entry(1, "2026-09-03 10:00", "C", "-2.50", empleado=" 007"),
        make_ledger_entry(2, None, "C", None, "B-1", empleado="x"),
        make_ledger_entry(3, "2026-09-03", "L", 9),
        make_ledger_entry(4, "2026-09-03", "C", 9, "C-1"),
    ]
    advances = [
        *[make_advance(1, nombreempleado="peña")] * 2,
        make_advance(2, code="B-1", estado="no contabilizado", nombreempleado=None),
        make_advance(3, code="C-1", estado="PENDIENTE"),
    ]
    assert_rows_equal(
        run("deposits_simple", transaccionviaticos=ledger, consignacion=advances),
        *[(2026, "Septiembre", 3, date(2026, 9, 3), 7, "PEÑA", "A-1", -3)] * 2,
        (None, None, None, None, None, "", "B-1", None),
    )


def test_expense_total_per_employee(run):
    reports = [
        make_expense_report(1),
        make_expense_report(2, nombreempleado="ANA PRUEBA"),
        make_expense_report(3, empleado="3"),
    ]
    lines = [
        *[make_expense_line(1, 10, valorsinfactura=1)] * 2,
        make_expense_line(1, 500),
        make_expense_line(2, 500),
        make_expense_line(9, 1, valorsinfactura=1),
    ]
    totals_df = run(
        "expense_total_per_employee", legalizacion=reports, linealegalizacion=lines
    )
    assert totals_df.collect() == [("1", "ANA PRUEBA", None), ("1", "Ana Prueba", 22)]


def test_top_expenses_by_category(run):
    lines = [
        make_expense_line(2, amount, categoria="Peajes ") for amount in (9, 9, 3, 2, 1)
    ]
    lines += [
        make_expense_line(1, 4, valorsinfactura=5, categoria="PEAJES"),
        make_expense_line(1, None, categoria=" "),
        make_expense_line(7, 99),
    ]
    top_expenses_df = run(
        "top_expenses_by_category",
        legalizacion=[make_expense_report(1), make_expense_report(2)],
        linealegalizacion=lines,
    )
    ranked_rows = [
        ("PEAJES", rank, *row, 33)
        for rank, row in enumerate([(1, 9), (2, 9), (2, 9), (2, 3), (2, 2)], 1)
    ]
    assert_rows_equal(
        top_expenses_df.drop("radicado", "empleado"), *ranked_rows, (None, 1, 1, 0, 0)
    )


def test_expense_pivot(run):
    reports = [
        make_expense_report(1, code="ab-1-2"),
        make_expense_report(2, code=None, fechaaplicacion=None),
    ]
    lines = [
        make_expense_line(1, 5),
        make_expense_line(1, 1, valorsinfactura=1, fecharealgasto="2026-12-01"),
        make_expense_line(2, 99),
    ]
    lines += [make_expense_line(2, 4, fecharealgasto="2025-02-01", categoria="á")]
    assert_rows_equal(
        run("expense_pivot", legalizacion=reports, linealegalizacion=lines),
        (2026, "ab", None, 5, *[0] * 10, 2, 7),
        (2025, None, "Á", 0, 4, *[0] * 10, 4),
    )


def test_cost_center_subtotals(run):
    reports = [
        make_expense_report(1),
        make_expense_report(2, estado=" contabilizado"),
        make_expense_report(3, estado="NO CONTABILIZADO"),
    ]
    lines = [
        *[make_expense_line(1, 5, centrocosto="X", subcentrocosto="1")] * 2,
        make_expense_line(1, None, valorsinfactura=2, centrocosto="X"),
    ]
    assert_rows_equal(
        run(
            "cost_center_subtotals",
            legalizacion=reports,
            linealegalizacion=[
                *lines,
                make_expense_line(2, 1),
                make_expense_line(3, 99),
            ],
        ),
        ("subcenter", "X", "1", 2, 1, 10, 0),
        ("subcenter", "X", None, 1, 1, 0, 2),
        ("subcenter", None, None, 1, 1, 1, 0),
        ("center", "X", None, 3, 1, 10, 2),
        ("center", None, None, 1, 1, 1, 0),
        ("all", None, None, 4, 2, 11, 2),
    )


def test_work_order_spend_vs_contract(run):
    lines = [
        make_expense_line(1, 10, ot="7"),
        make_expense_line(2, 15, ot=" 7"),
        make_expense_line(1, 1, ot="8"),
        make_expense_line(1, 2, ot="9"),
        make_expense_line(1, 99, ot=" "),
    ]
    master_orders = [
        dict(orden=order, vr_contratado=value)
        for order, value in [("7", 50.0), ("7 ", 100.0), ("8", 0.0)]
    ]
    master_orders.append(dict(orden="7", vr_contratado=float("inf")))
    tables = dict(
        legalizacion=[make_expense_report(1), make_expense_report(2)],
        linealegalizacion=lines,
        basegeneralcostos=master_orders,
    )
    assert_rows_equal(
        run("work_order_spend_vs_contract", **tables),
        ("7", 25, 2, True, 100, 0.25),
        ("8", 1, 1, True, 0, None),
        ("9", 2, 1, False, None, None),
    )


def test_establishment_active(run):
    employees = [
        dict(codigo=record_id, nrocedula=str(record_id)) for record_id in range(1, 6)
    ]
    contracts = [
        make_contract("10", " 1"),
        make_contract("20", "2"),
        make_contract("30", "3", "Terminado"),
        make_contract("40", "4", "X"),
    ]
    benefits = [
        dict(contrato="20", estado="Inactivo"),
        dict(contrato="30 ", estado="Activo"),
    ]
    active_df = run(
        "establishment_active",
        establecimiento=employees,
        contrato=contracts,
        beneficio=benefits,
    )
    assert_rows_equal(active_df.select(active_df.columns[0]), (1,), (3,))


def test_report_contract_in_force(run):
    contracts = [
        make_contract(
            "old", fechainicio="2025-01-01", fecharetiro="1900-01-01", centrocosto="A"
        ),
        make_contract(
            "8", fechainicio="2026-01-01", fecharetiro="2026-01-10", centrocosto="C"
        ),
        make_contract(
            " 9",
            "1 ",
            "Terminado",
            fechainicio="2026-01-01",
            fecharetiro="2026-01-10",
            centrocosto="B",
        ),
        make_contract("undated", "2", fechainicio="1990-01-01"),
    ]
    reports = [
        make_expense_report(1, empleado=" 1"),
        make_expense_report(2, fechaaplicacion="2026-01-11"),
        make_expense_report(3, empleado="2"),
    ]
    assert_rows_equal(
        run("report_contract_in_force", legalizacion=reports, contrato=contracts * 2),
        (1, "1", date(2026, 1, 10), True, "9", date(2026, 1, 1), "B"),
        (2, "1", date(2026, 1, 11), True, "old", date(2025, 1, 1), "A"),
        (3, "2", date(2026, 1, 10), False, None, None, None),
    )


def test_retired_employees_with_balance(run):
    contracts = [
        make_contract("a", " 1", "Terminado", fecharetiro=end_date)
        for end_date in ("1989-05-05", "1990-01-01")
    ]
    contracts += [
        make_contract("b", "2"),
        make_contract("c", "2", "Terminado"),
        make_contract("d", "3", "Terminado"),
    ]
    ledger = [
        *[make_ledger_entry(1, "2026-01-01", "C", 10)] * 2,
        make_ledger_entry(2, None, "L", 3),
        make_ledger_entry(3, "2026-02-01", "AJUSTE", 99),
    ]
    ledger += [
        make_ledger_entry(10 + n, None, "C", amount, empleado=str(n))
        for n, amount in [(2, 5), (3, 0), (4, 5)]
    ]
    employees = [
        dict(codigo=1, nrocedula="1", nombre="Antes"),
        dict(codigo=2, nrocedula="1 ", nombre="Ahora"),
    ]
    assert_rows_equal(
        run(
            "retired_employees_with_balance",
            contrato=contracts,
            transaccionviaticos=ledger,
            establecimiento=employees,
        ),
        ("1", "Ahora", date(1989, 5, 5), 7, datetime(2026, 2, 1)),
    )


def test_payroll_cost_by_area(run):
    contracts = [
        make_contract("1", empresa="e "),
        make_contract(" 1", empresa="E"),
        make_contract("2", empresa="E"),
    ]
    base_benefit = dict(
        contrato="1", estado="Activo", moneda="COP", salario=" 100.5", rodamiento="1,5"
    )
    benefits = [
        base_benefit,
        base_benefit,
        base_benefit | dict(contrato="2", salario="N/A", auxiliovivienda="-7"),
    ]
    costs_df = run(
        "payroll_cost_by_area",
        contrato=contracts,
        beneficio=[*benefits, base_benefit | dict(estado="activo")],
    )
    assert_rows_equal(costs_df, ("E", None, "COP", 2, 100.5, 0, -7, 0, 1))


def test_reporting_chain(run):
    manager_edges = [
        ("c", "x"),
        ("a", "a"),
        ("b", " a"),
        ("c", "b"),
        ("u", "?"),
        (" ", "a"),
    ]
    manager_edges += [("x", "y"), ("y", "x"), ("z", "y")]
    employees = [
        dict(codigo=record_id, nrocedula=employee_id, jefe=manager_id)
        for record_id, (employee_id, manager_id) in enumerate(manager_edges)
    ]
    assert_rows_equal(
        run("reporting_chain", establecimiento=employees),
        *[
            ("a", None, "a", 0, False),
            ("b", "a", "a", 1, False),
            ("c", "b", "a", 2, False),
            ("u", None, "u", 0, False),
        ],
        *[
            ("x", "y", None, None, True),
            ("y", "x", None, None, True),
            ("z", "y", None, None, True),
        ],
    )


def test_employee_record_clusters(run):
    employees = [
        dict(codigo=1, nrocedula="10", correopersonal="A@correo.example"),
        *[
            dict(
                codigo=2,
                nrocedula="20",
                correopersonal=" a@correo.example",
                telefono="5",
            )
        ]
        * 2,
        dict(codigo=3, nrocedula=" ", telefono="5"),
        dict(codigo=4, nrocedula="", telefono="10"),
    ]
    clusters_df = run("employee_record_clusters", establecimiento=employees)
    assert_rows_equal(
        clusters_df, (1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)
    )


def test_service_order_mapping(run):
    headers = ["Numero OS", "Subc. Costos", "Valor presupuestado", "NUMERO OS"]
    orders = ["17000", "020", "$ 1.234,5", "x"], ["17001", "10", "N/A"], [" 1", "20.0"]
    rows = make_sheet_rows(1, "SERVICIO", [], [], headers, *orders)
    mapped_df = run(
        "service_order_mapping",
        hoja_ordenes=rows + make_sheet_rows(2, "SERVICIO", headers, ["5"]),
    )
    assert_rows_equal(
        mapped_df.select(
            "row_idx", "orden", "b", "uen", "vr_contratado", "cliente", "fuente"
        ),
        (3, "17000", "31", "ADN", 1234.5, None, "POSTVENTA"),
        (4, "17001", "30", None, None, None, "POSTVENTA"),
        (5, " 1", None, None, None, None, "POSTVENTA"),
    )


PRIMARY_ORDERS = [["b", "1", "x"], ["B", "$ 3", "x"], ["a", "5", "X"], []]
PRIMARY_SHEETS = [
    *make_sheet_rows(
        1, "BASE", ["Informe"], ["ORDEN", "VR. CONTRATADO", "Estado"], *PRIMARY_ORDERS
    ),
    *make_sheet_rows(2, "BASE", ["OP y descripcion"], ["ignored"]),
    *make_sheet_rows(3, "BASE", ["ORDEN"], ["1"]),
]


def test_work_order_sheet_profile(run):
    profile_df = run("work_order_sheet_profile", hoja_ordenes=PRIMARY_SHEETS)
    assert profile_df.count() == 30
    assert_rows_equal(
        profile_df.filter("column_name IN ('orden', 'vr_contratado', 'cliente')"),
        ("vr_contratado", 3, 1, 3, 2, 1, 2, 3, 4, 5, None, None),
        ("orden", 3, 1, *[None] * 7, "B", "b"),
        ("cliente", 0, 4, *[None] * 9),
    )


def test_work_order_status_counts(run):
    counts = run("work_order_status_counts", hoja_ordenes=PRIMARY_SHEETS).collect()
    assert counts[0] == ("x", 2) and set(counts[1:]) == {("X", 1), (None, 1)}


def test_sheet_header_check(run):
    header_checks_df = run("sheet_header_check", hoja_ordenes=PRIMARY_SHEETS[::-1])
    assert_rows_equal(
        header_checks_df.selectExpr(
            "libro",
            "header_row",
            "data_rows",
            "size(split(missing_columns, ','))",
            "loadable",
        ),
        *[(1, 1, 4, 27, True), (2, 0, 1, 30, False), (3, None, 0, 30, False)],
    )


def test_work_order_lineage(run):
    lineage_edges = [
        ("1", "0"),
        ("2", "1"),
        ("3", " 2"),
        ("3", "8"),
        ("8", "9"),
        ("9", "8"),
    ]
    master_orders = [
        dict(orden=order, orden_vieja_nueva=predecessor)
        for order, predecessor in lineage_edges
    ]
    lines = [
        make_expense_line(1, 1, ot="1"),
        make_expense_line(None, 1, ot=" 1"),
        make_expense_line(1, None, valorsinfactura=10, ot="3"),
        make_expense_line(1, 99, ot="8"),
    ]
    assert_rows_equal(
        run(
            "work_order_lineage",
            basegeneralcostos=master_orders,
            linealegalizacion=lines,
        ),
        *[
            ("1", None, "1", 0, 2, False),
            ("2", "1", "1", 1, 2, False),
            ("3", "2", "1", 2, 12, False),
        ],
        *[("8", "9", None, None, None, True), ("9", "8", None, None, None, True)],
    )


def test_ledger_document_reconciliation(run):
    advances = [
        *[make_advance(1, 5)] * 2,
        make_advance(2, 7, "B"),
        make_advance(3, 9, "C", estado="PENDIENTE"),
        make_advance(4, 9, None),
    ]
    ledger = [
        make_ledger_entry(1, None, "C", 10),
        make_ledger_entry(2, None, "C", None, "B"),
        make_ledger_entry(3, None, "C", 9, "C"),
    ]
    ledger += [make_ledger_entry(4, None, "X", 1)]
    tables = dict(
        consignacion=advances,
        legalizacion=[make_expense_report(1, 4, "A-1")],
        transaccionviaticos=ledger,
    )
    assert_rows_equal(
        run("ledger_document_reconciliation", **tables),
        ("CONSIGNACION", "B", "amount_differs", 7, 0, -7),
        ("CONSIGNACION", "C", "no_posted_document", None, 9, 9),
        ("LEGALIZACION", "A-1", "not_in_ledger", 4, None, -4),
    )


def test_report_total_vs_lines(run):
    reports = [
        make_expense_report(1, 10),
        make_expense_report(2, None),
        make_expense_report(3, None),
        make_expense_report(4, "1.25"),
    ]
    lines = [
        make_expense_line(1, 5),
        make_expense_line(1, 5),
        make_expense_line(3, 2),
        make_expense_line(4, None, valorsinfactura=1),
        make_expense_line(9, 1),
    ]
    assert_rows_equal(
        run("report_total_vs_lines", legalizacion=reports, linealegalizacion=lines),
        (2, "A-2", "no_lines", None, 0, 0, None),
        (3, "A-2", "no_total", None, 1, 2, None),
        (4, "A-2", "differs", 1.25, 1, 1, 0.25),
    )


def test_staff_number_audit(run):
    benefits = [
        dict(salario=raw_salary)
        for raw_salary in ("N/A", "N/A", "1,5", " 100 ", " ", None)
    ]
    assert_rows_equal(
        run(
            "staff_number_audit",
            beneficio=benefits,
            establecimiento=[dict(codigo=1, nrocedula="X9")],
        ),
        ("beneficio", "salario", "N/A", 2),
        ("beneficio", "salario", "1,5", 1),
        ("establecimiento", "nrocedula", "X9", 1),
    )


def test_duplicate_expense_claims(run):
    def make_claim(report_id, amount, expense_date="2026-01-05", **columns):
        return make_expense_line(
            report_id, amount, fecharealgasto=expense_date, **columns
        )

    reports = [
        make_expense_report(1),
        make_expense_report(2, empleado=" 1"),
        make_expense_report(3, empleado="3"),
    ]
    lines = [
        make_claim(1, 5),
        make_claim(1, 5),
        make_claim(2, 2, "2026-01-05 20:00", valorsinfactura=3, categoria=" "),
        make_claim(3, 5),
    ]
    lines += [
        make_claim(1, 8),
        make_claim(1, 8),
        make_claim(1, 0),
        make_claim(2, 0),
        make_claim(1, 9, None),
        make_claim(2, 9, None),
    ]
    duplicates_df = run(
        "duplicate_expense_claims", legalizacion=reports, linealegalizacion=lines
    )
    assert_rows_equal(duplicates_df, ("1", date(2026, 1, 5), None, 5, 2, 3, 1, 2))


def test_expense_outliers(run):
    lines = [
        make_expense_line(None, amount, categoria="a ")
        for amount in (-50, 0, 1, 2, 3, 3, 3, 4, 10, 11)
    ] + [make_expense_line(1, 1000)]
    assert_rows_equal(
        run("expense_outliers", linealegalizacion=lines),
        (None, None, None, "A", 11, 10),
    )
