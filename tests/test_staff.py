"""Test the staff reports against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.plans.staff import contracts, establishment, workforce
from tests.tables import read_published_table, values


def make_contract(contract_number, employee_id, start_date, estado="Activo", **columns):
    return dict(
        numerocontrato=contract_number,
        establecimiento=employee_id,
        fechainicio=start_date,
        estado=estado,
        **columns
    )


@pytest.fixture(scope="module")
def source(source_of):
    benefit = dict(
        contrato="K2",
        estado="Activo",
        salario=" 2500000.5",
        rodamiento="N/A",
        autorizacionrodamiento=True,
    )
    return source_of(
        establecimiento=[
            dict(
                codigo=1,
                nrocedula="10",
                nombre="Beto",
                fechanacimiento="2000-02-29",
                hora="08:01:02.75",
            ),
            dict(codigo=2, nrocedula="", nombre="Abel"),
        ],
        contrato=[
            make_contract(
                "K1", " 10", "2019-01-01", "Terminado", fecharetiro="1990-01-01"
            ),
            make_contract(
                "K2",
                "10",
                "2022-01-01",
                empresa=" Alfa",
                fechavencimiento="2023-03-07",
                cargo="nuevo",
            ),
            make_contract(
                "K3",
                "10",
                None,
                empresa="Beta",
                fechavencimiento="2023-03-07",
                cargo="sin fecha",
            ),
        ],
        beneficio=[benefit, benefit],
    )


def test_establishment_report(spark, source, output):
    establishment.establishment_report(
        spark, source, output, as_of="2023-02-28", renewal_company="alfa"
    )
    rows = read_published_table(spark, output, "establishment_report")
    assert len(rows[0]) == 83
    assert [
        (row["ESTADO"], row["CEDULA"], row["NUMERO CONTRATO"], row["CARTA DE PRORROGA"])
        for row in rows
    ] == [
        ("A", 10, "K2", date(2023, 1, 31)),
        ("A", 10, "K3", None),
        ("RET", None, None, None),
        ("RET", 10, "K1", None),
    ]
    expected = {
        "1A FECHA INGRESO": date(2019, 1, 1),
        "SALARIO AÑO 2025": Decimal("2500000.50"),
        "RODAMIENTO": None,
        "AUTORIZAN RODAMIENTO": "SI",
        "VIATICANTE": "NO",
        "BASE VIATICOS": 0,
        "EDAD": 22,
        "MES CUMPLEAÑOS": "Feb",
        "HORA DE REGISTRO": "08:01:02",
    }
    assert {column: rows[0][column] for column in expected} == expected
    assert (rows[3]["FECHA RETIRO"], rows[3]["AUTORIZAN HORAS EXTRAS"]) == (None, "NO")


def test_renewal_letter_and_first_hire_date_ignore_placeholder_dates(
    spark, source_of, output
):
    contract_rows = [
        make_contract("K1", "1", "1900-01-01", fechavencimiento="1990-01-01"),
        make_contract("K2", "1", "2020-05-05"),
    ]
    establishment.establishment_report(
        spark,
        source_of(establecimiento=[dict(nrocedula="1")], contrato=contract_rows),
        output,
    )
    rows = read_published_table(spark, output, "establishment_report")
    assert [(row["1A FECHA INGRESO"], row["CARTA DE PRORROGA"]) for row in rows] == [
        (date(2020, 5, 5), None)
    ] * 2


def test_history_requires_exact_join_keys_and_benefit_record(spark, source):
    history_df = establishment.establishment_history(spark, source, id_search="0")
    assert len(history_df.columns) == 71
    assert values(history_df, "numero_de_cedula", "salario") == [("10", " 2500000.5")]
    assert establishment.establishment_history(spark, source, id_search="9").isEmpty()


@pytest.mark.parametrize(
    ("benefit", "contract_status", "expected"),
    [
        ("Activo", "Terminado", "A"),
        ("Inactivo", "Activo", "RET"),
        ("En revisión", "Activo", "En revisión"),
        (" ", "Activo", " "),
        ("", "Activo", "A"),
        (None, "Terminado", "RET"),
        (None, "Suspendido", "RET"),
        (None, None, "RET"),
    ],
)
def test_staff_status(spark, benefit, contract_status, expected):
    status = establishment.staff_status(
        F.lit(benefit).cast("string"), F.lit(contract_status).cast("string")
    )
    assert spark.sql("SELECT 1").select(status).first()[0] == expected


def test_current_contract_prefers_non_null_start_date(spark, source):
    assert values(
        contracts.current_contract(spark, source, employee=" 10 "), "nombre", "cargo"
    ) == [("Beto", "nuevo")]
    assert contracts.current_contract(spark, source, employee="11").isEmpty()


def test_notice_period_includes_its_last_day(spark, source):
    notices_df = contracts.hr_expiry_notices(spark, source, day="2023-01-31")
    assert values(notices_df, "kind", "days_left") == [("contract", 35)]
    assert contracts.hr_expiry_notices(spark, source, day="2023-01-30").isEmpty()


def test_headcount_counts_employee_with_overlapping_contracts_once(spark, source_of):
    source = source_of(
        contrato=[
            make_contract("K1", "1", "2025-12-01", fecharetiro="2026-02-28"),
            make_contract("K2", "1", "2026-02-10", fecharetiro="2026-03-30"),
        ]
    )
    headcount_df = workforce.monthly_headcount(
        spark, source, first_month="2026-01", last_month="2026-04"
    )
    actual = values(
        headcount_df.orderBy("month_end"), "headcount", "starters", "leavers"
    )
    assert actual == [(1, 0, 0), (1, 1, 1), (0, 0, 1), (0, 0, 0)]
