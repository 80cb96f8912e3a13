"""Tests for loading the work-order master table from synthetic spreadsheets."""

import pytest
from pyspark.sql import functions as F

from cuadre.plans.workorders import inspection, loads
from tests.compare import assert_same_rows
from tests.tables import read_published_table, make_sheet_rows, values

SHEET_ROWS = [
    *make_sheet_rows(
        1,
        "BASE",
        ["Informe"],
        [
            "OP",
            "Orden",
            "Vr. Contratado",
            "ORDEN",
            "Ubicación",
            "A B",
            "A_B",
            None,
            "nan",
        ],
        [None, "100", "$ 1.234,5", "ignored", "Cali"],
        [None, "101", "1500.5"],
        [None, "101", "1,2,3"],
        ["TOTAL"],
    ),
    *make_sheet_rows(2, "BASE", ["no header here"], [None, "999"]),
    *make_sheet_rows(
        3,
        "SERVICIO",
        *([], [], ["NUMERO OS", "SUBC. COSTOS"]),
        *(["100", "20"], ["17000", "020"], ["17001", "10"], ["x", "5"], [None, "20"]),
    ),
]
MASTER_ORDERS = [
    dict(orden=order_number, fuente="POSTVENTA")
    for order_number in ("100", "100", "555", None)
]


@pytest.fixture(scope="module")
def source(source_of):
    return source_of(hoja_ordenes=SHEET_ROWS, basegeneralcostos=MASTER_ORDERS)


def test_master_load_adds_only_new_service_orders_and_publishes_audit_tables(
    spark, source, output
):
    master_df = loads.work_order_master_load(spark, source, output)
    assert len(master_df.columns) == 31
    assert_same_rows(
        values(master_df, "orden", "vr_contratado", "ubicaci_n", "b", "uen"),
        [
            ("100", 1234.5, "Cali", None, None),
            ("101", 15005.0, None, None, None),
            ("101", None, None, None, None),
            (None, None, None, None, None),
            ("17000", None, None, "31", "ADN"),
            ("17001", None, None, "30", None),
            ("x", None, None, None, None),
        ],
    )
    counts = read_published_table(spark, output, "work_order_master_load", "counts")
    assert {row["fuente"]: row["row_count"] for row in counts} == {
        "BASE_GENERAL": 4,
        "POSTVENTA": 3,
    }
    workbooks = read_published_table(
        spark, output, "work_order_master_load", "primary_workbooks"
    )
    header_checks = {
        row["libro"]: (row["loadable"], len(row["missing_columns"].split(",")))
        for row in workbooks
    }
    assert header_checks == {1: (True, 26), 2: (False, 30)}
    (service_workbook,) = read_published_table(
        spark, output, "work_order_master_load", "service_workbooks"
    )
    assert service_workbook["missing_columns"].startswith("cc,ciudad,")


def test_failed_load_preserves_previous_master_and_rerun_adds_no_duplicates(
    spark, source, output, monkeypatch
):
    loads.work_order_master_load(spark, source, output)
    initial_rows = read_published_table(spark, output, "work_order_master_load")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        error_expr = F.raise_error("disk full").cast("string")
        patch.setattr(
            loads,
            "with_new_key",
            lambda service_df, *_: service_df.withColumn("op", error_expr),
        )
        loads.work_order_master_load(spark, source, output)
    assert read_published_table(spark, output, "work_order_master_load") == initial_rows
    assert loads.work_order_master_load(spark, source, output).count() == len(
        initial_rows
    )


def test_upsert_is_idempotent(spark, source, output):
    first_run_df = loads.work_order_master_upsert(spark, source, output)
    expected = [("100", 1234.5), ("101", None), ("555", None), (None, None)]
    assert_same_rows(values(first_run_df, "orden", "vr_contratado"), expected)
    assert read_published_table(
        spark, output, "work_order_master_upsert", "counts"
    ) == [{"inserted": 1, "replaced": 1}]
    assert [
        row["op"]
        for row in read_published_table(
            spark, output, "work_order_master_upsert", "without_order"
        )
    ] == ["TOTAL"]
    assert_same_rows(
        loads.work_order_master_upsert(spark, source, output).collect(),
        first_run_df.collect(),
    )
    assert read_published_table(
        spark, output, "work_order_master_upsert", "counts"
    ) == [{"inserted": 0, "replaced": 2}]


def test_column_names_that_collide_after_normalization_get_suffixes(spark, source):
    columns_df = inspection.sheet_column_names(spark, source).filter("libro = 1")
    names = values(columns_df.orderBy("cell_index"), "column_name")
    assert names[:9] == [
        "op",
        "orden",
        "vr_contratado",
        "orden_1",
        "ubicaci_n",
        "a_b",
        "a_b_1",
        "col",
        "col_1",
    ]


def test_inspections_report_amount_parsing_issues_and_snapshot_changes(spark, source):
    problems = values(inspection.sheet_amount_audit(spark, source), "cell", "problem")
    assert sorted(problems) == [("1,2,3", "unreadable"), ("1500.5", "dotted_decimal")]
    changes = inspection.work_order_snapshot_diff(spark, source).collect()
    assert sorted(changes) == [
        ("100", "changed", 1, 2),
        ("101", "new", 2, 0),
        ("555", "removed", 0, 1),
    ]
