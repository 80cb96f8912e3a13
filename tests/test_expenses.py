"""Tests for the expense reports and accounting data loads, using hand-calculated results."""

from decimal import Decimal
from pathlib import Path

from cuadre.operators.ordering import top_per_key
from cuadre.plans.expenses import dataloads, lines, summaries
from cuadre.session import temporary_settings
from tests.shuffles import get_max_shuffle_rows
from tests.tables import (
    make_expense_line,
    read_published_table,
    make_expense_report,
    values,
)


def test_line_without_work_order_or_cost_center(spark, source_of):
    source = source_of(
        legalizacion=[make_expense_report(1)],
        linealegalizacion=[make_expense_line(1, "2.50", fecharealgasto="2021-01-03")],
    )
    report_df = lines.expense_lines_report(spark, source)
    assert values(report_df, "ot_cc", "aprobado", "anio", "semana") == [
        (None, 3, 2021, 53)
    ]
    assert values(
        lines.expense_lines_short(spark, source), "ot_cc", "valor_aprobado"
    ) == [(None, None)]
    assert values(dataloads.monthly_dataload(spark, source), "ot_cc", "llave") == [
        ("C", "A-2-1")
    ]


def test_expense_lines_sort_by_date_descending_nulls_first(spark, rough_source, output):
    lines.expense_lines_report(spark, rough_source, output)
    published_timestamps = [
        row["FECHA ENTREGA REPORTE"]
        for row in read_published_table(spark, output, "expense_lines_report")
    ]
    for timestamps in (
        published_timestamps,
        values(lines.expense_lines_short(spark, rough_source), "fechaaplicacion"),
    ):
        null_count = timestamps.count(None)
        assert null_count and timestamps[null_count:] == sorted(
            timestamps[null_count:], reverse=True
        )


def test_line_keys_sort_lexicographically(spark, source_of, output):
    source = source_of(
        legalizacion=[make_expense_report(1, code="R")],
        linealegalizacion=[make_expense_line(1, ot=ot) for ot in "abcdefghijk"],
    )
    dataloads.monthly_dataload(spark, source, output)
    keys = [
        (row["LLAVE"], row["OT-CC"])
        for row in read_published_table(spark, output, "monthly_dataload")
    ]
    assert keys[:4] == [("R-1", "a"), ("R-10", "j"), ("R-11", "k"), ("R-2", "b")]


def test_period_load_ends_at_start_of_last_day(spark, source_of):
    source = source_of(
        legalizacion=[
            make_expense_report(1, fechaaplicacion="2025-12-31"),
            make_expense_report(2, fechaaplicacion="2025-12-31 12:00"),
            make_expense_report(3, fechaaplicacion=None, empleado="2"),
        ],
        linealegalizacion=[
            make_expense_line(report_id, report_id) for report_id in (1, 2, 3)
        ],
    )
    assert values(dataloads.monthly_dataload_for_period(spark, source), "aprobado") == [
        1
    ]
    employee_df = dataloads.monthly_dataload_for_period(
        spark, source, since=None, until=None, employee="2"
    )
    assert values(employee_df, "aprobado", "llave") == [(3, "A-2-1")]


def test_cost_refresh_publishes_detail_and_summary(spark, source_of, output):
    source = source_of(
        legalizacion=[
            make_expense_report(1, code="B"),
            make_expense_report(2, code="B", nombreempleado="ANA PRUEBA"),
            make_expense_report(3, estado=" Contabilizado "),
            make_expense_report(4, code="A", empleado=" ", nombreempleado=None),
        ],
        linealegalizacion=[
            make_expense_line(report_id, "-2.50", ot="77") for report_id in (1, 2, 3, 4)
        ]
        + [make_expense_line(1, 9, ot=" ")],
    )
    dataloads.work_order_cost_refresh(spark, source, output)
    detail = read_published_table(spark, output, "work_order_cost_detail")
    assert [(row["RADICADO"], row["VALOR OT"]) for row in detail] == [
        ("A", -3),
        ("B", -5),
    ]
    summary = [
        (row["EMPLEADO"], row["LLAVE"])
        for row in read_published_table(spark, output, "work_order_cost_summary")
    ]
    assert summary == [
        ("ANA PRUEBA", "1-77--3"),
        ("ANA PRUEBA", "1-77--3"),
        (None, " -77--3"),
    ]
    for job in ("work_order_cost_detail", "work_order_cost_summary"):
        assert [
            row["RADICADO"]
            for row in read_published_table(spark, output, job, "invalid_ids")
        ] == ["A"]


def test_monthly_trend_and_threshold_summaries(spark, source_of):
    dates = ["2025-10-01", "2026-01-20", "2026-02-01", "2026-04-01", None]
    source = source_of(
        legalizacion=[
            make_expense_report(report_id, 10, fechaaplicacion=day)
            for report_id, day in enumerate(dates)
        ],
        linealegalizacion=[make_expense_line(1, 50), make_expense_line(2, "50.01")],
    )
    assert values(summaries.reports_per_month(spark, source), "mes") == [
        None,
        "Febrero",
        "Enero",
        "Abril",
        "Octubre",
    ]
    chronological_df = summaries.reports_per_month(spark, source, chronological=True)
    assert values(chronological_df, "mes") == [
        None,
        "Abril",
        "Febrero",
        "Enero",
        "Octubre",
    ]
    trend_df = summaries.expense_report_trend(spark, source, today="2026-01-20")
    assert values(trend_df, "reports", "reports_change", "amount_change") == [
        (0, -1, -10),
        (0, 0, 0),
        (1, 1, 10),
    ]
    assert values(
        summaries.reports_over_threshold(spark, source, threshold=Decimal(50)), "codigo"
    ) == [2]


def test_subtotals_do_not_shuffle_reports_once_per_tier(spark, source_of):
    cost_centers = [("X", "1"), ("X", "2"), (None, "1"), (None, None)]
    source = source_of(
        legalizacion=[make_expense_report(report_id) for report_id in range(100)],
        linealegalizacion=[
            make_expense_line(n, 1, centrocosto=c, subcentrocosto=s)
            for n in range(100)
            for c, s in cost_centers
        ],
    )
    subtotals_df = summaries.cost_center_subtotals(spark, source)
    counts = sorted(
        (row.tier, row.line_count, row.reports) for row in subtotals_df.collect()
    )
    assert counts == [
        ("all", 400, 100),
        *[("center", 200, 100)] * 2,
        *[("subcenter", 100, 100)] * 4,
    ]
    assert get_max_shuffle_rows(subtotals_df) <= 400


def test_report_keys_are_not_broadcast_when_table_exceeds_threshold(
    spark, source_of, capsys
):
    source = source_of(
        legalizacion=[make_expense_report(report_id) for report_id in range(100)],
        linealegalizacion=[make_expense_line(1)],
    )
    threshold_bytes = Path(source, "legalizacion.parquet").stat().st_size // 2
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold_bytes)}
    ):
        lines.read_reported_lines(spark, source).select("codigo", "categoria").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_top_expenses_are_prefiltered_before_ranking(spark, source_of, monkeypatch):
    input_row_counts = []

    def top_per_key_spy(df, *args):
        input_row_counts.append(df.count())
        return top_per_key(df, *args)

    monkeypatch.setattr(summaries, "top_per_key", top_per_key_spy)
    expense_lines = [
        make_expense_line(1, amount, categoria="A")
        for amount in (*range(500), 2000, 9000, 9000)
    ]
    refund_lines = [make_expense_line(1, -amount) for amount in range(500)]
    orphan_lines = [make_expense_line(2, 10**6, categoria="A")] * 5
    source = source_of(
        legalizacion=[make_expense_report(1)],
        linealegalizacion=expense_lines + refund_lines + orphan_lines,
    )
    top_df = summaries.top_expenses_by_category(spark, source, count=3).orderBy(
        "categoria", "place"
    )
    assert values(top_df, "amount", "category_total") == [
        *((amount, -124_750) for amount in (0, -1, -2)),
        *((amount, 144_750) for amount in (9000, 9000, 2000)),
    ]
    assert input_row_counts == [6]
