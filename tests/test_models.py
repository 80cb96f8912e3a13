"""Tests for the ML jobs: holdout performance, target leakage, and empty or near-empty inputs."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cuadre.plans import sql
from cuadre.plans.models.categories import expense_category_model
from cuadre.plans.models.forecast import deposit_demand_forecast
from cuadre.plans.models.rejection import report_rejection_model
from cuadre.plans.models.segments import merge_centers, traveller_segments
from tests.compare import assert_same_rows, connect
from tests.tables import (
    make_advance,
    make_expense_line,
    read_published_table,
    make_expense_report,
    values,
)


def read_source_rows(source, table):
    return pq.read_table(Path(source, f"{table}.parquet")).to_pylist()


def is_held_out(document):
    return (document["fechaaplicacion"] or datetime.min) >= datetime(2026, 1, 1)


def test_rejection_model_meets_minimum_auc(spark, sample_tables, output):
    scores = report_rejection_model(spark, sample_tables("sf0.01"), output).collect()
    assert all(0 <= row.risk <= 1 for row in scores)
    rejected_scores, accepted_scores = (
        np.array([row.risk for row in scores if row.rejected is label])
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(rejected_scores, accepted_scores)).mean() + 1) / 2
    assert auc >= 0.7
    assert read_published_table(spark, output, "report_rejection_model", "quality")[0][
        "auc"
    ] == pytest.approx(auc)


def test_holdout_status_does_not_leak_into_risk_scores(spark, rough_source, source_of):
    reports = read_source_rows(rough_source, "legalizacion")
    reports = [
        row | {"estado": "RECHAZADO"} if is_held_out(row) else row for row in reports
    ]
    relabeled_source = source_of(
        legalizacion=reports,
        linealegalizacion=read_source_rows(rough_source, "linealegalizacion"),
    )
    risk_scores = [
        values(report_rejection_model(spark, source), "codigo", "risk")
        for source in (rough_source, relabeled_source)
    ]
    assert len(risk_scores[0]) == sum(map(is_held_out, reports))
    assert_same_rows(*risk_scores)


def test_category_model_beats_majority_class_baseline(spark, sample_tables, output):
    predictions = expense_category_model(
        spark, sample_tables("sf0.01"), output
    ).collect()
    assert all(row.predicted for row in predictions) and any(
        row.categoria is None for row in predictions
    )
    labeled_rows = [row for row in predictions if row.categoria]
    correct_count = sum(row.categoria == row.predicted for row in labeled_rows)
    assert correct_count >= max(
        Counter(row.categoria for row in labeled_rows).values()
    ) + 0.2 * len(labeled_rows)
    accuracy = read_published_table(spark, output, "expense_category_model", "accuracy")
    assert sum(
        row["line_count"] * row["correct_share"] for row in accuracy
    ) == pytest.approx(correct_count)


def test_holdout_category_does_not_leak_into_predictions(
    spark, rough_source, source_of
):
    reports = read_source_rows(rough_source, "legalizacion")
    holdout_ids = {row["codigo"] for row in reports if is_held_out(row)}
    lines = read_source_rows(rough_source, "linealegalizacion")
    lines = [
        row | {"categoria": "NUEVA"} if row["legalizacion"] in holdout_ids else row
        for row in lines
    ]
    sources = rough_source, source_of(legalizacion=reports, linealegalizacion=lines)
    assert_same_rows(
        *(
            expense_category_model(spark, source).drop("categoria").collect()
            for source in sources
        )
    )


@pytest.mark.parametrize(("size", "allowed"), [("sf0.01", 1.5), ("sf0.1", 1.0)])
def test_forecast_error_against_prior_year_monthly_mean_baseline(
    spark, sample_tables, output, size, allowed
):
    rows = deposit_demand_forecast(spark, sample_tables(size), output).collect()
    with connect(sample_tables(size)) as connection:
        totals = connection.sql(
            f"""SELECT upper(split_part(codigoconsignacion, '-', 1)), year(fechaaplicacion), {sql.total("valor")}
                FROM (SELECT DISTINCT * FROM consignacion)
                WHERE {sql.is_posted("estado")} AND codigoconsignacion LIKE '%-%' GROUP BY ALL"""
        ).fetchall()
    yearly_totals = defaultdict(
        int, {(area, year): amount for area, year, amount in totals}
    )
    for area, month_count in Counter(row.area for row in rows).items():
        assert (month_count, sum(row.actual for row in rows if row.area == area)) == (
            12,
            yearly_totals[area, 2026],
        )
    errors = {
        "forecast_error": sum(abs(row.forecast - float(row.actual)) for row in rows),
        "flat_error": float(
            sum(abs(yearly_totals[row.area, 2025] / 12 - row.actual) for row in rows)
        ),
    }
    assert errors["forecast_error"] < allowed * errors["flat_error"]
    assert read_published_table(spark, output, "deposit_demand_forecast", "errors") == [
        pytest.approx(errors)
    ]


def test_holdout_advances_do_not_leak_into_forecast(spark, sample_tables, source_of):
    source = sample_tables("sf0.001")
    training_source = source_of(
        consignacion=[
            row
            for row in read_source_rows(source, "consignacion")
            if not is_held_out(row)
        ]
    )
    forecasts = [
        deposit_demand_forecast(spark, source_dir).drop("actual").collect()
        for source_dir in (source, training_source)
    ]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize("tables", ["realistic", "rough"])
def test_segment_assignments_and_centroid_distances(
    spark, sample_tables, rough_source, output, tables
):
    source = sample_tables("sf0.01") if tables == "realistic" else rough_source
    rows = traveller_segments(spark, source, output).collect()
    with connect(source) as connection:
        lines = connection.sql(
            f"SELECT {sql.key('empleado')}, {sql.CATEGORY} FROM {sql.REPORTED_LINES}"
        ).fetchall()
    counts = Counter(pair for pair in lines if all(pair))
    categories = sorted({category for _, category in counts})
    assert sorted(row.cedula for row in rows) == sorted(
        {cedula for cedula, _ in counts}
    )
    profiles = np.array(
        [
            [counts[row.cedula, category] / row.line_count for category in categories]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
    )
    sizes = {
        row["segment"]: row["size"]
        for row in read_published_table(spark, output, "traveller_segments", "segments")
    }
    assert sizes == Counter(segments) and set(sizes) == {0, 1, 2, 3}
    if tables == "realistic":
        assert ((profiles - centroids) ** 2).sum() <= 0.5 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_small_distant_cluster_is_merged_before_two_large_clusters():
    centers = [np.array([coordinate]) for coordinate in (0.0, 1.0, 4.0, 9.0)]
    assert merge_centers(centers, [200, 99, 1, 0], 2) == [[0.0], [pytest.approx(1.03)]]


@pytest.mark.parametrize(
    "job",
    [
        report_rejection_model,
        expense_category_model,
        deposit_demand_forecast,
        traveller_segments,
    ],
)
def test_empty_input_returns_empty_result(spark, source_of, job):
    assert job(spark, source_of()).isEmpty()


def test_models_handle_single_training_example(spark, source_of):
    source = source_of(
        legalizacion=[
            make_expense_report(1, fechaaplicacion="2025-01-01"),
            make_expense_report(2, estado=None),
            make_expense_report(3, empleado="2"),
        ],
        linealegalizacion=[
            make_expense_line(1, 5, categoria="peajes"),
            make_expense_line(2, None),
            make_expense_line(3, 1, categoria="PEAJES"),
        ],
        consignacion=[
            make_advance(1, -5, fechaaplicacion="2025-03-01"),
            make_advance(2, 9, "B-1", fechaaplicacion="1999-01-01"),
        ],
    )
    scores = sorted(
        values(report_rejection_model(spark, source), "codigo", "rejected", "risk")
    )
    assert scores == [(2, None, pytest.approx(1 / 3)), (3, False, pytest.approx(1 / 3))]
    assert values(expense_category_model(spark, source), "predicted") == [
        "PEAJES",
        "PEAJES",
    ]
    forecast_df = deposit_demand_forecast(spark, source).orderBy("area")
    assert [amount > 0 for amount in values(forecast_df, "forecast")] == [
        False
    ] * 12 + [True] * 12
    assert all(0 <= amount < 0.01 for amount in values(forecast_df, "forecast"))
    assert values(traveller_segments(spark, source), "segment", "distance") == [
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("distinct_wide_profiles", [False, True])
def test_segmentation_uses_all_categories_even_with_few_distinct_profiles(
    spark, source_of, distinct_wide_profiles
):
    categories = {
        employee_id: [f"A{n:03}" for n in range(256)] for employee_id in range(1, 32)
    }
    categories = {
        employee_id: names + ["A000"] * employee_id * distinct_wide_profiles
        for employee_id, names in categories.items()
    }
    categories |= {
        employee_id: [f"Z{employee_id % 3}"] for employee_id in range(32, 121)
    }
    source = source_of(
        legalizacion=[
            make_expense_report(employee_id, empleado=str(employee_id))
            for employee_id in categories
        ],
        linealegalizacion=[
            make_expense_line(employee_id, categoria=name)
            for employee_id, names in categories.items()
            for name in names
        ],
    )
    categories_by_segment = defaultdict(set)
    for row in traveller_segments(spark, source).collect():
        categories_by_segment[row.segment].add(categories[int(row.cedula)][0])
    assert sorted(map(sorted, categories_by_segment.values())) == [
        ["A000"],
        ["Z0"],
        ["Z1"],
        ["Z2"],
    ]


def test_category_model_learns_rare_classes_at_high_cardinality(spark, source_of):
    rng = np.random.default_rng(0)

    def make_line(report_id, category, amount, hour):
        return make_expense_line(
            report_id,
            int(amount),
            categoria=category,
            fecharealgasto=f"2025-05-05 {hour:02}:30",
        )

    def make_rare_lines(report_id, count):
        return [
            make_line(report_id, f"R{n}", 40_000 * n + rng.integers(200), 3 * n)
            for n in (1, 2, 3)
            for _ in range(count)
        ]

    common_lines = [
        make_line(1, f"C{n % 100}", rng.integers(1000, 200_000), rng.integers(24))
        for n in range(2000)
    ]
    source = source_of(
        legalizacion=[
            make_expense_report(1, fechaaplicacion="2025-06-01"),
            make_expense_report(2),
        ],
        linealegalizacion=[
            *common_lines,
            *make_rare_lines(1, 8),
            *make_rare_lines(2, 200),
        ],
    )
    predictions = values(
        expense_category_model(spark, source), "categoria", "predicted"
    )
    assert Counter(predictions) == {(name, name): 200 for name in ("R1", "R2", "R3")}


@pytest.mark.parametrize("year", [2021, 2020, 1900])
def test_forecast_trains_without_recent_history(spark, source_of, year):
    advances = [
        make_advance(n, 1000, fechaaplicacion=f"{year}-{n % 12 + 1:02}-15")
        for n in range(48)
    ]
    forecasts = values(
        deposit_demand_forecast(spark, source_of(consignacion=advances)), "forecast"
    )
    assert forecasts == pytest.approx([4000] * 12)
