"""Test that approximate aggregates stay within their error bounds, even when the input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from cuadre.plans import sql
from cuadre.plans.expenses import sketches
from tests.compare import connect
from tests.tables import make_ledger_entry, make_expense_line, make_expense_report


@pytest.fixture(scope="module", params=["rough", "large", "empty"])
def source(request, rough_source, source_of):
    if request.param != "large":
        return rough_source if request.param == "rough" else source_of()
    rng = Random(1)
    orders = (
        ["hot"] * 30_000
        + ["just in"] * 500
        + ["just out"] * 399
        + [f"rare{n}" for n in range(69_101)]
    )
    rng.shuffle(orders)
    return source_of(
        legalizacion=[make_expense_report(1, ciudad=" cali")],
        linealegalizacion=[
            make_expense_line(1, f"{rng.lognormvariate(10, 2):.2f}", ot=order)
            for order in orders
        ],
        transaccionviaticos=[
            make_ledger_entry(
                n,
                f"202{n % 2}-0{n % 3 + 1}-01",
                "C",
                1,
                empleado=str(rng.randrange(50_000)),
            )
            for n in range(80_000)
        ],
    )


def run_reference_query(source, query):
    with connect(source) as connection:
        return connection.sql(query).fetchall()


def test_percentiles_are_input_values_within_rank_error(spark, source):
    groups = run_reference_query(
        source,
        f"""SELECT {sql.CATEGORY}, upper({sql.key("ciudad")}), list_sort(list({sql.LINE_AMOUNT}))
            FROM {sql.REPORTED_LINES} GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in sketches.approx_expense_quantiles(spark, source).collect()
    }
    assert len(actual) == len(groups)
    for category, city, amounts in groups:
        row = actual[category, city]
        assert row.line_count == len(amounts)
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) / len(amounts) <= quantile + 0.005
            assert bisect_right(amounts, row[name]) / len(amounts) >= quantile - 0.005


def test_distinct_travellers_are_within_five_percent(spark, source):
    groups = run_reference_query(
        source,
        """SELECT area, period, count(*), count(DISTINCT trim(empleado, ' '))
           FROM (SELECT empleado, string_split(numerodocumento, '-')[1] AS area,
                        unnest([strftime(fechaaplicacion, '%Y-%m'), strftime(fechaaplicacion, '%Y'), 'all']) AS period
                 FROM transaccionviaticos WHERE fechaaplicacion IS NOT NULL AND trim(empleado, ' ') <> '')
           GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in sketches.approx_distinct_travellers(spark, source).collect()
    }
    assert len(actual) == len(groups)
    for area, period, entry_count, traveller_count in groups:
        assert actual[area, period].entries == entry_count
        assert actual[area, period].travellers == pytest.approx(
            traveller_count, rel=0.05, abs=2
        )


def test_frequent_cost_objects_have_no_false_negatives(spark, source):
    exact_counts = Counter(
        row[0]
        for row in run_reference_query(
            source, f"SELECT {sql.COST_OBJECT} FROM linealegalizacion l"
        )
    )
    total_lines = exact_counts.total()
    actual = {
        row.ot_cc: row
        for row in sketches.approx_frequent_cost_objects(spark, source).collect()
    }
    assert {
        cost_object
        for cost_object, count in exact_counts.items()
        if count >= 0.005 * total_lines
    } <= actual.keys()
    for cost_object, row in actual.items():
        assert row.all_lines == total_lines
        assert exact_counts[cost_object] >= 0.004 * total_lines
        assert abs(row.line_count - exact_counts[cost_object]) <= 0.001 * total_lines
