"""Edge-case tests for the column functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre import parameters
from cuadre.functions import dates, documents, money, text
from cuadre.session import temporary_settings


def apply(spark, function, inputs, data_type="string"):
    df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(inputs))).alias("value")
    )
    return [
        row[0] for row in df.select(function(F.col("value").cast(data_type))).collect()
    ]


def assert_function_results(spark, function, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def test_whole_pesos_rounds_half_away_from_zero(spark):
    assert_function_results(
        spark,
        money.whole_pesos,
        {"2.50": 3, "-2.50": -3, "2.49": 2, "3.50": 4, None: None},
        "decimal(18,2)",
    )


def test_levy_and_total_round_without_precision_loss(spark):
    assert_function_results(
        spark,
        money.levy,
        {"1000": 4, "125": 1, "-125": -1, "124.99": 0},
        "decimal(18,2)",
    )
    assert_function_results(
        spark,
        money.with_levy,
        {"1000": 1004, "124.40": 125, "9" * 16: 10039999999999999},
        "decimal(18,2)",
    )


def test_currency_parsing_and_formatting(spark):
    valid_cases = {
        "$ 1.234.567,89": 1234567.89,
        "-$ 7,5": -7.5,
        "+3": 3.0,
        "1500.5": 15005.0,
    }
    invalid_inputs = [
        "1,2,3",
        "12d",
        "NaN",
        "Infinity",
        "1e3",
        "(5)",
        "5\n",
        "",
        "$",
        None,
    ]
    assert_function_results(
        spark, money.parse_currency, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_function_results(
        spark,
        money.looks_dotted_decimal,
        {"1500.5": True, " 1.50 ": True, "1.500": False, "1,5.5": False},
    )
    assert_function_results(
        spark,
        money.format_pesos,
        {"1234567.8": "$ 1.234.567,80", None: None},
        "decimal(18,2)",
    )


def test_id_parsing_accepts_only_digits(spark):
    invalid_inputs = [
        "",
        " ",
        "9" * 19,
        "-1",
        "+1",
        "1.0",
        "1 2",
        "1\n",
        "\t1",
        "١٢",
        None,
    ]
    assert_function_results(
        spark,
        text.id_number,
        {" 007 ": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(invalid_inputs),
    )
    assert_function_results(
        spark,
        text.digits_value,
        {"020": 20, "0" * 30 + "20": 20, "9" * 30: None, " 20": None, "20.0": None},
    )


def test_decimal_parsing(spark):
    invalid_inputs = ["", " ", "N/A", "1,5", "1.234", "1e2", ".5", "1" * 17]
    assert_function_results(
        spark,
        text.decimal_from_text,
        {" -12.5 ": Decimal("-12.5"), "7": 7} | dict.fromkeys(invalid_inputs),
    )


def test_text_normalization_and_area_extraction(spark):
    assert_function_results(
        spark, text.label, {" peñón ": "PEÑÓN", " ": None, None: None}
    )
    assert_function_results(
        spark, text.yes_no, {True: "SI", False: "NO", None: "NO"}, "boolean"
    )
    assert_function_results(
        spark,
        text.snake_case,
        {"UBICACIÓN": "ubicaci_n", " VR. CONTRATADO\n": "vr_contratado", "%": ""},
    )
    assert_function_results(
        spark,
        documents.area_of,
        {"ADN-C1": "ADN", "A-B-C": "A", "ABC": "ABC", "-1": "", "": "", None: None},
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("ñ_r", ["PEÑARA"]),
        ("p%a", ["PEÑARA", "penara"]),
        ("\\", ["a\\b"]),
        ("o'", ["O'x"]),
        (".", []),
    ],
)
def test_search_ignores_case_but_not_accents(spark, search, found):
    names = ["PEÑARA", "penara", "a\\b", "O'x"]
    match_flags = apply(spark, lambda name: text.matches_search(name, search), names)
    assert [name for name, is_match in zip(names, match_flags) if is_match] == found


def test_date_functions(spark):
    assert_function_results(
        spark,
        dates.month_name,
        {"2026-09-30": "Septiembre", "2026-01-01": "Enero", None: None},
        "date",
    )
    assert_function_results(
        spark,
        dates.real_date,
        {"1900-01-02": None, "1990-01-01": None, "1990-01-02": date(1990, 1, 2)},
        "date",
    )
    expected_ages = {"2000-02-29": 22, "2000-02-28": 23, "2023-03-01": 0, None: None}
    assert_function_results(
        spark,
        lambda birth_date: dates.age_in_years(birth_date, date(2023, 2, 28)),
        expected_ages,
        "date",
    )


def test_month_labels_do_not_depend_on_session_time_zone(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        expected_months = {
            "2023-10-01 00:00:00": "2023-10",
            "2023-09-30 23:59:59.999999": "2023-09",
        }
        assert_function_results(
            spark, dates.month_label, expected_months, "timestamp_ntz"
        )
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


@pytest.mark.parametrize(
    "day",
    [
        "2026-1-1",
        "20260101",
        "2026-02-30",
        "31/01/2025",
        "2026-01-01' OR 1=1",
        "",
        None,
    ],
)
def test_malformed_dates_are_rejected(day):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parameters.parse_day(day)


def test_date_and_month_parameter_parsing():
    assert (
        parameters.parse_day(datetime(2026, 3, 4, 5))
        == parameters.parse_day("2026-03-04")
        == date(2026, 3, 4)
    )
    assert (
        parameters.month_start(date(2026, 1, 31), -1)
        == parameters.parse_month("2025-12")
        == date(2025, 12, 1)
    )
    with pytest.raises(ValueError, match="lies before"):
        parameters.parse_month_range("2026-02", "2026-01")
