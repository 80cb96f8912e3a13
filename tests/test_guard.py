"""Tests for the guard on user-supplied SQL. The malicious statements are synthetic and must never be executed."""

import time

import pytest

from cuadre.plans.chat.guard import (
    StatementError,
    StatementRejectedError,
    StatementTimeoutError,
    guarded_sql,
)
from cuadre.session import temporary_settings
from cuadre.sources.workspace import shared_folder
from tests.tables import values


@pytest.fixture(scope="module", autouse=True)
def other_tables(spark, rough_source):
    spark.range(1).createTempView("private_view")
    spark.sql("SELECT 1 AS codigo").createGlobalTempView("legalizacion")
    spark.catalog.createTable("salaries", f"{rough_source}/beneficio.parquet")
    yield
    spark.catalog.dropTempView("private_view")
    spark.catalog.dropGlobalTempView("legalizacion")
    spark.sql("DROP TABLE salaries")


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("", "only SELECT"),
        ("DELETE FROM legalizacion", "only SELECT"),
        ("DROP TABLE legalizacion", "only SELECT"),
        ("WITH a AS (SELECT 1) SELECT * FROM a", "only SELECT"),
        ("SELECT 1; drop table consignacion", "contains DROP"),
        ("SELECT fecha AS updated_at FROM legalizacion", "contains UPDATE"),
        ("SELECT * FROM information_schema.columns", "contains INFORMATION_SCHEMA"),
        ("SELECT * FROM Pg_Stat_Activity", "contains PG_"),
        ("SELECT * FROM beneficio", "only these tables"),
        ("SELECT * FROM private_view", "only these tables"),
        ("SELECT * FROM salaries legalizacion", "only these tables"),
        ("SELECT * FROM global_temp.legalizacion", "only these tables"),
        (
            "SELECT (SELECT max(salario) FROM salaries) FROM legalizacion",
            "only these tables",
        ),
        (
            "SELECT * FROM (WITH legalizacion AS (SELECT * FROM salaries) SELECT * FROM legalizacion)",
            "only these",
        ),
        (
            "SELECT * FROM legalizacion, LATERAL (SELECT salario FROM salaries)",
            "only these tables",
        ),
        ("SELECT * FROM text.`/etc/hostname`", "only these tables"),
        ("SELECT * FROM range(10)", "only these tables"),
        (
            "SELECT `try_reflect`('java.lang.System', 'getenv', 'HOME')",
            "contains REFLECT",
        ),
        (
            "SELECT identifier('java_' || 'method')('java.lang.Math', 'random')",
            "contains IDENTIFIER",
        ),
        ("SELECT java_method /* */ ('java.lang.Math', 'random')", "calls Java code"),
        (
            "SELECT transform(array(1), x -> reflect('java.lang.Math', 'abs', x))",
            "calls Java code",
        ),
        (
            "SELECT 1 FROM legalizacion WHERE estado IN (SELECT reflect('java.lang.Math', 'random'))",
            "calls Java code",
        ),
        ("SELECT * FROM identifier('sala' || 'ries')", "only these tables"),
        ("SELECT TRANSFORM(codigo) USING 'cat' FROM legalizacion", "runs a script"),
    ],
)
def test_disallowed_statements_are_rejected_with_reason(
    spark, rough_source, statement, reason
):
    with pytest.raises(StatementRejectedError, match=reason):
        guarded_sql(spark, rough_source, statement=statement)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM legalizacion",
        "\n select count(*)::int AS \"Número\" from CONSIGNACION where split_part(estado, ' ', 1) ilike 'c%';",
        "SELECT * FROM legalizacion r JOIN linealegalizacion l ON l.legalizacion = r.codigo",
        "SELECT * FROM (WITH a AS (SELECT codigo FROM consignacion) SELECT * FROM a)",
        "SELECT codigo, NULL AS nothing FROM legalizacion WHERE codigo IN (SELECT * FROM VALUES (1), (2))",
        "SELECT codigo AS identifier FROM legalizacion",
        "SELECT codigo FROM legalizacion WHERE estado NOT LIKE '%reflect(%'",
        "SELECT make_interval(1, 2, 3), INTERVAL 1 DAY, array(NULL)",
        "SELECT '${java:user.home} {braces}'",
    ],
)
def test_safe_statements_are_executed(spark, rough_source, statement):
    assert guarded_sql(spark, rough_source, statement=statement).count() > 0
    assert not spark.catalog.tableExists("consignacion")


def test_row_limit_keeps_first_rows_in_order(spark, rough_source):
    result_df = guarded_sql(
        spark,
        rough_source,
        statement="SELECT codigo FROM legalizacion ORDER BY 1 DESC",
        max_rows=3,
    )
    assert values(result_df, "codigo") == [60, 59, 58]
    assert (
        all(shared_folder(spark) in file for file in result_df.inputFiles())
        and result_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("statement", "message"),
    [
        ("SELECT FROM FROM WHERE (", "PARSE_SYNTAX_ERROR"),
        ("SELECT 1; SELECT 2", "PARSE_SYNTAX_ERROR"),
        ("SELECT absent FROM legalizacion", "UNRESOLVED_COLUMN"),
        ("SELECT 1 / (codigo - codigo) FROM legalizacion", "DIVIDE_BY_ZERO"),
    ],
)
def test_failing_statement_raises_single_line_error(
    spark, rough_source, statement, message
):
    with pytest.raises(StatementError, match=f"^the statement failed: .*{message}.*$"):
        guarded_sql(spark, rough_source, statement=statement)


def test_statement_is_cancelled_on_timeout(spark, rough_source):
    slow_sql = """SELECT max(sha2(repeat(string(a.legalizacion * b.legalizacion), 500000), 512))
                 FROM linealegalizacion a JOIN linealegalizacion b ON a.legalizacion <= b.legalizacion"""
    with temporary_settings(spark, {"spark.cuadre.statement.timeLimitSeconds": "2"}):
        with pytest.raises(StatementTimeoutError, match="after 2 seconds"):
            guarded_sql(spark, rough_source, statement=slow_sql)
    tracker = spark.sparkContext.statusTracker()
    deadline = time.monotonic() + 20
    while tracker.getActiveJobsIds() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not tracker.getActiveJobsIds()
