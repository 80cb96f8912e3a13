"""Execute an untrusted SQL statement with read-only access, a table allowlist, a row limit and a timeout.

Statements use Spark SQL with double-quoted identifiers. Queries written for the ERP's PostgreSQL may need changes:

- Replace `x::text` with `x::string`.
- Replace `TO_CHAR(day, 'TMMonth')` with `date_format(day, 'MMMM')`, which returns English month names.
- Casting to an integer truncates instead of rounding: use `round(63810.96)::BIGINT`.
- Nulls sort as the lowest value, not the highest: specify `NULLS LAST` or `NULLS FIRST`.
"""

import re
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future, wait
from contextvars import copy_context
from threading import Thread
from typing import TypeVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from cuadre.plans.chat.screening import ALLOWED_TABLES, objection_to
from cuadre.sources.tables import read_table
from cuadre.sources.workspace import materialize

T = TypeVar("T")

MAX_ROWS = 10_000
TIME_LIMIT_SECONDS = 30.0
TIME_LIMIT_CONF_KEY = "spark.cuadre.statement.timeLimitSeconds"

# Disable direct file queries and variable substitution, match the ERP database's identifier quoting,
# force skew join optimization regardless of query shape,
# and prevent a very large LIMIT from exhausting executor memory.
STATEMENT_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.topKSortFallbackThreshold": str(10 * MAX_ROWS),
}

# Expression nodes that use JVM reflection. A statement must contain one of the keywords below to produce them.
_REFLECTION_NODES = {"CallMethodViaReflection", "TryReflect"}
_REFLECTION_KEYWORD_PATTERN = re.compile(
    "REFLECT|JAVA_METHOD|IDENTIFIER", re.IGNORECASE
)
# Types that Parquet does not support. Result columns of these types are cast to string.
_UNSUPPORTED_TYPE_PATTERN = re.compile(r"\b(void|interval(?! ))\b(?!:)|struct<>")
# Plan leaf nodes that do not scan a table: constants and references to the statement's own CTEs.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
}
_TABLE_NOT_ALLOWED_MESSAGE = (
    f"only these tables may be read: {', '.join(ALLOWED_TABLES)}"
)

INVOICED_PER_REPORT_AND_CATEGORY = """
SELECT report.codigo, line.categoria, CAST(SUM(line.valorconfactura) AS DECIMAL(38,2)) AS total
FROM linealegalizacion line JOIN legalizacion report ON line.legalizacion = report.codigo
GROUP BY report.codigo, line.categoria
ORDER BY total DESC NULLS LAST, codigo NULLS LAST, categoria NULLS LAST
"""


class StatementError(Exception):
    """Raised when a statement fails to produce a result. The message gives the reason."""


class StatementRejectedError(StatementError):
    """Raised when a statement fails validation, before it is executed."""


class StatementTimeoutError(StatementError):
    """Raised when a statement is cancelled for exceeding the time limit."""


def guarded_sql(
    spark: SparkSession,
    source: str,
    *,
    statement: str = INVOICED_PER_REPORT_AND_CATEGORY,
    max_rows: int = MAX_ROWS,
    time_limit: float | None = None,
) -> DataFrame:
    """Run a user's Spark SQL SELECT on the advances, expense reports and lines, returning up to `max_rows` rows.

    `time_limit` is in seconds and defaults to `spark.cuadre.statement.timeLimitSeconds`, or 30 if that is unset.
    Raises `StatementError` if the statement is rejected, fails or times out.
    """
    return run_statement(spark, source, statement, {}, max_rows, time_limit)


def run_statement(
    spark: SparkSession,
    source: str,
    statement: str,
    params: Mapping[str, object],
    max_rows: int = MAX_ROWS,
    time_limit: float | None = None,
) -> DataFrame:
    """Like `guarded_sql`, but bind `params` to `:name` markers. The result is materialized in the shared folder."""
    if reason := objection_to(statement or ""):
        raise StatementRejectedError(reason)
    if time_limit is None:
        time_limit = float(spark.conf.get(TIME_LIMIT_CONF_KEY, str(TIME_LIMIT_SECONDS)))
    session = _create_restricted_session(spark, source)

    def execute_query() -> DataFrame:
        result_df = _analyze(session, statement, params)
        df = result_df.limit(max_rows).toDF(
            *(f"c{index}" for index in range(len(result_df.columns)))
        )
        string_casts = {
            name: df[name].cast("string")
            for name, dtype in df.dtypes
            if _UNSUPPORTED_TYPE_PATTERN.search(dtype)
        }
        return materialize(
            df.withColumns(string_casts), "statement-result", spark
        ).toDF(*result_df.columns)

    try:
        return _run_with_timeout(session, execute_query, time_limit)
    except (PySparkException, Py4JJavaError) as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise StatementError(
            f"the statement failed: {message.strip().splitlines()[0]}"
        ) from error


def _create_restricted_session(spark: SparkSession, source: str) -> SparkSession:
    """Create a session over the allowed tables that inherits the caller's config but not its views or functions."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | STATEMENT_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for table in ALLOWED_TABLES:
        read_table(session, source, table).createTempView(table)
    return session


def _analyze(
    session: SparkSession, statement: str, params: Mapping[str, object]
) -> DataFrame:
    """Analyze the statement and reject plans that read outside the allowed views, run scripts or use reflection."""
    try:
        result_df = session.sql(statement, args=dict(params) or None)
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            raise StatementRejectedError(_TABLE_NOT_ALLOWED_MESSAGE) from error
        raise
    stack = [result_df._jdf.queryExecution().analyzed()]
    reflection_match = _REFLECTION_KEYWORD_PATTERN.search(statement)
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if (
            node_name == "View"
            and node.isTempView()
            and node.desc().identifier().unquotedString() in ALLOWED_TABLES
        ):
            continue
        if node_name == "ScriptTransformation":
            raise StatementRejectedError("the statement runs a script")
        if node_name == "View" or (
            node.children().isEmpty() and node_name not in _ALLOWED_LEAF_NODES
        ):
            raise StatementRejectedError(_TABLE_NOT_ALLOWED_MESSAGE)
        if reflection_match and any(
            map(_uses_reflection, _scala_seq_to_list(node.expressions()))
        ):
            raise StatementRejectedError(
                f"the statement contains {reflection_match[0].upper()} and calls Java code"
            )
        stack += _scala_seq_to_list(node.children()) + _scala_seq_to_list(
            node.subqueries()
        )
    return result_df


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _uses_reflection(expression: JavaObject) -> bool:
    return expression.nodeName() in _REFLECTION_NODES or any(
        map(_uses_reflection, _scala_seq_to_list(expression.children()))
    )


def _run_with_timeout(
    spark: SparkSession, action: Callable[[], T], timeout_seconds: float
) -> T:
    """Run an action with a timeout. On timeout, cancel only its Spark jobs, including any it submits later."""
    sc = spark.sparkContext
    job_tag = f"statement-{uuid4().hex}"
    future = Future()

    def run_action() -> None:
        try:
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            future.set_result(action())
        except Exception as error:
            future.set_exception(error)

    def cancel_jobs() -> None:
        while not future.done():
            sc.cancelJobsWithTag(job_tag)
            time.sleep(0.1)

    Thread(
        target=copy_context().run,
        args=[inheritable_thread_target(spark)(run_action)],
        daemon=True,
    ).start()
    if wait([future], timeout=timeout_seconds).done:
        return future.result()
    Thread(target=cancel_jobs, daemon=True).start()
    raise StatementTimeoutError(
        f"the statement was stopped after {timeout_seconds:g} seconds"
    )
