"""Account statements: each employee's advances and expenses in chronological order, with a running balance.

Filters apply before the balance is computed, so a filtered statement starts from zero. Every
statement is sorted by account (nulls last), timestamp and `codigo`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.documents import (
    ADVANCE,
    EXPENSE,
    PENDING,
    POSTED,
    SIGNED,
    amount_if,
    has_status,
    is_type,
    signed_amount,
)
from cuadre.functions.money import cast_money, total
from cuadre.operators.filters import where_equal, where_matches, within_days
from cuadre.operators.joins import skew_join, skew_left_join
from cuadre.operators.running import with_running_aggregates, running_sum
from cuadre.parameters import YEAR_END, YEAR_START, Day, parse_optional_day
from cuadre.plans.ledger.entries import union_documents
from cuadre.sources.reports import Report
from cuadre.sources.schemas import ADVANCES, LEDGER, REPORTS
from cuadre.sources.tables import read_tables
from cuadre.sources.workspace import materialize

EARLIEST_DAY = "1900-01-01"
DOCUMENT_KEY = ("fechaaplicacion", "empleado", "numerodocumento", "tipodocumento")
DOCUMENT_TEXT_COLUMNS = ("nombreempleado", "observaciones")

# Maps each amount column of the statement by status to its (document type, status).
STATUS_COLUMNS = {
    "consignacion_contabilizado": (ADVANCE, POSTED),
    "legalizacion_contabilizado": (EXPENSE, POSTED),
    "consignacion_firmadas": (ADVANCE, SIGNED),
    "legalizacion_firmadas": (EXPENSE, SIGNED),
    "consignacion_pendientes": (ADVANCE, PENDING),
    "legalizacion_pendientes": (EXPENSE, PENDING),
}


def _build_statement_layout(name: str, amount_headers: Mapping[str, str]) -> Report:
    headers = {
        "codigo": "CODIGO",
        "fecha_aplicacion": "FECHA APLICACION",
        "cedula": "CEDULA",
        "empleado": "EMPLEADO",
        "radicado": "RADICADO",
        **amount_headers,
        "saldo": "SALDO",
        "observaciones": "OBSERVACIONES",
    }
    return Report(name, headers, totals=tuple(amount_headers))


# Column headers must match what downstream workbooks expect.
STATEMENT = _build_statement_layout(
    "account_statement",
    {
        "valor_consignacion": "VALOR CONSIGNACION",
        "valor_legalizacion": "VALOR LEGALIZACION",
    },
)
SEARCHED_STATEMENT = replace(STATEMENT, name="account_statement_search")
LINE_STATEMENT = replace(STATEMENT, name="account_statement_by_line")
POSTED_STATEMENT = replace(STATEMENT, name="account_statement_posted")
STATUS_STATEMENT = _build_statement_layout(
    "account_statement_by_status",
    {name: "VALOR " + name.replace("_", " ").upper() for name in STATUS_COLUMNS},
)


@dataclass(frozen=True)
class Selection:
    """Optional filters for a statement: an exact employee ID, a name search and a date range."""

    employee: str | None = None
    name: str | None = None
    since: Day | None = None
    until: Day | None = None

    def __post_init__(self) -> None:
        parse_optional_day(self.since)
        parse_optional_day(self.until)

    def by_account_and_days(self, df: DataFrame) -> DataFrame:
        """Apply the employee ID and date filters. Rows with a null date are always excluded."""
        return within_days(
            where_equal(df, "empleado", self.employee),
            self.since or EARLIEST_DAY,
            self.until,
        )

    def documents_behind(
        self, entries: DataFrame, all_documents: DataFrame
    ) -> DataFrame:
        """Return the documents the entries may reference. For a single account, filter by code before any shuffle."""
        if not self.employee:
            return all_documents
        codes = materialize(
            entries.select("numerodocumento").distinct(), "document-codes"
        )
        return skew_join(all_documents, codes, "numerodocumento", "left_semi")

    def by_name(self, df: DataFrame) -> DataFrame:
        """Apply the name search."""
        return where_matches(df, "nombreempleado", self.name)


def document_statement(
    ledger: DataFrame,
    advances: DataFrame,
    reports: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Build a statement of ledger entries aggregated per document. Duplicate document codes cause no fan-out."""
    entries = selection.by_account_and_days(ledger)
    documents = selection.documents_behind(entries, union_documents(advances, reports))
    document_totals = entries.groupBy(*DOCUMENT_KEY).agg(
        F.min("codigo").alias("codigo"), cast_money(F.sum("valor")).alias("valor")
    )
    enriched = skew_join(
        document_totals, _get_document_descriptions(documents), "numerodocumento"
    )
    return _add_running_balance(
        selection.by_name(enriched),
        _amounts_by_type(),
        spread_like=entries,
        compute_once=True,
    )


def build_line_statement(
    ledger: DataFrame,
    advances: DataFrame,
    reports: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Build a statement joining each ledger entry to its advances and reports. Duplicate codes cause fan-out."""
    entries = selection.by_account_and_days(ledger)
    documents = selection.documents_behind(entries, union_documents(advances, reports))
    enriched = entries
    for alias, document_type in (("advance", ADVANCE), ("report", EXPENSE)):
        descriptions = documents.filter(is_type(document_type)).select(
            "numerodocumento", F.struct(*DOCUMENT_TEXT_COLUMNS).alias(alias)
        )
        enriched = skew_left_join(
            enriched, descriptions, "numerodocumento", keys_from=entries
        )
    enriched = enriched.select(
        *entries.columns,
        *(
            F.coalesce(f"advance.{column}", f"report.{column}").alias(column)
            for column in DOCUMENT_TEXT_COLUMNS
        ),
    )
    # One entry can fan out into most of the rows, so partition on the joined rows to avoid skew.
    # Materializing keeps their generated IDs stable across task retries.
    with_row_ids = materialize(
        selection.by_name(enriched).withColumn("copy", F.monotonically_increasing_id()),
        "lines",
    )
    return _add_running_balance(
        with_row_ids, _amounts_by_type(), spread_ties_by=F.col("copy")
    )


def status_statement(
    advances: DataFrame, reports: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Build a statement with amount columns per status. Statuses without a column still affect the balance."""
    documents = selection.by_name(
        selection.by_account_and_days(union_documents(advances, reports))
    )
    return _add_running_balance(documents, _amounts_by_status(), compute_once=True)


def posted_statement(
    advances: DataFrame, reports: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Build a statement of posted documents, aggregating documents that span several rows."""
    posted = selection.by_account_and_days(union_documents(advances, reports)).filter(
        has_status(POSTED)
    )
    document_totals = posted.groupBy(*DOCUMENT_KEY).agg(
        F.min("codigo").alias("codigo"),
        cast_money(F.sum("valor")).alias("valor"),
        F.max("nombreempleado").alias("nombreempleado"),
        F.max("observaciones").alias("observaciones"),
    )
    return _add_running_balance(
        selection.by_name(document_totals),
        _amounts_by_type(),
        spread_like=posted,
        compute_once=True,
    )


def compute_status_totals(
    advances: DataFrame, reports: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Compute the totals row of the statement by status without building the statement."""
    documents = selection.by_name(
        selection.by_account_and_days(union_documents(advances, reports))
    )
    sums = [total(amount).alias(name) for name, amount in _amounts_by_status().items()]
    return documents.agg(F.count("*").alias("row_count"), *sums)


def _get_document_descriptions(all_documents: DataFrame) -> DataFrame:
    """Return one name and note per document code: the maximum over its advances, falling back to its reports."""

    def get_preferred_value(column: str) -> Column:
        max_per_type = [
            F.max(F.when(is_type(document_type), F.col(column)))
            for document_type in (ADVANCE, EXPENSE)
        ]
        return F.coalesce(*max_per_type).alias(column)

    return all_documents.groupBy("numerodocumento").agg(
        *map(get_preferred_value, DOCUMENT_TEXT_COLUMNS)
    )


def _amounts_by_type() -> dict[str, Column]:
    return {
        "valor_consignacion": amount_if(is_type(ADVANCE)),
        "valor_legalizacion": amount_if(is_type(EXPENSE)),
    }


def _amounts_by_status() -> dict[str, Column]:
    return {
        name: amount_if(is_type(document_type) & has_status(status))
        for name, (document_type, status) in STATUS_COLUMNS.items()
    }


def _add_running_balance(
    df: DataFrame, amounts: Mapping[str, Column], **options: DataFrame | Column | bool
) -> DataFrame:
    balance = {"saldo": running_sum(signed_amount())}
    return with_running_aggregates(
        df, ["empleado"], ["fechaaplicacion", "codigo"], balance, sort=True, **options
    ).select(
        "codigo",
        F.col("fechaaplicacion").alias("fecha_aplicacion"),
        F.col("empleado").alias("cedula"),
        F.col("nombreempleado").alias("empleado"),
        F.col("numerodocumento").alias("radicado"),
        *(amount.alias(name) for name, amount in amounts.items()),
        cast_money("saldo").alias("saldo"),
        "observaciones",
    )


def account_statement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    employee: str | None = None,
    name: str | None = None,
    since: Day | None = None,
    until: Day | None = None,
) -> DataFrame:
    """Publish the account statement: ledger documents per employee with a running balance."""
    tables = read_tables(spark, source, LEDGER, ADVANCES, REPORTS)
    return STATEMENT.publish(
        document_statement(*tables, Selection(employee, name, since, until)), output
    )


def account_statement_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    employee: str | None = None,
    name: str | None = "ñ_r",
    since: Day | None = YEAR_START,
    until: Day | None = YEAR_END,
) -> DataFrame:
    """Publish the statement for a name search and date range, without overwriting the full statement."""
    tables = read_tables(spark, source, LEDGER, ADVANCES, REPORTS)
    return SEARCHED_STATEMENT.publish(
        document_statement(*tables, Selection(employee, name, since, until)), output
    )


def account_statement_by_line(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    employee: str | None = None,
    name: str | None = None,
    since: Day | None = None,
    until: Day | None = None,
) -> DataFrame:
    """Publish the legacy statement, which lists every ledger entry instead of every document."""
    tables = read_tables(spark, source, LEDGER, ADVANCES, REPORTS)
    return LINE_STATEMENT.publish(
        build_line_statement(*tables, Selection(employee, name, since, until)), output
    )


def account_statement_by_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    employee: str | None = None,
    name: str | None = None,
    since: Day | None = None,
    until: Day | None = None,
) -> DataFrame:
    """Publish the statement of all documents, with amounts split into posted, signed and pending."""
    tables = read_tables(spark, source, ADVANCES, REPORTS)
    return STATUS_STATEMENT.publish(
        status_statement(*tables, Selection(employee, name, since, until)), output
    )


def account_statement_posted(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    employee: str | None = None,
    name: str | None = None,
    since: Day | None = None,
    until: Day | None = None,
) -> DataFrame:
    """Publish the statement of posted advances and expense reports."""
    tables = read_tables(spark, source, ADVANCES, REPORTS)
    return POSTED_STATEMENT.publish(
        posted_statement(*tables, Selection(employee, name, since, until)), output
    )


def statement_totals(
    spark: SparkSession,
    source: str,
    *,
    employee: str | None = None,
    name: str | None = None,
    since: Day | None = YEAR_START,
    until: Day | None = YEAR_END,
) -> DataFrame:
    """Sum the posted, signed and pending advances and expenses for a period."""
    return compute_status_totals(
        *read_tables(spark, source, ADVANCES, REPORTS),
        Selection(employee, name, since, until),
    )
