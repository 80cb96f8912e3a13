"""Helpers for building small ERP test tables. All names, IDs and amounts in the tests are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import CELL_COLUMNS, SCHEMAS


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (datetime if pa.types.is_timestamp(data_type) else date).fromisoformat(
            value
        )
    return value


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns default to null."""
    schema = to_arrow_schema(SCHEMAS[table])
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{table} has no column {unknown_columns}"
    columns = {
        field.name: [_cast_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for table in SCHEMAS.keys() | tables.keys():
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def make_ledger_entry(
    codigo: int,
    applied_at: str | None,
    doc_type: str,
    valor: object,
    code: str = "A-1",
    empleado: str = "1",
) -> dict:
    """Build a ledger entry. Use `doc_type` "C" for an advance or "L" for an expense."""
    doc_type = {"C": "CONSIGNACION", "L": "LEGALIZACION"}.get(doc_type, doc_type)
    return dict(
        codigo=codigo,
        fechaaplicacion=applied_at,
        tipodocumento=doc_type,
        valor=valor,
        numerodocumento=code,
        empleado=empleado,
    )


def _make_document(codigo: int, columns: dict) -> dict:
    defaults = dict(
        fechaaplicacion="2026-01-10",
        empleado="1",
        nombreempleado="Ana Prueba",
        estado="CONTABILIZADO",
    )
    return dict(codigo=codigo) | defaults | columns


def make_advance(
    codigo: int, valor: object = 0, code: str = "A-1", **columns: object
) -> dict:
    return _make_document(codigo, dict(valor=valor, codigoconsignacion=code, **columns))


def make_expense_report(
    codigo: int, valortotal: object = 0, code: str = "A-2", **columns: object
) -> dict:
    return _make_document(
        codigo, dict(valortotal=valortotal, codigolegalizacion=code, **columns)
    )


def make_expense_line(
    legalizacion: int, valorconfactura: object = 0, **columns: object
) -> dict:
    return dict(legalizacion=legalizacion, valorconfactura=valorconfactura, **columns)


def make_sheet_rows(
    workbook_id: int, sheet_name: str, *rows: Sequence[str | None]
) -> list[dict]:
    return [
        dict(
            libro=workbook_id,
            hoja=sheet_name,
            row_idx=index,
            **dict(zip(CELL_COLUMNS, row)),
        )
        for index, row in enumerate(rows)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for a single column or tuples for multiple columns."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


def read_published_table(
    spark: SparkSession, output: str, job: str, table: str = "rows"
) -> list[dict]:
    """Read the current version of a published table directly from its Parquet files, in filename order."""
    table_dir = Path(
        VersionedDataset(spark, f"{output}/{job}").require_current().path, table
    )
    return [
        row
        for file in sorted(table_dir.glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
