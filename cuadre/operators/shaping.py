"""Project DataFrames onto the schema that a report or target table expects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cuadre.functions.columns import quoted


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items())
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema` exactly. Missing columns are filled with null."""
    quoted_cols = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )
