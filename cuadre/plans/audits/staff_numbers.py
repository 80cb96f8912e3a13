"""Find numbers stored as text that fail to parse and therefore appear as null in the staff reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import is_non_blank
from cuadre.plans.staff.records import NUMERIC_PARSERS, parse_numeric_columns
from cuadre.sources.tables import read_table


def find_unparseable_numbers(df: DataFrame, table: str) -> DataFrame:
    """Return one row per non-blank value in the table's numeric columns that fails to parse."""
    parse_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(parsed_value.isNull(), F.col(name)).alias("value"),
        )
        for name, parsed_value in parse_numeric_columns(table).items()
    ]
    return df.select(
        F.lit(table).alias("table_name"), F.inline(F.array(parse_checks))
    ).filter(is_non_blank("value"))


def staff_number_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count non-blank, unparseable IDs, account numbers and pay amounts by column and raw value."""
    invalid_dfs = [
        find_unparseable_numbers(read_table(spark, source, table), table)
        for table in NUMERIC_PARSERS
    ]
    grouped = reduce(DataFrame.unionByName, invalid_dfs).groupBy(
        "table_name", "column_name", "value"
    )
    return grouped.agg(F.count("*").alias("row_count"))
