"""Read ERP tables by name, always with their declared schemas.

A source is either a folder containing `TABLE.parquet` (a file or a folder of files) or the JDBC URL
of the ERP database. To chain jobs, set `spark.cuadre.published.TABLE` to the upstream job's
output folder; the table is then read from its latest published version.
"""

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources import database
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import SCHEMAS, validate_schema

SOURCE_SETTING = "spark.cuadre.source"
PUBLISHED_PREFIX = "spark.cuadre.published."


def table_path(folder: str, table: str) -> str:
    """Return a table's Parquet path within a source folder."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def resolve_source_location(spark: SparkSession, source: str | None) -> str:
    """Return `source`, falling back to the configured source."""
    location = source or spark.conf.get(SOURCE_SETTING, None)
    if not location:
        raise ValueError(f"no source was given and {SOURCE_SETTING} is not set")
    return str(location)


def read_table(
    spark: SparkSession, source: str | None, table: str, verify: bool = False
) -> DataFrame:
    """Read a table. With `verify`, fail fast if its Parquet schema has missing columns or mismatched types."""
    if published_path := spark.conf.get(PUBLISHED_PREFIX + table, None):
        version = VersionedDataset(spark, published_path).require_current()
        path = f"{version.path}/{table if table in version.tables() else 'rows'}"
        verify = True
    elif database.is_url(location := resolve_source_location(spark, source)):
        return database.read_table(spark, location, table)
    else:
        path = table_path(location, table)
    if verify:
        validate_schema(table, spark.read.parquet(path).schema)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    return df.select(SCHEMAS[table].names) if published_path else df


def read_tables(
    spark: SparkSession, source: str | None, *tables: str
) -> list[DataFrame]:
    """Read multiple tables from one source and return them in the order given."""
    return [read_table(spark, source, table) for table in tables]
