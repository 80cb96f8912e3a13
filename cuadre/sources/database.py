"""Parallel JDBC reads and bulk loads for the ERP database.

Each `spark.cuadre.jdbc.OPTION` setting is passed through as the JDBC option of the same name,
so credentials stay in the cluster configuration and out of the code.
"""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cuadre.operators.shaping import conform_to_schema
from cuadre.sources.schemas import (
    ADVANCES,
    CHAT_REQUESTS,
    EMPLOYEES,
    LEDGER,
    LINES,
    REPORTS,
    SCHEMAS,
    SHEETS,
)

OPTION_PREFIX = "spark.cuadre.jdbc."
DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "5000", "numPartitions": "16"}

# Numeric partition column of each table, used for parallel JDBC reads.
RANGE_COLUMNS = {
    ADVANCES: "codigo",
    REPORTS: "codigo",
    LINES: "legalizacion",
    LEDGER: "codigo",
    EMPLOYEES: "codigo",
    SHEETS: "libro",
    CHAT_REQUESTS: "codigo",
}


def is_url(location: str) -> bool:
    """Return whether a location is a JDBC URL rather than a folder path."""
    return location.startswith("jdbc:")


def connection_options(spark: SparkSession, url: str) -> dict[str, str]:
    """Return the JDBC options for a database, with session settings overriding the defaults."""
    overrides = {
        name.removeprefix(OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(OPTION_PREFIX)
    }
    return {**DEFAULT_OPTIONS, **overrides, "url": url}


def page_predicates(num_pages: int, num_partitions: int) -> list[str]:
    """Build `ctid` predicates that partition a PostgreSQL table by page range, scanning each page once.

    Every row matches exactly one predicate, even if the table has grown since its pages were counted.
    """
    bounds = [
        f"'({page},0)'"
        for page in sorted(
            {i * num_pages // num_partitions for i in range(1, num_partitions)} - {0}
        )
    ]
    lower = ["true", *(f"ctid >= {bound}" for bound in bounds)]
    upper = [*(f"ctid < {bound}" for bound in bounds), "true"]
    return [f"{low} AND {high}" for low, high in zip(lower, upper)]


def read_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read a table over `numPartitions` connections and conform it to its declared schema."""
    options = connection_options(spark, url)
    schema = SCHEMAS[table]
    if table in RANGE_COLUMNS:
        partition_col = RANGE_COLUMNS[table]
        bounds_query = f"SELECT coalesce(min({partition_col}), 0) AS low, coalesce(max({partition_col}), 0) AS high FROM {table}"
        low, high = spark.read.load(
            format="jdbc", query=bounds_query, **options
        ).first()
        df = spark.read.load(
            format="jdbc",
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=low,
            upperBound=high,
            **options,
        )
    else:
        size_query = f"SELECT pg_relation_size('{table}') / current_setting('block_size')::bigint AS pages"
        (num_pages,) = spark.read.load(
            format="jdbc", query=size_query, **options
        ).first()
        predicates = page_predicates(num_pages, int(options["numPartitions"]))
        df = spark.read.jdbc(url, table, predicates=predicates, properties=options)
    return conform_to_schema(df.select(schema.names), schema)


def replace_table(rows: DataFrame, url: str, table: str) -> None:
    """Atomically replace a database table's rows, preserving its definition and grants.

    Rows are loaded into a new staging table, then replace the existing rows in a single transaction,
    so a failed or interrupted run leaves the target table unchanged.
    """
    spark = rows.sparkSession
    options = connection_options(rows.sparkSession, url)
    staging = f"{table}_load_{uuid4().hex[:12]}"
    columns = ", ".join(f'"{name}"' for name in rows.columns)
    _transact(
        spark,
        options,
        f"CREATE TABLE {staging} AS SELECT {columns} FROM {table} WHERE false",
    )
    try:
        rows.write.save(format="jdbc", mode="append", dbtable=staging, **options)
        # Check the row count: a task retried after committing inserts duplicates.
        (staged_count,) = spark.read.load(
            format="jdbc", query=f"SELECT count(*) AS loaded FROM {staging}", **options
        ).first()
        if staged_count != (expected_count := rows.count()):
            raise RuntimeError(
                f"{staged_count} rows were staged instead of {expected_count}; {table} is unchanged"
            )
        _transact(
            spark,
            options,
            f"DELETE FROM {table}",
            f"INSERT INTO {table} ({columns}) SELECT * FROM {staging}",
        )
    finally:
        _transact(spark, options, f"DROP TABLE {staging}")


def connect(spark: SparkSession, options: dict[str, str]) -> JavaObject:
    """Open a JDBC connection using Spark's connection factory."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    scala_options = spark._jvm.PythonUtils.toScalaMap(options | {"query": "SELECT 1"})
    dialect = jvm_sql.jdbc.JdbcDialects.get(options["url"])
    return dialect.createConnectionFactory(
        jvm_sql.execution.datasources.jdbc.JDBCOptions(scala_options)
    ).apply(-1)


def _transact(spark: SparkSession, options: dict[str, str], *statements: str) -> None:
    with closing(connect(spark, options)) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()
