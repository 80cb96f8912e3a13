"""Run DuckDB queries against the corpus tables in a directory."""

import duckdb


def run_duckdb_query(sql: str, source: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())
