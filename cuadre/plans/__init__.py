"""Reports and jobs, organized by domain.

Every module has two layers. Transformations take DataFrames and build a result without writing. Jobs
take `(spark, source, ...)`, read the tables, apply parameters and publish the output.
Each package's `sql` module provides equivalent DuckDB reference queries for the tests.
"""
