"""Clean up table versions that have been superseded by later loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import MONEY_TYPE, total
from cuadre.session import run_concurrently
from cuadre.sources.publication import DatasetVersion, VersionedDataset

_COUNTED_TABLES = ("rows", "snapshot", "changes")
_MAX_CONCURRENT_VERSIONS = 8


def _compute_version_totals(edition: DatasetVersion, amount: str) -> tuple:
    """Return a version's stored row count and the sum of its amount column, where present."""
    tables = [
        table for table in edition.tables() if table in _COUNTED_TABLES
    ] or edition.tables()
    stored_dfs = [
        edition.read(table)
        for table in tables
        if edition.read(table, "any int").inputFiles()
    ]
    amounts_df = edition.spark.range(0).select(
        F.lit(None).cast(MONEY_TYPE).alias("amount")
    )
    for df in stored_dfs:
        amounts_df = amounts_df.union(
            df.select(
                (df[amount] if amount in df.columns else F.lit(None)).cast(MONEY_TYPE)
            )
        )
    return tuple(amounts_df.agg(F.count("*"), total("amount")).first())


def _collect_version_totals(
    spark: SparkSession, versions: list[DatasetVersion], amount: str
) -> list[tuple]:
    tasks = [partial(_compute_version_totals, version, amount) for version in versions]
    batches = (
        tasks[start : start + _MAX_CONCURRENT_VERSIONS]
        for start in range(0, len(tasks), _MAX_CONCURRENT_VERSIONS)
    )
    return [totals for batch in batches for totals in run_concurrently(spark, *batch)]


def superseded_edition_cleanup(
    spark: SparkSession, source: str, *, keep: int = 1, amount: str = "valor"
) -> DataFrame:
    """Delete a published table's superseded versions and report on each version; `source` is the job's output folder.

    The latest `keep` versions are `current` or `kept`. Older versions are `removed` if this run published them, as in
    an application that reloads a table repeatedly. The library never deletes data from an earlier run: those versions
    are reported as `superseded` and left to the storage retention policy. Uncommitted versions are never modified.
    """
    dataset = VersionedDataset(spark, source.rstrip("/"))
    superseded = list(dataset.superseded(keep))
    versions = list(dataset.editions())
    totals_before = _collect_version_totals(spark, versions, amount)
    for version in reversed(superseded):
        version.remove_if_own()

    def get_state(edition: DatasetVersion) -> str:
        if edition in superseded:
            return "superseded" if edition.tables() else "removed"
        return "current" if edition == versions[0] else "kept"

    report_rows = [
        (version.number, get_state(version), rows_before, *totals_after)
        for version, (rows_before, _), totals_after in zip(
            versions, totals_before, _collect_version_totals(spark, versions, amount)
        )
    ]
    schema = f"edition int, state string, rows_before bigint, rows_after bigint, amount_after {MONEY_TYPE}"
    return spark.createDataFrame(report_rows, schema)
