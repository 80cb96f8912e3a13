"""Publish versioned datasets atomically, so readers never see a partial write.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed run loses the
data. Instead, each run writes a new numbered version and marks it as published once all its tables
are complete. Readers use the latest published version:

    account_statement/
        0000000001-4f9c2a1e/  _PUBLISHED  rows/  totals/
        0000000002-b07d55c3/  _PUBLISHED  rows/  totals/     <- current
        0000000003-91aa60f4/  rows/                          <- interrupted, ignored

Publishing creates one empty marker file and needs no renames, so it is also atomic on object stores.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre.session import run_concurrently
from cuadre.sources import files

log = logging.getLogger(__name__)

# A version containing this table is incremental: it extends earlier versions instead of replacing them.
CHANGES = "changes"

_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"([0-9]{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class DatasetVersion:
    """A set of tables that are published together."""

    spark: SparkSession
    path: str
    number: int

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files.

        Partitioned tables are rebalanced first, so small partitions get one file and large ones get several.
        """
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.parquet(
            f"{self.path}/{table}", partitionBy=list(partition_by) or None
        )
        return self.read(table, df.schema)

    def extend(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table in an unpublished version and return the full table."""
        df.write.parquet(f"{self.path}/{table}", mode="append")
        return self.read(table, df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames backed by the written files."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from this version."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{table}")

    def tables(self) -> list[str]:
        """List the table names in this version."""
        return [
            name
            for name in files.children(self.spark, self.path)
            if not name.startswith("_")
        ]

    def remove_if_own(self) -> None:
        """Delete this version if this run published it.

        The marker is deleted last so an interrupted deletion can be resumed.
        """
        files.remove_owned_folder(self.spark, self.path, last=_MARKER)


@dataclass(frozen=True)
class VersionedDataset:
    """A dataset stored as a folder of numbered versions."""

    spark: SparkSession
    path: str

    def editions(self) -> Iterator[DatasetVersion]:
        """Yield the published versions, latest first, deduplicated by version number."""
        seen = set()
        for name in reversed(files.children(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if (
                match
                and match[1] not in seen
                and files.exists(self.spark, f"{self.path}/{name}/{_MARKER}")
            ):
                seen.add(match[1])
                yield DatasetVersion(self.spark, f"{self.path}/{name}", int(match[1]))

    def superseded(self, keep: int) -> Iterator[DatasetVersion]:
        """Yield the published versions older than the latest `keep` full snapshots."""
        if keep < 1:
            raise ValueError("keep must be at least 1")
        for version in self.editions():
            if keep:
                keep -= CHANGES not in version.tables()
            else:
                yield version

    def current(self) -> DatasetVersion | None:
        """Return the latest published version, or None if nothing has been published."""
        return next(self.editions(), None)

    def require_current(self) -> DatasetVersion:
        """Return the latest published version, or raise FileNotFoundError if there is none."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return current

    def next_number(self) -> int:
        """Return the next version number."""
        current = self.current()
        return current.number + 1 if current else 1

    def read(self, table: str = "rows") -> DataFrame:
        """Read a table from the current version, dropping internal columns (those prefixed with `_`)."""
        df = self.require_current().read(table)
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    @contextmanager
    def replace(self, number: int | None = None) -> Iterator[DatasetVersion]:
        """Yield a new version to write to, and publish it only if the `with` block exits without error."""
        number = self.next_number() if number is None else number
        version = DatasetVersion(
            self.spark, f"{self.path}/{number:010d}-{uuid4().hex[:8]}", number
        )
        yield version
        files.create(self.spark, f"{version.path}/{_MARKER}")
        files.register_owned_folder(version.path)
        log.info("published %s", version.path)
