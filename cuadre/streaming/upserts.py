"""Parquet tables that support incremental streaming appends and upserts by writing only the changed rows."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.ordering import descending, first_per_key
from cuadre.sources import files
from cuadre.sources.publication import CHANGES, VersionedDataset

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(*key_columns: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda df: first_per_key(df, key_columns, descending("batch"))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch publishes only its changes, and readers merge them with the last snapshot.

    `merge` reduces rows from several batches, identified by the `batch` column, to the table's current rows.
    A full snapshot is written every `snapshot_every` batches to bound read cost. Append-only tables do not
    benefit from snapshots and set it to None.
    Writes are idempotent: a batch replayed after a restart is published under the same version number.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction
    snapshot_every: int | None = 20

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch's changes. The signature matches the `foreachBatch` callback."""
        batch_column = F.lit(batch_id).cast("bigint")
        with VersionedDataset(self.spark, self.path).replace(batch_id) as version:
            if not self.snapshot_every or (batch_id + 1) % self.snapshot_every:
                version.write(CHANGES, changes.withColumn("batch", batch_column))
            else:
                unmerged = self._unmerged(before=batch_id).unionByName(
                    changes.withColumn("batch", batch_column)
                )
                version.write(
                    "snapshot", self.merge(unmerged).withColumn("batch", batch_column)
                )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        unmerged = self._unmerged()
        return self.merge(unmerged).select(unmerged.drop("batch").columns)

    def _unmerged(self, before: int | None = None) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            *self._since_snapshot(before)
        )

    def _since_snapshot(self, before: int | None) -> Sequence[str]:
        paths = []
        for version in VersionedDataset(self.spark, self.path).editions():
            if before is None or version.number < before:
                (table,) = version.tables()
                paths.append(f"{version.path}/{table}")
                if table == "snapshot":
                    break
        return paths


@dataclass(frozen=True)
class BlockIndex:
    """An append-only table partitioned into key-range blocks, so a batch reads only the blocks it needs.

    A batch writes one part for each block it appends to. If the block already has `parts_per_block` parts,
    it is compacted into one. Each batch publishes a manifest of the live parts, whose size is bounded
    because block IDs are taken modulo `blocks`. A replayed batch starts from the previous batch's manifest.
    Parts superseded by compaction are deleted one batch later, provided this run wrote them.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    keys_per_block: int = 1 << 20
    blocks: int = 4096
    parts_per_block: int = 8

    def block(self) -> Column:
        """Return an expression that maps a row's key to its block ID."""
        return F.expr(f"pmod({self.key} div {self.keys_per_block}, {self.blocks})")

    def add(self, df: DataFrame, block_ids: Collection[int], batch_id: int) -> None:
        """Append one batch's rows. `block_ids` must list exactly the blocks those rows belong to."""
        manifest = self._directory(batch_id - 1)
        older_manifest = self._directory(batch_id - 2)
        for stale_part in set(self._parts(older_manifest, older_manifest)) - set(
            self._parts(manifest, older_manifest)
        ):
            files.remove_owned_folder(self.spark, stale_part)
        blocks_to_compact = [
            block
            for block in block_ids
            if len(manifest.get(block, ())) >= self.parts_per_block
        ]
        output_df = (
            self._read(manifest, blocks_to_compact)
            .unionByName(df)
            .withColumn("block", self.block())
        )
        with VersionedDataset(self.spark, self.path).replace(batch_id) as version:
            version.write(CHANGES, output_df, partition_by=["block"])
            for block in block_ids:
                retained_parts = (
                    [] if block in blocks_to_compact else manifest.get(block, [])
                )
                manifest[block] = [*retained_parts, version.path.rpartition("/")[2]]
                files.register_owned_folder(self._parts(manifest, [block])[-1])
            files.create(
                self.spark,
                f"{version.path}/_directory",
                json.dumps(list(manifest.items())).encode(),
            )

    def read(self, block_ids: Collection[int], batch_id: int) -> DataFrame:
        """Read the given blocks as of `batch_id`, which must be the latest batch or the one before it."""
        return self._read(self._directory(batch_id), block_ids)

    def _parts(
        self, manifest: dict[int, list[str]], block_ids: Collection[int]
    ) -> list[str]:
        return [
            f"{self.path}/{name}/{CHANGES}/block={block}"
            for block in block_ids
            for name in manifest.get(block, ())
        ]

    def _read(
        self, manifest: dict[int, list[str]], block_ids: Collection[int]
    ) -> DataFrame:
        parts = self._parts(manifest, block_ids)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*parts)
        )

    def _directory(self, batch_id: int) -> dict[int, list[str]]:
        latest = next(
            (
                v
                for v in VersionedDataset(self.spark, self.path).editions()
                if v.number <= batch_id
            ),
            None,
        )
        return (
            dict(json.loads(files.read(self.spark, f"{latest.path}/_directory")))
            if latest
            else {}
        )
