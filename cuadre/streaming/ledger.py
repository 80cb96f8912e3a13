"""Streaming jobs over the ledger. Each deduplicates on `codigo`, however late a duplicate arrives."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.dates import day_of, month_label
from cuadre.functions.documents import (
    ADVANCE,
    EXPENSE,
    amount_if,
    area_of,
    is_type,
    quarantine_reason,
)
from cuadre.functions.money import cast_money, total
from cuadre.operators.joins import salted_join
from cuadre.plans.treasury.deposits import levy_columns, get_posted_advance_names
from cuadre.sources.workspace import materialize, scratch_scope
from cuadre.streaming.runtime import StreamJob
from cuadre.streaming.upserts import UpsertTable, keep_latest_by_key

_ENTRY_SCHEMA = (
    "codigo bigint, fechaaplicacion timestamp_ntz, empleado string, numerodocumento string, "
    "tipodocumento string, valor decimal(18,2)"
)
# Entry IDs that differ only in this many low bits are written together, about a million rows at most.
_BLOCK_BITS = 20


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries on `codigo`, keeping only that key in the state store.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to one
    task. Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["codigo"], return_index=True)
            yield batch.take(first_indices)

    return entries.mapInArrow(deduplicate_batches, entries.schema).dropDuplicates(
        ["codigo"]
    )


class LedgerIngestion(StreamJob):
    """Append incoming ledger entries exactly once to a table partitioned by month, quarantining invalid ones."""

    def start(self, entries: DataFrame) -> list[StreamingQuery]:
        checked = entries.withColumn("reason", quarantine_reason())
        valid = deduplicate_entries(
            checked.filter(F.col("reason").isNull()).drop("reason")
        )
        invalid = deduplicate_entries(checked.filter(F.col("reason").isNotNull()))
        # Limit the files per month while still spreading a month that dominates the batch across many tasks.
        by_period = valid.withColumn(
            "period", month_label("fechaaplicacion")
        ).repartition("period", F.shiftright("codigo", _BLOCK_BITS))
        return [
            self.append_to("ledger", by_period, "period"),
            self.append_to("quarantine", invalid, "reason"),
        ]

    def read(self) -> DataFrame:
        return self.read_appended("ledger", f"{_ENTRY_SCHEMA}, period string")

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined entries, each with its `reason`."""
        return self.read_appended("quarantine", f"{_ENTRY_SCHEMA}, reason string")


class EmployeeBalances(StreamJob):
    """Maintain a table of each employee's current advance balance."""

    def start(self, entries: DataFrame) -> list[StreamingQuery]:
        advances = total(amount_if(is_type(ADVANCE)))
        expenses = total(amount_if(is_type(EXPENSE)))
        balances = (
            deduplicate_entries(entries)
            .groupBy(F.col("empleado").alias("cedula"))
            .agg(
                advances.alias("advances"),
                expenses.alias("expenses"),
                cast_money(advances - expenses).alias("saldo"),
                F.count("*").alias("entries"),
                F.max("fechaaplicacion").alias("last_movement"),
            )
        )
        return [
            self.launch(
                "balances",
                balances.writeStream.outputMode("update").foreachBatch(
                    self._table().upsert
                ),
            )
        ]

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = (
            "cedula string, advances decimal(38,2), expenses decimal(38,2), saldo decimal(38,2), "
            "entries bigint, last_movement timestamp_ntz"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/balances", schema, keep_latest_by_key("cedula")
        )


class DailyLedgerTotals(StreamJob):
    """Maintain daily ledger totals per area and document type, updating past days as backdated entries arrive."""

    def start(self, entries: DataFrame) -> list[StreamingQuery]:
        totals = (
            deduplicate_entries(entries.filter(F.col("fechaaplicacion").isNotNull()))
            .withColumns(
                {"fecha": day_of("fechaaplicacion"), "area": area_of("numerodocumento")}
            )
            .groupBy("fecha", "area", "tipodocumento")
            .agg(F.count("*").alias("entries"), total("valor").alias("amount"))
        )
        return [
            self.launch(
                "totals",
                totals.writeStream.outputMode("update").foreachBatch(
                    self._table().upsert
                ),
            )
        ]

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = "fecha date, area string, tipodocumento string, entries bigint, amount decimal(38,2)"
        return UpsertTable(
            self.spark,
            f"{self.folder}/totals",
            schema,
            keep_latest_by_key("fecha", "area", "tipodocumento"),
        )


class DepositLevyFeed(StreamJob):
    """Publish each posted advance and its levy to the treasury feed as ledger entries arrive.

    The advances are snapshotted when the job starts, so every batch of a run sees the same data.
    Spark cannot split a skewed join key in a stateful stream, so each batch uses a salted join.
    """

    def start(self, entries: DataFrame, advances: DataFrame) -> list[StreamingQuery]:
        names = (
            get_posted_advance_names(advances)
            .groupBy("numerodocumento")
            .agg(F.max("name").alias("name"))
        )
        names = materialize(names, "posted-advances")

        def apply_batch(deposits: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                enriched = salted_join(
                    materialize(deposits, "deposits", self.spark),
                    names,
                    "numerodocumento",
                    "codigo",
                )
                feed = enriched.select(
                    "codigo",
                    day_of("fechaaplicacion").alias("fecha"),
                    F.col("empleado").alias("cedula"),
                    F.col("name").alias("empleado"),
                    F.col("numerodocumento").alias("contrato"),
                    *levy_columns(),
                )
                self._table().upsert(feed, batch_id)

        deposit_stream = deduplicate_entries(entries.filter(is_type(ADVANCE)))
        return [
            self.launch("feed", deposit_stream.writeStream.foreachBatch(apply_batch))
        ]

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = (
            "codigo bigint, fecha date, cedula string, empleado string, contrato string, "
            "consignacion bigint, imp_4x1000 bigint, total_consignacion bigint"
        )
        return UpsertTable(
            self.spark,
            f"{self.folder}/feed",
            schema,
            lambda df: df,
            snapshot_every=None,
        )
