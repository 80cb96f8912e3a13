"""Streaming jobs for running work-order costs and for service orders missing from the master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.documents import POSTED, cost_object, has_status, line_amount
from cuadre.functions.money import total
from cuadre.functions.text import is_non_blank
from cuadre.operators.joins import skew_join, with_new_key
from cuadre.operators.ordering import ascending, first_per_key
from cuadre.operators.shaping import conform_to_schema
from cuadre.plans.workorders.sheets import (
    MASTER_COLUMNS,
    POSITION_COLUMNS,
    SHEET_ORDER_SCHEMA,
    detect_service_layouts,
    parse_service_orders,
)
from cuadre.session import run_concurrently
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.workspace import materialize, scratch_scope
from cuadre.streaming.runtime import StreamJob
from cuadre.streaming.upserts import BlockIndex, UpsertTable

_CHARGES_SCHEMA = (
    "codigo bigint, ot_cc string, line_count bigint, aprobado decimal(38,2)"
)
_DECISION_SCHEMA = "posted boolean, last_report timestamp_ntz"


def _sum_charges(charges: DataFrame, *key_columns: str) -> DataFrame:
    return charges.groupBy(*key_columns).agg(
        F.sum("line_count").alias("line_count"),
        total("aprobado").alias("aprobado"),
        F.max("last_report").alias("last_report"),
    )


class WorkOrderCosts(StreamJob):
    """Maintain the posted cost per work order or cost centre from separate report and line streams.

    A stream-stream join without a watermark would keep every line in state indefinitely and send all lines of
    a very large report to one task. Instead, lines are pre-aggregated by report and cost object and buffered
    only until their report arrives. Only each report's ID, date and posted flag are retained,
    in an index where a batch accesses just the blocks that contain its report IDs.
    """

    def start(self, reports: DataFrame, lines: DataFrame) -> list[StreamingQuery]:
        report_statuses = reports.select(
            "codigo",
            has_status(POSTED).eqNullSafe(True).alias("posted"),
            F.col("fechaaplicacion").alias("last_report"),
        )
        charges = lines.filter(F.col("legalizacion").isNotNull()).select(
            F.col("legalizacion").alias("codigo"),
            cost_object().alias("ot_cc"),
            F.lit(1).alias("line_count"),
            line_amount().alias("aprobado"),
        )
        events = report_statuses.unionByName(charges, allowMissingColumns=True)
        return [self.launch("costs", events.writeStream.foreachBatch(self.apply_batch))]

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Join new and buffered lines to all reports seen so far, and add the posted charges to the totals."""
        has_report = F.col("posted").isNotNull()
        join_state = VersionedDataset(self.spark, f"{self.folder}/matching")
        charges = events.filter(~has_report)
        prior_versions = (
            version for version in join_state.editions() if version.number < batch_id
        )
        previous = next(prior_versions, None)
        stale = next(prior_versions, None)
        if stale:
            stale.remove_if_own()
        if previous:
            charges = charges.unionByName(
                previous.read(
                    "matched", f"{_CHARGES_SCHEMA}, {_DECISION_SCHEMA}"
                ).filter(~has_report)
            )
        new_reports = events.filter(has_report).select(
            "codigo", "posted", "last_report"
        )
        index = self.report_index()
        keys = charges.select("codigo", "posted").union(
            new_reports.select("codigo", "posted")
        )
        write_blocks, lookup_blocks = keys.agg(
            *(
                F.collect_set(F.when(condition, index.block()))
                for condition in (has_report, ~has_report)
            )
        ).first()

        with join_state.replace(batch_id) as version:
            pending, _ = run_concurrently(
                self.spark,
                lambda: version.write(
                    "pending",
                    _sum_charges(charges, "codigo", "ot_cc").drop("last_report"),
                ),
                lambda: index.add(new_reports, write_blocks, batch_id),
            )
            candidate_reports = index.read(lookup_blocks, batch_id)
            referenced_reports = candidate_reports.join(
                pending.select("codigo").distinct(), "codigo", "left_semi"
            )
            joined = version.write(
                "matched", skew_join(pending, referenced_reports.distinct(), "codigo")
            )
            self._totals().upsert(
                _sum_charges(joined.filter("posted"), "ot_cc"), batch_id
            )

    def read(self) -> DataFrame:
        return self._totals().read()

    def report_index(self) -> BlockIndex:
        """Return the index holding the ID, posted flag and date of each report seen so far."""
        return BlockIndex(
            self.spark,
            f"{self.folder}/reports",
            f"codigo bigint, {_DECISION_SCHEMA}",
            "codigo",
        )

    def _totals(self) -> UpsertTable:
        schema = "ot_cc string, line_count bigint, aprobado decimal(38,2), last_report timestamp_ntz"
        return UpsertTable(
            self.spark,
            f"{self.folder}/totals",
            schema,
            lambda df: _sum_charges(df, "ot_cc"),
        )


def _deduplicate_added_orders(rows: DataFrame) -> DataFrame:
    """Keep the first row by workbook position for each added order, leaving the original master rows unchanged."""
    is_added = F.col("libro").isNotNull()
    return rows.filter(~is_added).unionByName(
        first_per_key(rows.filter(is_added), ["orden"], ascending(*POSITION_COLUMNS))
    )


class NewServiceOrders(StreamJob):
    """Add new service orders to a copy of the work-order master as complete service workbooks arrive.

    The lowest-numbered workbook takes precedence for each added order, so the result is independent of arrival order.
    """

    def start(self, sheets: DataFrame, master: DataFrame) -> list[StreamingQuery]:
        table = self._table()
        if VersionedDataset(self.spark, table.path).current() is None:
            table.upsert(conform_to_schema(master, SHEET_ORDER_SCHEMA), 0)
        return [
            self.launch("orders", sheets.writeStream.foreachBatch(self.apply_batch))
        ]

    def apply_batch(self, sheets: DataFrame, batch_id: int) -> None:
        """Upsert the batch's orders that are missing from the original master. Version 0 holds the master's copy."""
        table = self._table()
        with scratch_scope(self.spark):
            parsed = parse_service_orders(
                sheets, materialize(detect_service_layouts(sheets), "layouts")
            ).filter(is_non_blank("orden"))
            orders = materialize(
                first_per_key(parsed, ["orden"], ascending(*POSITION_COLUMNS)),
                "service-orders",
            )
            # Semi-join the master to the batch's orders first to avoid shuffling all of its keys.
            existing = (
                table.read()
                .filter(F.col("libro").isNull())
                .join(orders.select("orden"), "orden", "left_semi")
            )
            table.upsert(with_new_key(orders, existing, "orden"), batch_id + 1)

    def read(self) -> DataFrame:
        """Return the added orders, each with its source workbook and row."""
        added = self._table().read().filter(F.col("libro").isNotNull())
        return added.select(
            "orden",
            *POSITION_COLUMNS,
            "cliente",
            "cc",
            "scc",
            "ubicaci_n",
            "vr_contratado",
            "fuente",
        )

    def read_master(self) -> DataFrame:
        """Return the master table, including the added orders."""
        return self._table().read().select(*MASTER_COLUMNS)

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/master",
            SHEET_ORDER_SCHEMA.toDDL(),
            _deduplicate_added_orders,
        )
