"""File stream sources and lifecycle management for the streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cuadre.session import temporary_settings
from cuadre.sources.schemas import SCHEMAS
from cuadre.sources.tables import table_path

# Deduplication state grows with the ledger, so it is kept on disk rather than on the heap, and each
# batch checkpoints only its changelog. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    source: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read the `TABLE.parquet` directory under `source` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(source, table))


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints under `folder`.

    With a trigger `interval` such as "1 minute" the job keeps running. Otherwise it processes the available data and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job on its inputs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output table as of its last completed batch."""

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Start the job, await termination and return its output table. If any query fails, stop them all."""
        active_queries = self.start(*inputs)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.read()

    def launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with its own checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        with temporary_settings(self.spark, defaults):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )

    def append_to(
        self, table: str, df: DataFrame, *partition_by: str
    ) -> StreamingQuery:
        """Start appending rows to a Parquet table. The sink's commit log makes each batch visible exactly once."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table}"
        )
        return self.launch(
            table, writer.partitionBy(*partition_by) if partition_by else writer
        )

    def read_appended(self, table: str, schema: str) -> DataFrame:
        """Read a table written by `append_to`."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
