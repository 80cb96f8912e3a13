"""Binary file I/O on shared storage for Spark tasks.

Every task attempt writes to unique file names, and readers only open files listed in the folder's manifest, which
Spark commits. Orphaned files from failed or retried tasks are therefore never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cuadre.sources import files

MANIFEST = "manifest"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, so that tasks resolve it to the same location as Spark."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def create_file(folder_uri: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file whose name is unique across task attempts, and return its name and output stream."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    filesystem.create_dir(folder)
    name = f"{prefix}-{uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing to roughly one row per task, since each small row refers to a large file."""
    return files_df.repartition(max(1, files_df.count()), "file")
