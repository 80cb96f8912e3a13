"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(content)
    stream.close()


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def register_owned_folder(path: str) -> None:
    """Register a uniquely named folder created by this run. Only registered folders can be deleted."""
    _made_in_this_run.add(path)


def remove_owned_folder(
    spark: SparkSession, path: str, last: str | None = None
) -> None:
    """Delete a folder if this run created it. The file named by `last` is deleted after all other contents."""
    if path in _made_in_this_run:
        child_paths = (
            [f"{path}/{name}" for name in children(spark, path) if name != last]
            if last
            else []
        )
        for target_path in [*child_paths, path]:
            fs, hadoop_path = resolve_hadoop_path(spark, target_path)
            fs.delete(hadoop_path, True)
        _made_in_this_run.discard(path)
