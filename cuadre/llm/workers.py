"""Running numpy and Arrow code inside Spark's tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.llm.arrays import run_start_mask
from cuadre.sources import files
from cuadre.sources.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the executors once, and keep Arrow batches small unless the session sets their size."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    files.create(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run a function over each partition's batches. It yields columns in the order of `schema`."""
    prepare_workers(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, layout)

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Turn each batch of rows into columns in the order of `schema`."""

    def run(batches: Batches) -> Iterator[Columns]:
        return map(function, batches)

    run.__name__ = function.__name__
    return map_partitions(rows, run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Turn each group of rows into columns in the order of `schema`. The keys must bound a group's size."""
    prepare_workers(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(function(pa.concat_batches(group.to_batches())), layout)]
        )

    run.__name__ = function.__name__
    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_small_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, Iterator[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, for very many small groups: the function gets a batch of whole groups and each one's rows."""

    def apply(batch: pa.RecordBatch) -> Columns:
        firsts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
        return function(
            batch,
            (
                np.arange(begin, end)
                for begin, end in pairwise([*firsts, batch.num_rows])
            ),
        )

    def run(batches: Batches) -> Iterator[Columns]:
        unfinished = []
        for batch in batches:
            joined = pa.concat_batches([*unfinished, batch])
            keys = joined[key].to_numpy()
            last_group = int(keys.searchsorted(keys[-1]))
            unfinished = [joined[last_group:]]
            if last_group:
                yield apply(joined[:last_group])
        yield from map(apply, unfinished)

    run.__name__ = function.__name__
    return map_partitions(rows.repartition(key).sortWithinPartitions(key), run, schema)
