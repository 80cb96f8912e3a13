"""Store a tokenized corpus as a folder of seekable Zstandard files, with random access to individual documents.

Documents are stored in ascending id order. The folder's manifest lists each file with its document id range and
global token offset. See `seekable` for the file format.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import storage
from cuadre.llm.arrays import run_start_mask
from cuadre.llm.inputs import get_document_texts
from cuadre.llm.scratch import save
from cuadre.llm.seekable import TokenFileReader, TokenFileWriter
from cuadre.llm.tokens import DocumentEncoder
from cuadre.llm.workers import BATCH_BYTES, Batches, Columns, map_partitions
from cuadre.operators.running import with_running_aggregates, running_max, running_sum
from cuadre.sources import files
from cuadre.sources.workspace import discard


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_tokens: int = 1 << 15,
    file_tokens: int = 1 << 26,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a folder that must not already contain token files.

    The writer rolls over to a new file after the batch that reaches `file_tokens`. A null or empty text is stored as
    just `end_id`, and a long text spans multiple frames. Rows with a null `doc_id` are dropped, documents are
    deduplicated by id, and empty input writes only an empty manifest.
    """
    spark = documents.sparkSession
    manifest_path = f"{folder}/{storage.MANIFEST}"
    uri = storage.qualify_path(spark, folder)
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = DocumentEncoder.load(spark, tokenizer_file, end_id)

    def write_files(batches: Batches) -> Iterator[Columns]:
        for index, first_batch in enumerate(batches):
            name, stream = storage.create_file(
                uri, f"tokens-{TaskContext.get().partitionId():06}-{index:04}", ".zst"
            )
            with stream:
                writer = TokenFileWriter(stream, frame_tokens)
                for batch in chain([first_batch], batches):
                    ids, offsets = encoder.encode(batch["text"])
                    writer.append(batch["doc_id"].to_numpy(), np.diff(offsets), ids)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield [name], writer.doc_ids[:1], writer.doc_ids[-1:], [writer.n_tokens]

    sorted_df = (
        get_document_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "file string, first_doc_id long, last_doc_id long, n_tokens long"
    files_df = save(map_partitions(sorted_df, write_files, schema), "token-files")
    manifest = with_running_aggregates(
        files_df.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["first_doc_id"],
        {"end": running_sum("n_tokens")},
    )
    manifest.select(
        *files_df.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    ).write.parquet(manifest_path)
    discard(files_df)


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or those whose `doc_id` is in `requested_ids`.

    `start` is the document's token offset in the stored corpus. `ids` holds `n_tokens` little-endian unsigned 16- or
    32-bit integers. Only frames containing requested documents are read, and a corrupt frame fails the job.
    Null, duplicate or unknown requested ids add no rows.
    """
    uri = storage.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/{storage.MANIFEST}")
    if requested_ids is None:
        requests = manifest.withColumn("wanted", F.lit(None).cast("array<long>"))
    else:
        requests = save(_assign_ids_to_files(manifest, requested_ids), "token-requests")

    def read_files(batches: Batches) -> Iterator[Columns]:
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open_file(f"{uri}/{request['file']}") as file:
                yield from _read_document_batches(
                    TokenFileReader(file, request["file"]),
                    request["start"],
                    request["wanted"],
                )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        storage.repartition_by_file(requests.select("file", "start", "wanted")),
        read_files,
        schema,
    )


def _assign_ids_to_files(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Group the requested ids by the file whose id range contains them, using an as-of join on `first_doc_id`."""
    file_starts = manifest.select(
        F.col("first_doc_id").alias("doc_id"),
        F.struct("last_doc_id", "file", "start").alias("begun"),
    )
    distinct_ids = (
        requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    )
    combined_df = file_starts.unionByName(
        distinct_ids, allowMissingColumns=True
    ).withColumn("corpus", F.lit(0))
    filled_df = with_running_aggregates(
        combined_df, ["corpus"], ["doc_id"], {"holder": running_max("begun")}
    )
    matched_df = filled_df.filter(
        F.col("begun").isNull() & (F.col("doc_id") <= F.col("holder.last_doc_id"))
    )
    return matched_df.groupBy("holder.file", "holder.start").agg(
        F.collect_list("doc_id").alias("wanted")
    )


def _read_document_batches(
    reader: TokenFileReader, token_offset: int, doc_ids: list[int] | None
) -> Iterator[Columns]:
    indices = (
        np.arange(len(reader.doc_ids))
        if doc_ids is None
        else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
    )
    batch_numbers = np.cumsum(reader.lengths[indices]) * reader.id_bytes // BATCH_BYTES
    for batch in np.split(indices, np.flatnonzero(run_start_mask(batch_numbers)))[1:]:
        contents = [reader.document(doc_index) for doc_index in batch]
        yield reader.doc_ids[batch], token_offset + reader.starts[
            batch
        ], reader.lengths[batch], contents
