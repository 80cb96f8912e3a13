"""SentencePiece encoding, using a lookup table of distinct chunks, and decoding.

A chunk is a word of the normalized text plus its leading whitespace markers. If no vocabulary piece has a marker
after a non-marker character, no piece crosses a chunk boundary. A text's token ids are then the concatenated ids of
its chunks, and each distinct chunk only needs to be segmented once.

Spark finds the chunks that recur across the corpus, segments them once and broadcasts them as a size-bounded lookup
table. Any other chunk is segmented once per batch in which it occurs. Ids are joined back by position within the
task that holds the text, so neither texts nor word occurrences are shuffled.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cuadre.llm.arrays import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from cuadre.llm.inputs import get_document_texts
from cuadre.llm.scratch import most_frequent, save
from cuadre.llm.workers import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    prepare_workers,
)
from cuadre.sources.workspace import discard

WORD_BOUNDARY_MARKER = "▁"
MAX_TABLE_CHUNK_LENGTH = 48
BATCHES_PER_COUNT_GROUP = 16

# A normalizer_spec with no character map, dummy prefix or trimming. Appending it to a model overrides those settings.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_IDS_TYPE = pa.list_(pa.int32())


class _Segmenter:
    """Splits texts into chunks and encodes chunks as token ids."""

    def __init__(self, model: bytes) -> None:
        self.for_texts = SentencePieceProcessor(model_proto=model)
        self.for_chunks = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        pieces = self.for_texts.id_to_piece(list(range(self.for_texts.vocab_size())))
        cross_boundary_pattern = re.compile(
            f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}"
        )
        self.cuts_at_markers = WORD_BOUNDARY_MARKER in pieces and not any(
            map(cross_boundary_pattern.search, pieces)
        )

    def chunks(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the chunks of all texts in order, and each text's offset into them."""
        normalized = [
            self.for_texts.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_at_markers:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            marker_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[marker_offsets] = True
            is_boundary[marker_offsets + 3] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return build_binary_array(data, chunk_offsets), chunk_offsets.searchsorted(
            text_offsets
        )

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        return pa.array(
            (
                self.for_chunks.encode(chunks.to_pylist(), num_threads=1)
                if len(chunks)
                else []
            ),
            _IDS_TYPE,
        )


@lru_cache(maxsize=1)
def _get_segmenter(model: bytes) -> _Segmenter:
    return _Segmenter(model)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def encode_pieces(
    documents: DataFrame, model_file: str, max_table_rows: int = 500_000
) -> DataFrame:
    """Return each `doc_id` with the SentencePiece token `ids` of its text, without BOS or EOS ids.

    `max_table_rows` caps the broadcast lookup table and never affects the result. If the model's pieces can cross word
    boundaries, each text is a single chunk. Null or empty texts have no ids, rows with a null `doc_id` are dropped,
    documents are deduplicated by id, and empty input returns no rows.
    """
    texts = get_document_texts(documents)
    model = _broadcast_model(documents, model_file)
    broadcast_table = documents.sparkSession.sparkContext.broadcast(
        _build_chunk_table(texts, model, max_table_rows)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        segmenter, (table_chunks, table_ids) = (
            _get_segmenter(model.value),
            broadcast_table.value,
        )
        chunks, text_offsets = segmenter.chunks(batch["text"])
        dict_chunks = chunks.dictionary_encode()
        indices = (
            pc.index_in(dict_chunks.dictionary, table_chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_ids = segmenter.segment(dict_chunks.dictionary.filter(indices < 0))
        indices[indices < 0] = len(table_ids) + np.arange(len(new_ids))
        ids, chunk_offsets = flatten_list_array(
            pa.concat_arrays([table_ids, new_ids]).take(
                indices[dict_chunks.indices.to_numpy()]
            )
        )
        return batch["doc_id"], build_list_array(ids, chunk_offsets[text_offsets])

    return map_batches(texts, encode_batch, "doc_id long, ids array<int>")


def _build_chunk_table(
    texts: DataFrame, model: Broadcast, max_table_rows: int
) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return the short chunks that occur in the most batches (at least two), along with their token ids."""

    def count_chunks(batches: Batches) -> Iterator[Columns]:
        distinct_chunks = (
            _get_segmenter(model.value).chunks(batch["text"])[0].unique()
            for batch in batches
        )
        for batch_group in batched(distinct_chunks, BATCHES_PER_COUNT_GROUP):
            yield pa.chunked_array(batch_group).value_counts().flatten()

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        return batch["chunk"], _get_segmenter(model.value).segment(batch["chunk"])

    partial_counts = map_partitions(
        texts.select("text"), count_chunks, "chunk binary, batches long"
    )
    short_chunks = partial_counts.filter(F.length("chunk") <= MAX_TABLE_CHUNK_LENGTH)
    counts = save(
        short_chunks.groupBy("chunk")
        .agg(F.sum("batches").alias("batches"))
        .filter("batches > 1"),
        "chunks",
    )
    top_chunks = most_frequent(counts, "batches", max_table_rows)
    table = map_batches(
        top_chunks, segment_batch, "chunk binary, ids array<int>"
    ).toArrow()
    discard(counts)
    return (
        table["chunk"].cast(pa.binary()).combine_chunks(),
        table["ids"].cast(_IDS_TYPE).combine_chunks(),
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `text` column. Null ids are skipped, and a null list decodes to an empty string."""
    prepare_workers(encoded_df.sparkSession)
    model = _broadcast_model(encoded_df, model_file)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        processor = _get_segmenter(model.value).for_texts
        sequences = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
            for ids in id_lists
        )
        return pa.array(
            [processor.decode(ids) if ids else "" for ids in sequences], pa.string()
        )

    return encoded_df.withColumn("text", decode("ids"))
