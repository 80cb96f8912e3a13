"""Split documents into training sequences by power-of-two decomposition.

A document of 4,096 + 512 + 3 tokens becomes sequences of 4,096, 512, 2 and 1 tokens. Sequences are bucketed by length,
and each training batch is drawn from one bucket, so no padding is needed and no sequence crosses a document boundary.
See Pouransari et al., "Dataset Decomposition" (NeurIPS 2024).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import build_binary_array, lengths_to_offsets
from cuadre.llm.inputs import get_document_texts
from cuadre.llm.scratch import save
from cuadre.llm.tiles import assign_block
from cuadre.llm.tokens import DocumentEncoder
from cuadre.llm.workers import Columns, map_batches
from cuadre.operators.running import with_running_aggregates, running_sum

ROW_OVERHEAD_TOKENS = 64


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, `doc_id`, `start` in the document, `doc_tokens` and `ids`.

    Sequences are sorted by descending length, then by document and start, and numbered consecutively from 0 in that
    order. `ids` holds `length` little-endian unsigned integers of 16 or 32 bits.

    `end_id` is appended to each document's tokens, so a null or empty text produces one sequence of length 1. Rows with
    a null `doc_id` are dropped, documents are deduplicated by id, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = DocumentEncoder.load(documents.sparkSession, tokenizer_file, end_id)

    def split_documents(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        doc_idx, lengths = split_into_binary_pieces(doc_lengths, max_length)
        bounds = lengths_to_offsets(lengths)
        doc_ids = batch["doc_id"].take(doc_idx)
        return (
            lengths,
            doc_ids,
            bounds[:-1] - offsets[doc_idx],
            doc_lengths[doc_idx],
            build_binary_array(ids, bounds),
        )

    schema = "length long, doc_id long, start long, doc_tokens long, ids binary"
    sequences = save(
        map_batches(get_document_texts(documents), split_documents, schema), "pieces"
    )
    corpus = sequences.withColumn("corpus", F.lit(0))
    # Balance tasks by bytes rather than rows: longer sequences are more likely to be sampled as partition boundaries.
    is_sampled = (
        assign_block(F.struct("doc_id", "start"), max_length)
        < F.col("length") + ROW_OVERHEAD_TOKENS
    )
    numbered = with_running_aggregates(
        corpus,
        ["corpus"],
        [-F.col("length"), "doc_id", "start"],
        {"so_far": running_sum(F.lit(1))},
        spread_like=corpus.filter(is_sampled),
        sort=True,
    )
    return numbered.select(
        (F.col("so_far") - 1).alias("sequence_id"), *sequences.columns
    )


def split_into_binary_pieces(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each sequence.

    A document's full-length sequences come first, followed by one for each set bit of the remainder.
    """
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // lengths
    counts[:, 1:] &= 1
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), np.repeat(
        np.tile(lengths, len(sizes)), counts.ravel()
    )
