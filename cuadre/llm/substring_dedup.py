"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A window is a substring of `length` bytes in one document. It is a duplicate if it also starts earlier in the corpus.

1. Equal windows share an anchor (see `minimizers`), so suffixes can be bucketed by anchor and duplicates never cross
   buckets. Runs of windows with a unique anchor cannot be duplicates and need no index.
2. The remaining runs are extracted from their texts as pieces and deduplicated, keeping the earliest. Pieces whose
   anchor still occurs more than once are hash-partitioned into the shards of its bucket, and each shard is transformed.
3. Each bucket's BWTs are merged (see `bwt`). Adjacent suffixes with a common prefix of at least `length` bytes form an
   interval of equal windows. Each interval's earliest window is kept, and all other windows from step 2 are duplicates.

A hot anchor, from a passage shared by very many documents, would skew its bucket. Its distinct pieces go through a
second pass with each whole window as its own anchor, which distributes them across all buckets.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import (
    build_list_array,
    columns_to_numpy,
    lengths_to_offsets,
    flatten_list_array,
)
from cuadre.llm.bwt import BwtShard, merge, transform
from cuadre.llm.inputs import get_document_texts, deduplicate_documents_by_id
from cuadre.llm.minimizers import anchor_runs
from cuadre.llm.scratch import save, totals
from cuadre.llm.tiles import assign_block
from cuadre.llm.workers import Columns, map_batches, map_groups
from cuadre.operators.joins import skew_join, split_by_bloom_filter
from cuadre.sources.workspace import discard

SHARDS_PER_BUCKET = 4


def repeated_spans(
    documents: DataFrame,
    length: int = 100,
    bucket_bytes: int = 1 << 19,
    crowded_runs: int = 4096,
) -> DataFrame:
    """Return `doc_id` and `spans`, as ascending (`start`, `end`) UTF-8 offsets, for documents with duplicate windows.

    A span is a maximal byte range covered by windows that also start earlier: in a document with a smaller id, or
    earlier in the same document, even if overlapping. `bucket_bytes` and `crowded_runs` only affect performance. Texts
    that are null or shorter than `length` have no windows. Rows with a null `doc_id` are dropped, and documents are
    deduplicated by id.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    data = F.col("text").cast("binary").alias("data")
    texts = get_document_texts(documents).select("doc_id", F.lit(0).alias("base"), data)
    candidate_dfs, excluded_dfs, temp_dfs = [], [], []
    for gram_length, is_hot in (
        math.ceil(length / 3),
        F.col("sharers") > crowded_runs,
    ), (length, F.lit(False)):
        runs = _find_shared_runs(texts, length, gram_length)
        pieces = _deduplicate_pieces(texts, runs, length)
        is_indexed = F.col("contested") & ~is_hot
        is_deferred = F.col("contested") & is_hot
        total_bytes, num_deferred = totals(
            pieces, F.sum(F.when(is_indexed, F.col("size"))), F.count_if(is_deferred)
        )
        earliest = _find_earliest_windows(
            pieces.filter(is_indexed), length, buckets=total_bytes // bucket_bytes + 1
        )
        candidate_dfs.append(runs)
        excluded_dfs += [
            earliest,
            pieces.filter(~is_indexed).withColumn(
                "windows", F.col("size") - length + 1
            ),
        ]
        temp_dfs += [runs, pieces, earliest]
        if not num_deferred:
            break
        texts = pieces.filter(is_deferred).select(
            "doc_id", F.col("start").alias("base"), "data"
        )

    spans = save(
        _compute_covered_spans(candidate_dfs, excluded_dfs, length), "repeated-spans"
    )
    discard(*temp_dfs)
    return spans


def deduplicate_bytes(
    documents: DataFrame, length: int = 100, **tuning_options: int
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `spans` from `repeated_spans`, and the `kept` bytes outside them."""
    spans = repeated_spans(documents, length, **tuning_options)
    data = F.col("text").cast("binary")
    return _with_spans(get_document_texts(documents), spans).select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(data, F.col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, length: int = 100, **tuning_options: int
) -> DataFrame:
    """Remove the spans found by `repeated_spans` from each document's `text`, preserving all other columns.

    A character partially covered by a span is removed entirely. A fully duplicated text becomes empty, and a null
    text stays null.
    """
    nested_df = deduplicate_documents_by_id(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    spans = repeated_spans(documents, length, **tuning_options)
    text = F.col("document.text")
    deduplicated_text = _remove_spans(
        text.cast("binary"), F.col("spans"), whole_characters=True
    ).cast("string")
    updated_document = F.col("document").withField(
        "text", F.when(text.isNotNull(), deduplicated_text)
    )
    return _with_spans(nested_df, spans).select(F.inline(F.array(updated_document)))


def _with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join `spans` onto the documents. Rows ruled out by a Bloom filter skip the join and its shuffle."""
    candidate_df, unmatched_df = split_by_bloom_filter(documents, spans, ["doc_id"])
    return candidate_df.join(spans, "doc_id", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _find_shared_runs(texts: DataFrame, length: int, gram_length: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, with the number of runs that share it."""

    def find_runs(batch: pa.RecordBatch) -> Columns:
        source_rows = []
        run_arrays = [np.empty((4, 0), np.int64)]
        for row, data in enumerate(batch["data"].to_pylist()):
            for runs in anchor_runs(data, length, gram_length):
                source_rows.append(row)
                run_arrays.append(runs)
        row_indices = np.repeat(
            np.array(source_rows, np.int64), [runs.shape[1] for runs in run_arrays[1:]]
        )
        doc_ids, base_offsets = (
            column[row_indices] for column in columns_to_numpy(batch, "doc_id", "base")
        )
        anchors, starts, window_counts, occurrences = np.concatenate(run_arrays, axis=1)
        return (
            anchors,
            doc_ids,
            base_offsets,
            base_offsets + starts,
            window_counts,
            occurrences,
        )

    schema = "anchor long, doc_id long, base int, start int, windows int, places int"
    runs = save(map_batches(texts, find_runs, schema), "anchors")
    # The count and the join each shuffle all runs. Materialize the counts so only one shuffle is on disk at a time.
    counts = save(
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("sharers"))
        .filter("sharers > 1"),
        "anchor-counts",
    )
    shared_runs = save(
        skew_join(runs.drop("places"), counts, "anchor", "inner"), "shared-anchors"
    )
    discard(runs, counts)
    return shared_runs


def _deduplicate_pieces(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract each run's bytes (`data`, `size`) as a piece and deduplicate the pieces, keeping the earliest.

    Only the earliest copy can contain a window's first occurrence. A piece is `contested` if its anchor also occurs in
    a different piece, or twice in the same piece.
    """

    def extract_pieces(batch: pa.RecordBatch) -> Columns:
        anchors, anchor_counts, starts, num_windows = batch["runs"].flatten().flatten()
        rows = batch["runs"].value_parent_indices()
        contents = batch["data"].to_pylist()
        offsets = starts.to_numpy() - batch["base"].take(rows).to_numpy()
        bounds = zip(
            rows.to_numpy().tolist(),
            offsets.tolist(),
            (offsets + num_windows.to_numpy() + length - 1).tolist(),
        )
        pieces = [contents[row][start:end] for row, start, end in bounds]
        return anchors, anchor_counts, batch["doc_id"].take(rows), starts, pieces

    run = F.struct("anchor", "sharers", "start", "windows")
    runs_by_text = runs.groupBy("doc_id", "base").agg(F.collect_list(run).alias("runs"))
    schema = "anchor long, sharers long, doc_id long, start int, data binary"
    # Adjacent pieces overlap, so they compress well. Materializing them frees the texts' shuffle files early.
    pieces = save(
        map_batches(
            texts.join(runs_by_text, ["doc_id", "base"]), extract_pieces, schema
        ),
        "pieces",
    )
    earliest = pieces.groupBy("anchor", "sharers", "data").agg(
        F.min(F.struct("doc_id", "start")).alias("at"),
        (F.count("*") < F.col("sharers")).alias("contested"),
    )
    size = F.length("data").alias("size")
    distinct_pieces = save(
        earliest.select("anchor", "sharers", "contested", "at.*", "data", size),
        "pieces",
    )
    discard(pieces)
    return distinct_pieces


def _find_earliest_windows(pieces: DataFrame, length: int, buckets: int) -> DataFrame:
    """Return the first occurrence of each distinct window in the pieces, as runs: `doc_id`, `start` and `windows`."""
    sharded_pieces = pieces.select(
        assign_block("anchor", buckets).alias("bucket"),
        assign_block("data", SHARDS_PER_BUCKET).alias("shard"),
        "doc_id",
        "start",
        "data",
    )

    def merge_bucket(shards: pa.RecordBatch) -> Columns:
        return _find_earliest_per_interval(shards, length)

    schema = "bucket int, bwt binary, whole_rows array<int>, lengths array<int>, doc_ids array<long>, starts array<int>"
    shard_bwts = map_groups(
        sharded_pieces, ["bucket", "shard"], _transform_shard, schema
    )
    return save(
        map_groups(
            shard_bwts, ["bucket"], merge_bucket, "doc_id long, start int, windows int"
        ),
        "earliest",
    )


def _transform_shard(pieces: pa.RecordBatch) -> Columns:
    bucket, doc_ids, starts = columns_to_numpy(pieces, "bucket", "doc_id", "start")
    return [
        [value]
        for value in (
            bucket[0],
            *transform(pieces["data"].to_pylist()),
            doc_ids,
            starts,
        )
    ]


def _find_earliest_per_interval(shards: pa.RecordBatch, length: int) -> Columns:
    shard_fields = zip(
        shards["bwt"].to_pylist(), *columns_to_numpy(shards, "whole_rows", "lengths")
    )
    merged = merge([BwtShard(*fields) for fields in shard_fields], length)
    lengths, doc_ids, starts = (
        flatten_list_array(shards[name])[0] for name in ("lengths", "doc_ids", "starts")
    )
    piece_offsets = lengths_to_offsets(lengths + 1)
    window_counts = lengths - length + 1

    # Pieces never share a window, so sorting them by corpus position also sorts all their windows.
    order = np.lexsort((starts, doc_ids))
    piece_ids = np.repeat(order, window_counts[order])
    offsets = np.arange(len(piece_ids)) - np.repeat(
        lengths_to_offsets(window_counts[order])[:-1], window_counts[order]
    )
    corpus_ranks = np.full(piece_offsets[-1], -1)
    corpus_ranks[piece_offsets[piece_ids] + offsets] = np.arange(len(piece_ids))

    ranks_by_suffix = corpus_ranks[merged.positions]
    is_window = ranks_by_suffix >= 0
    is_interval_start = merged.common_prefixes[is_window] < length
    earliest = np.sort(
        np.minimum.reduceat(
            ranks_by_suffix[is_window], np.flatnonzero(is_interval_start)
        )
    )

    run_starts = np.flatnonzero(
        (np.diff(earliest, prepend=-2) > 1) | (offsets[earliest] == 0)
    )
    first = earliest[run_starts]
    return (
        doc_ids[piece_ids[first]],
        starts[piece_ids[first]] + offsets[first],
        np.diff(run_starts, append=len(earliest)),
    )


def _compute_covered_spans(
    candidate_dfs: list[DataFrame], excluded_dfs: list[DataFrame], length: int
) -> DataFrame:
    """Return each document's byte spans covered by windows found more often in `candidate_dfs` than `excluded_dfs`."""
    weighted_dfs = (
        runs.select(
            "doc_id",
            F.struct("start", "windows", F.lit(weight).alias("weight")).alias("mark"),
        )
        for weight, dfs in ((1, candidate_dfs), (-1, excluded_dfs))
        for runs in dfs
    )

    def compute_spans(batch: pa.RecordBatch) -> Columns:
        # Offset documents by 2^32 bytes each so that one sweep-line pass handles the whole batch.
        starts, window_counts, weights = (
            field.to_numpy() for field in batch["marks"].flatten().flatten()
        )
        starts = starts + (
            batch["marks"].value_parent_indices().to_numpy().astype(np.int64) << 32
        )
        endpoints, inverse = np.unique(
            np.concatenate([starts, starts + window_counts]), return_inverse=True
        )
        covered_indices = np.flatnonzero(
            np.cumsum(np.bincount(inverse, np.concatenate([weights, -weights]))) > 0
        )
        span_starts = endpoints[covered_indices]
        span_ends = endpoints[covered_indices + 1] + length - 1
        merge_indices = np.flatnonzero(span_starts[1:] <= span_ends[:-1])
        span_starts = np.delete(span_starts, merge_indices + 1)
        span_ends = np.delete(span_ends, merge_indices)
        row_indices, span_counts = np.unique(span_starts >> 32, return_counts=True)
        spans = pa.StructArray.from_arrays(
            [span_starts.astype(np.int32), span_ends.astype(np.int32)], ["start", "end"]
        )
        return batch["doc_id"].take(row_indices), build_list_array(
            spans, lengths_to_offsets(span_counts)
        )

    runs_by_doc = (
        reduce(DataFrame.union, weighted_dfs)
        .groupBy("doc_id")
        .agg(F.collect_list("mark").alias("marks"))
    )
    return map_batches(
        runs_by_doc,
        compute_spans,
        "doc_id long, spans array<struct<start: int, end: int>>",
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def strip_spans(content: bytes, ranges: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in ranges for field in ("start", "end")),
            len(content),
        ]
        parts = (content[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents.fill_null(b"").to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                strip_spans(content, ranges) if ranges else content
                for content, ranges in rows
            ],
            pa.binary(),
        )

    return strip_spans_udf(data, spans)
