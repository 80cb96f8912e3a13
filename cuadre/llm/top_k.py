"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) tile is scored with a matrix
product, keeping only the top k hits per query. The per-tile results are then merged by tree aggregation, so each
group holds at most `fan_in` lists regardless of the number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cuadre.llm.arrays import build_list_array, columns_to_numpy, lengths_to_offsets
from cuadre.llm.inputs import deduplicate_by_id
from cuadre.llm.tiles import explode_blocks, assign_block
from cuadre.llm.vectors import as_matrix, is_finite
from cuadre.llm.workers import Columns, map_groups

_SCORE_BATCH_SIZE = 1 << 20
_LONG = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top k candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Ties are broken by ascending id, and all candidates are
    returned if there are fewer than k. `exclude_self` skips the candidate with the same id as the query. If both
    inputs have integer embeddings, scores are exact longs clamped to the int64 range; otherwise they are doubles.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Inputs are deduplicated by
    id and shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    is_integral = all(_has_integer_embeddings(df) for df in (queries, candidates))
    numeric_type = "long" if is_integral else "double"
    queries, candidates = (
        deduplicate_by_id(df, "vec_id", "embedding").withColumn(
            "embedding", F.col("embedding").cast(f"array<{numeric_type}>")
        )
        for df in (queries, candidates)
    )
    num_blocks = max(1, math.ceil(queries.count() / tile_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(candidates.count() / tile_rows), math.ceil(parallelism / num_blocks)
    )

    tiled_queries = queries.filter(is_finite("embedding")).select(
        "*",
        F.lit(True).alias("asks"),
        assign_block("vec_id", num_blocks).alias("block"),
        explode_blocks(num_shards).alias("shard"),
    )
    tiled_candidates = candidates.filter(is_finite("embedding")).select(
        "*",
        F.lit(False).alias("asks"),
        explode_blocks(num_blocks).alias("block"),
        assign_block("vec_id", num_shards).alias("shard"),
    )

    def search_tile(tile: pa.RecordBatch) -> Columns:
        return _top_k_in_tile(tile.sort_by("vec_id"), k, exclude_self)

    schema = f"query_id long, shard int, best array<struct<score: {numeric_type}, inverted_id: long>>"
    top_hits = map_groups(
        tiled_queries.unionByName(tiled_candidates),
        ["block", "shard"],
        search_tile,
        schema,
    )
    while num_shards > 1:
        merged = _top_k_hits(F.flatten(F.collect_list("best")), k)
        top_hits = top_hits.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    return top_hits.select(
        "query_id", F.posexplode(_top_k_hits(F.col("best"), k)).alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.bitwise_not("hit.inverted_id").alias("vec_id"),
        "hit.score",
    )


def _top_k_hits(hits: Column, k: int) -> Column:
    return F.slice(F.sort_array(hits, asc=False), 1, k)


def _has_integer_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _top_k_in_tile(tile: pa.RecordBatch, k: int, exclude_self: bool) -> Columns:
    """Return a tile's top hits per query. Ids are bitwise inverted so a descending sort puts smaller ids first."""
    ids, is_query, shard = columns_to_numpy(tile, "vec_id", "asks", "shard")
    if is_query.all() or not is_query.any():
        return [], [], []
    matrix = as_matrix(tile["embedding"])
    embeddings = matrix.astype(_select_exact_dtype(matrix), copy=False)
    query_ids = ids[is_query]
    queries = embeddings[is_query]
    candidate_ids = ids[~is_query]
    candidates = embeddings[~is_query].T
    batch_size = max(1, _SCORE_BATCH_SIZE // len(candidate_ids))
    batch_hits = []
    for start in range(0, len(query_ids), batch_size):
        scores = queries[start : start + batch_size] @ candidates
        if scores.dtype == object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        rows, columns = _top_k_indices(scores, k + exclude_self)
        if exclude_self:
            not_self = query_ids[start + rows] != candidate_ids[columns]
            rows, columns = rows[not_self], columns[not_self]
        batch_hits.append(
            (
                start + rows,
                scores[rows, columns].astype(matrix.dtype),
                ~candidate_ids[columns],
            )
        )
    rows, *fields = map(np.concatenate, zip(*batch_hits))
    hits = pa.StructArray.from_arrays(fields, ["score", "inverted_id"])
    return (
        query_ids,
        shard[is_query],
        build_list_array(
            hits, lengths_to_offsets(np.bincount(rows, minlength=len(query_ids)))
        ),
    )


def _select_exact_dtype(matrix: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without rounding or overflow."""
    if matrix.dtype.kind == "f":
        return np.float64
    score_bound = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0))) ** 2
        * matrix.shape[1]
    )
    if score_bound < 2**53:
        return np.float64
    return np.int64 if score_bound <= _LONG.max else object


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top k scores without a full sort. Ties favour lower columns."""
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
