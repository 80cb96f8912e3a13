"""Detect near-duplicate embeddings within each label using an inverted multi-index.

Each vector is indexed in its nearest cell of the product grid (its home cell) and, as a query, probes its nearest
cells. The probe count is tuned for a target recall and validated against brute force. Queries (`visitor_*` columns) are
compared with indexed candidates (`resident_*` columns) in tiles of bounded size, partitioned by zone (a range of
adjacent cells). Cosine similarity is verified in double precision. Each tile returns link counts and a spanning forest,
so even a very large near-duplicate group is never materialized as pairs.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import (
    run_start_mask,
    find_sorted,
    build_list_array,
    columns_to_numpy,
    union_components,
    flatten_list_array,
)
from cuadre.llm.inputs import deduplicate_by_id
from cuadre.llm.multi_index import MultiIndex
from cuadre.llm.scratch import bounded_sample, save, totals
from cuadre.llm.tiles import block_count, assign_block
from cuadre.llm.vectors import as_matrix, is_finite, normalize_rows
from cuadre.llm.workers import Columns, map_batches, map_groups
from cuadre.operators.components import connected_components
from cuadre.operators.joins import skew_join
from cuadre.sources.workspace import discard, scratch_scope

# Zones are sized to this fraction of a block, so that random variation rarely causes an overflow.
ZONE_FILL_FACTOR = 0.75

_COSINE_BATCH_SIZE = 1 << 20
_log = logging.getLogger(__name__)


class IndexSettings(NamedTuple):
    """Settings for training and searching the index.

    Codebooks are trained on at most `sample_rows` vectors and sized so the largest label has `cell_rows` vectors per
    cell. Recall is measured for at most `recall_queries` vectors against all rows. Every row is indexed.
    A tile has two blocks, each limited to about `block_rows` vectors or `block_numbers` vector elements and cell IDs.
    """

    target_recall: float = 0.99
    sample_rows: int = 20_000
    recall_queries: int = 1024
    cell_rows: int = 16
    max_code_words: int = 2048
    block_rows: int = 16_384
    block_numbers: int = 1 << 22


def embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the minimum ID in the connected component) and `kept` per vector.

    Two vectors are linked if they share a non-null `label` and their `embedding` cosine similarity is at least
    `min_cosine`. There are no false positives, and identical vectors are always linked. Null vectors, zero vectors and
    vectors with null or non-finite elements have no links. Shorter vectors are zero-padded. Rows with a null `vec_id`
    are dropped, repeated IDs are deduplicated, and empty input produces no rows.
    """
    deduped = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    valid = deduped.filter(
        F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    distinct_df = valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    with scratch_scope(vectors.sparkSession) as keep:
        distinct_df = save(distinct_df, "distinct-vectors")
        members = skew_join(
            deduped, distinct_df.filter("copies > 1"), ["label", "embedding"]
        ).select("vec_id", "copies", F.coalesce("node", "vec_id").alias("node"))
        groups = skew_join(
            members, _find_linked_components(distinct_df, min_cosine, settings), "node"
        ).select(
            "vec_id",
            (
                F.coalesce("links", F.lit(0))
                + F.coalesce(F.col("copies") - 1, F.lit(0))
            ).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
        return keep(
            save(
                groups.withColumn("kept", F.col("vec_id") == F.col("component_id")),
                "vector-groups",
            )
        )


def _find_linked_components(
    distinct_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return each `node` with `links` to non-identical vectors, and its `component` (null for the minimum node)."""

    def find_links(tile: pa.RecordBatch) -> Columns:
        return _find_links_in_tile(tile.sort_by("node"), min_cosine)

    index, indexed = build_index(distinct_df, min_cosine, settings)
    (values_per_row,) = totals(indexed, F.max(F.size("cells")) + index.width)
    block_rows = min(
        settings.block_rows, settings.block_numbers // max(values_per_row, 1) + 1
    )
    tiles = tile_vectors(indexed, index.size**2, block_rows)
    tile_keys = ["label", "zone", "resident_block", "visitor_block"]
    tile_links = save(
        map_groups(tiles, tile_keys, find_links, "node long, links long, root long"),
        "vector-links",
    )
    edges = tile_links.filter("node != root").select(
        F.col("node").alias("high"), F.col("root").alias("low")
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(connected_components(edges), "node", "left")


def build_index(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[MultiIndex, DataFrame]:
    """Fit an index on valid vectors and return it with the rows and the `cells` each probes, home cell first.

    The probe count is doubled until the measured recall reaches the target.
    """
    label_stats = vectors.groupBy("label").agg(
        F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
    )
    row_count, max_label_rows, dim = totals(
        label_stats, F.sum("rows"), F.max("rows"), F.max("width")
    )
    sample = (
        bounded_sample(vectors, "node", row_count, settings.sample_rows)
        .toArrow()
        .combine_chunks()
    )
    unit_vecs = (
        normalize_rows(as_matrix(sample["embedding"].chunk(0), dim))
        if sample.num_rows
        else np.eye(max(dim, 1))
    )
    codebook_size = min(
        math.isqrt(max_label_rows // settings.cell_rows) + 1, settings.max_code_words
    )
    index = MultiIndex.fit(unit_vecs, codebook_size)
    nprobe = index.probes_for_recall(
        unit_vecs[: settings.recall_queries], min_cosine, settings.target_recall
    )
    while True:
        indexed = save(_assign_cells(vectors, index, nprobe), "indexed-vectors")
        hits, total = _count_recalled_links(
            indexed, sample.slice(0, settings.recall_queries), index, nprobe, min_cosine
        )
        _log.info(
            "visiting %d of %d cells finds %d of %d sampled links",
            nprobe,
            index.size**2,
            hits,
            total,
        )
        if hits >= settings.target_recall * total or nprobe == index.size**2:
            return index, indexed
        discard(indexed)
        nprobe = min(2 * nprobe, index.size**2)


def _assign_cells(vectors: DataFrame, index: MultiIndex, nprobe: int) -> DataFrame:
    def append_cells(batch: pa.RecordBatch) -> Columns:
        cells = index.nearest_cells(
            normalize_rows(as_matrix(batch["embedding"], index.width)), nprobe
        )
        return *batch.columns, build_list_array(
            cells.ravel().astype(np.int32), np.arange(batch.num_rows + 1) * nprobe
        )

    return map_batches(
        vectors, append_cells, f"{vectors.schema.toDDL()}, cells array<int>"
    )


def _count_recalled_links(
    indexed: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    nprobe: int,
    min_cosine: float,
) -> list[int]:
    """Count the queries' links by brute force over all rows, returning the number in probed cells and the total."""
    if not queries.num_rows:
        return [0, 0]
    (query_batch,) = queries.to_batches()
    query_vecs, (nodes, labels) = normalize_rows(
        as_matrix(query_batch["embedding"], index.width)
    ), columns_to_numpy(query_batch, "node", "label")
    probe_keys = np.sort(
        (
            np.arange(len(query_vecs))[:, None] * index.size**2
            + index.nearest_cells(query_vecs, nprobe)
        ).ravel()
    )

    def count_links(batch: pa.RecordBatch) -> Columns:
        hit_counts = []
        true_counts = []
        chunk_size = _COSINE_BATCH_SIZE // len(query_vecs) + 1
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            query_idx, row_idx = np.nonzero(
                query_vecs
                @ normalize_rows(as_matrix(chunk["embedding"], index.width)).T
                >= min_cosine
            )
            row_nodes, row_labels = columns_to_numpy(chunk, "node", "label")
            is_linked = (labels[query_idx] == row_labels[row_idx]) & (
                nodes[query_idx] != row_nodes[row_idx]
            )
            _, is_probed = find_sorted(
                probe_keys,
                query_idx * index.size**2 + as_matrix(chunk["cells"])[row_idx, 0],
            )
            hit_counts.append(np.count_nonzero(is_linked & is_probed))
            true_counts.append(np.count_nonzero(is_linked))
        return hit_counts, true_counts

    return totals(
        map_batches(indexed, count_links, "found long, true_links long"),
        F.sum("found"),
        F.sum("true_links"),
    )


def tile_vectors(indexed: DataFrame, num_cells: int, block_rows: int) -> DataFrame:
    """Replicate each vector to every tile where it is a candidate (`resides`), a query (`visits`) or both.

    Each label's grid is partitioned into about one zone per block of vectors. A small label fits in one tile, and in a
    large one a query is shuffled only to the zones it probes. Oversized zones are split into blocks on both sides.
    Per-label and per-zone counts are materialized so that Spark can broadcast them if they are small enough.
    """
    zone_count = F.least(
        block_count(F.count("*") / ZONE_FILL_FACTOR, block_rows), F.lit(num_cells)
    ).cast("long")
    zoned = skew_join(
        indexed,
        save(indexed.groupBy("label").agg(zone_count.alias("zones")), "zones"),
        "label",
        "inner",
    )
    exploded = _explode_by_zone(zoned, num_cells)
    is_home_zone = F.col("at_home")
    sizes = exploded.groupBy("label", "zone").agg(
        block_count(F.count_if(is_home_zone), block_rows).alias("resident_blocks"),
        block_count(F.count("*"), block_rows).alias("visitor_blocks"),
    )
    joined = skew_join(
        exploded,
        save(sizes.filter("resident_blocks > 0"), "zone-sizes"),
        ["label", "zone"],
        "inner",
    )

    def make_tile_key(candidate_block: Column, query_block: Column) -> Column:
        return F.struct(
            candidate_block.alias("resident_block"), query_block.alias("visitor_block")
        )

    block_counts = F.col("resident_blocks"), F.col("visitor_blocks")
    candidate_block_id, query_block_id = (
        assign_block("node", num_blocks) for num_blocks in block_counts
    )
    candidate_blocks, query_blocks = (
        F.sequence(F.lit(0), num_blocks - 1) for num_blocks in block_counts
    )
    query_tiles = F.transform(
        candidate_blocks, lambda block: make_tile_key(block, query_block_id)
    )
    candidate_tiles = F.transform(
        F.array_remove(query_blocks, query_block_id),
        lambda block: make_tile_key(candidate_block_id, block),
    )
    return joined.select(
        "*",
        F.inline(
            F.when(is_home_zone, F.concat(query_tiles, candidate_tiles)).otherwise(
                query_tiles
            )
        ),
    ).select(
        *indexed.columns,
        "zone",
        "resident_block",
        "visitor_block",
        (is_home_zone & (F.col("resident_block") == candidate_block_id)).alias(
            "resides"
        ),
        (F.col("visitor_block") == query_block_id).alias("visits"),
    )


def _explode_by_zone(zoned: DataFrame, num_cells: int) -> DataFrame:
    """Explode each vector into one row per probed `zone`, flagging the zone of its home cell with `at_home`.

    In other zones, `cells` is pruned to the home cell and that zone's cells. Copying the full list to every zone would
    make the output size quadratic in the probe count.
    """

    def get_zone(cell: Column) -> Column:
        return F.floor(cell * F.col("zones") / num_cells)

    sorted_cells = F.col("route")
    offsets = F.col("turns")
    home_cell = F.col("cells")[0]

    def make_zone_row(start: Column, i: Column) -> Column:
        zone = get_zone(sorted_cells[start])
        zone_cells = F.slice(sorted_cells, start + 1, offsets[i + 1] - start)
        is_home_zone = zone == get_zone(home_cell)
        cells = F.when(is_home_zone, F.col("cells")).otherwise(
            F.concat(F.array(home_cell), zone_cells)
        )
        return F.struct(
            zone.alias("zone"), is_home_zone.alias("at_home"), cells.alias("cells")
        )

    def is_zone_boundary(position: Column) -> Column:
        return ~get_zone(F.get(sorted_cells, position)).eqNullSafe(
            get_zone(F.get(sorted_cells, position - 1))
        )

    return (
        zoned.withColumn("route", F.sort_array("cells"))
        .withColumn(
            "turns",
            F.filter(F.sequence(F.lit(0), F.size(sorted_cells)), is_zone_boundary),
        )
        .select(
            *zoned.drop("cells").columns,
            F.inline(
                F.transform(F.slice(offsets, 1, F.size(offsets) - 1), make_zone_row)
            ),
        )
    )


def _find_links_in_tile(tile: pa.RecordBatch, min_cosine: float) -> Columns:
    """Return the node, link count and component root (minimum node) of each vector linked within this tile.

    If two vectors probe each other's home cells, their link is counted only when the smaller node is the query.
    """
    nodes, copies, is_candidate, is_query = columns_to_numpy(
        tile, "node", "copies", "resides", "visits"
    )
    unit_vecs = normalize_rows(as_matrix(tile["embedding"]))
    num_rows = tile.num_rows
    # Encode each posting as cell * num_rows + row, so that one sorted array holds the inverted lists of all cells.
    cells, offsets = flatten_list_array(tile["cells"])
    cell_keys = cells.astype(np.int64) * num_rows
    home_keys = cell_keys[offsets[:-1]]
    postings = np.sort(cell_keys + np.repeat(np.arange(num_rows), np.diff(offsets)))
    sorted_candidates = np.flatnonzero(is_candidate)[
        np.argsort(home_keys[is_candidate])
    ]
    link_counts = np.zeros(num_rows, np.int64)
    roots = np.arange(num_rows)
    for candidates in np.split(
        sorted_candidates, np.flatnonzero(run_start_mask(home_keys[sorted_candidates]))
    )[1:]:
        cell_key = home_keys[candidates[0]]
        candidate_vecs = unit_vecs[candidates].T
        chunk_size = _COSINE_BATCH_SIZE // len(candidates) + 1
        posting_list = (
            postings[
                postings.searchsorted(cell_key) : postings.searchsorted(
                    cell_key + num_rows
                )
            ]
            - cell_key
        )
        queries = posting_list[is_query[posting_list]]
        for start in range(0, len(queries), chunk_size):
            query_chunk = queries[start : start + chunk_size]
            matches = np.nonzero(unit_vecs[query_chunk] @ candidate_vecs >= min_cosine)
            query_idx = query_chunk[matches[0]]
            candidate_idx = candidates[matches[1]]
            should_count = (query_idx < candidate_idx) | ~find_sorted(
                postings, home_keys[query_idx] + candidate_idx
            )[1]
            query_idx = query_idx[should_count]
            candidate_idx = candidate_idx[should_count]
            np.add.at(link_counts, query_idx, copies[candidate_idx])
            np.add.at(link_counts, candidate_idx, copies[query_idx])
            union_components(roots, query_idx, candidate_idx)
    is_linked = link_counts > 0
    return nodes[is_linked], link_counts[is_linked], nodes[roots[is_linked]]
