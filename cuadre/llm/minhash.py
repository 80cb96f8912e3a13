"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

Each signature chunk is indexed once per error pattern, omitting the positions allowed to differ, so two signatures
within the scheme's radius always share a key (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
2012). Documents that share a key form a bucket, and every match is verified against the full shingle sets.

The result is equivalent to comparing all pairs in every bucket, but those pairs are never materialized:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with the first document of each of its buckets. This connects a large group of
   near-duplicates in linear time.
3. Boilerplate shared by many unrelated documents creates skewed buckets. Documents with too many unique shingles to
   match any other document in those buckets are pruned from them, also in linear time.
4. In buckets that still span multiple components, all cross-component pairs are compared in tiles of two bounded
   blocks. Pairs within a bucket's largest component are skipped entirely.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cuadre.llm.arrays import build_list_array, columns_to_numpy, flatten_list_array
from cuadre.llm.inputs import get_document_texts, deduplicate_documents_by_id
from cuadre.llm.scratch import save
from cuadre.llm.signatures import MinHashScheme
from cuadre.llm.tiles import block_count, explode_blocks, assign_block
from cuadre.llm.workers import Columns, map_batches, map_small_groups
from cuadre.operators.components import connected_components
from cuadre.operators.joins import skew_join
from cuadre.sources.workspace import discard, scratch_scope

# Blocks are sized by total shingle count. Each document counts as at least this many shingles.
MIN_DOCUMENT_WEIGHT = 2048

_SLOT_BITS = 12


def near_duplicate_groups(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_documents: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms a
    single shingle. A text that is null or has no words matches nothing. Rows with a null `doc_id` are dropped, ids are
    deduplicated, and empty input returns no rows. `block_documents` affects partitioning only, not the result.
    """
    texts = get_document_texts(documents)
    with scratch_scope(documents.sparkSession) as keep:
        signatures = save(_compute_signatures(texts, scheme), "signatures")
        equal_sets = signatures.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "signature"
        )
        unique_sets = save(
            equal_sets.agg(F.min("doc_id").alias("doc_id")), "distinct-sets"
        )
        components = _find_components(
            unique_sets, texts, scheme, block_documents * MIN_DOCUMENT_WEIGHT
        )
        component_by_digest = _with_component(unique_sets, components).select(
            "digest", "component"
        )
        groups = skew_join(
            signatures.drop("signature"), component_by_digest, "digest"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        return keep(
            save(
                groups.withColumn("kept", F.col("doc_id") == F.col("component_id")),
                "near-duplicates",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the document with the minimum id in each group from `near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(documents, scheme)
    # Materialize the ids so Spark knows their size and shuffles the corpus only if they are too large to broadcast.
    duplicate_ids = save(groups.filter("NOT kept").select("doc_id"), "surplus")
    discard(groups)
    unique_docs = deduplicate_documents_by_id(documents)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            scheme.shingles(text)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        symbols = np.concatenate(
            [scheme.signature(shingles) for shingles in shingle_sets]
        )
        signatures = build_list_array(
            symbols, np.arange(len(shingle_sets) + 1) * scheme.symbols
        )
        return (
            batch["doc_id"],
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            signatures,
        )

    return map_batches(
        texts,
        hash_batch,
        "doc_id long, n_shingles long, digest binary, signature array<short>",
    )


def _find_components(
    unique_sets: DataFrame, texts: DataFrame, scheme: MinHashScheme, block_weight: int
) -> DataFrame:
    """Return the `component` of each `node` except each component's minimum. The corpus is joined only once."""
    members = save(_get_bucket_members(unique_sets, scheme), "bucket-members")
    texts = save(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
        "member-texts",
    )
    star_edges = save(
        _verify_candidates(
            _build_star_tiles(members, unique_sets, scheme, block_weight), texts, scheme
        ),
        "star-links",
    )
    components = connected_components(star_edges)
    labelled = save(
        _with_component(unique_sets.drop("digest"), components), "labelled-sets"
    )
    unresolved = _find_unresolved_members(
        members.drop("first"), labelled, texts, scheme, block_weight
    )
    candidates = save(
        _suspects(_build_unresolved_tiles(unresolved, labelled, block_weight), scheme),
        "suspects",
    )
    if candidates.isEmpty():
        return components
    known_edges = components.select(
        F.col("node").alias("high"), F.col("component").alias("low")
    )
    return connected_components(
        known_edges.union(
            save(_verify_candidates(candidates, texts, scheme), "tile-links")
        )
    )


def _document_weight() -> Column:
    return F.greatest("n_shingles", F.lit(MIN_DOCUMENT_WEIGHT))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _get_bucket_members(unique_sets: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return `key`, `doc_id` and the bucket's `first` document for buckets with more than one document.

    A key is a hash of the symbols that must match. Its low bits encode the slot: the chunk and error pattern.
    """

    def build_key(index: int, positions: tuple[int, ...]) -> Column:
        symbols = (
            F.get("signature", F.col("chunk") * scheme.chunk_symbols + position)
            for position in positions
        )
        return F.shiftleft(F.xxhash64(*symbols), _SLOT_BITS) + (
            F.col("chunk") * len(scheme.error_patterns) + index
        )

    partitioned = unique_sets.select("doc_id", "signature").repartition(
        _get_shuffle_partitions(unique_sets), "doc_id"
    )
    keys = partitioned.withColumn("chunk", explode_blocks(scheme.chunks)).select(
        F.explode(
            F.array(
                *(build_key(*pattern) for pattern in enumerate(scheme.error_patterns))
            )
        ).alias("key"),
        "doc_id",
    )
    id_bounds = keys.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return skew_join(
        keys, id_bounds.filter("first < last").drop("last"), "key", "inner"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_star_tiles(
    members: DataFrame, unique_sets: DataFrame, scheme: MinHashScheme, block_weight: int
) -> DataFrame:
    """Build tiles that pair a bucket's `first` document with a block of documents whose nearest `first` it is."""
    signatures = unique_sets.select("doc_id", "n_shingles", "signature")
    first_signatures = unique_sets.select(
        F.col("doc_id").alias("first"), F.col("signature").alias("first_signature")
    )
    pairs = members.filter("doc_id != first").select("doc_id", "first").distinct()
    distance = F.size(
        F.array_remove(
            F.zip_with("signature", "first_signature", lambda a, b: a != b), False
        )
    )
    nearest = (
        skew_join(pairs, first_signatures, "first", "inner")
        .join(signatures, "doc_id")
        .groupBy("doc_id", _document_weight().alias("weight"))
        .agg(F.min(F.struct(distance.alias("distance"), "first")).alias("nearest"))
        .filter(F.col("nearest.distance") <= scheme.max_distance)
        .select("doc_id", "weight", "nearest.first")
    )
    nearest = save(nearest, "nearest-firsts")
    block_counts = nearest.groupBy("first").agg(
        block_count(F.sum("weight"), block_weight).alias("blocks")
    )
    tile = F.xxhash64("first", assign_block("doc_id", F.col("blocks")))
    tiled = skew_join(nearest, block_counts, "first", "inner").select(
        tile.alias("tile"), F.explode(F.array("first", "doc_id")).alias("doc_id")
    )
    return tiled.distinct().withColumn("component", F.col("doc_id"))


def _find_unresolved_buckets(
    members: DataFrame, labelled: DataFrame, block_weight: int
) -> DataFrame:
    """Return buckets spanning multiple components, with the `largest` one and block counts for it and the rest."""
    return (
        members.join(labelled.drop("signature"), "doc_id")
        .groupBy("key", "component")
        .agg(F.sum(_document_weight()).alias("weight"))
        .groupBy("key")
        .agg(
            F.max(F.struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight > largest.weight")
        .select(
            "key",
            F.col("largest.component").alias("largest"),
            block_count(F.col("largest.weight"), block_weight).alias("largest_blocks"),
            block_count(F.col("weight") - F.col("largest.weight"), block_weight).alias(
                "other_blocks"
            ),
        )
    )


def _find_unresolved_members(
    members: DataFrame,
    labelled: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    block_weight: int,
) -> DataFrame:
    """Return the `members` that could still match a document from another component in the same bucket."""
    buckets = _find_unresolved_buckets(members, labelled, block_weight).select(
        "key", (F.col("other_blocks") > 1).alias("crowded")
    )
    unresolved = save(skew_join(members, buckets, "key", "inner"), "open-members")
    skewed, regular = (
        unresolved.filter(F.col("crowded") == is_skewed).drop("crowded")
        for is_skewed in (True, False)
    )
    if skewed.isEmpty():
        return regular
    skewed_docs = save(
        labelled.select("doc_id", "component").join(skewed, "doc_id", "left_semi"),
        "crowd",
    )
    candidate_ids = _find_high_overlap_ids(texts.join(skewed_docs, "doc_id"), scheme)
    return regular.unionByName(skewed.join(candidate_ids, "doc_id", "left_semi"))


def _find_high_overlap_ids(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the ids of texts that share at least `min_percent` of their shingles with other components.

    Only these texts can match a document from another component.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            scheme.shingles(text)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        return (
            np.concatenate(shingle_sets).view(np.int64),
            batch["doc_id"].take(rows),
            batch["component"].take(rows),
        )

    shingles = save(
        map_batches(
            texts, explode_shingles, "shingle long, doc_id long, component long"
        ),
        "crowd-shingles",
    )
    flagged = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    shared = save(flagged.filter("shared"), "shared-shingles")
    eligible = 100 * F.count("shared") >= scheme.min_percent * F.count("*")
    doc_flags = (
        skew_join(shingles.drop("component"), shared, "shingle")
        .groupBy("doc_id")
        .agg(eligible.alias("enough"))
    )
    candidate_ids = save(doc_flags.filter("enough").select("doc_id"), "linkable")
    discard(shingles, shared)
    return candidate_ids


def _build_unresolved_tiles(
    members: DataFrame, labelled: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that cover every pair in a bucket except those within its largest component.

    Blocks outside the largest component are numbered first, followed by those inside it. Tile (i, j) pairs block i,
    which is outside the largest component, with any block j >= i.
    """
    in_largest = F.col("component") == F.col("largest")
    n_other = F.col("other_blocks")
    n_largest = F.col("largest_blocks")
    block = F.when(in_largest, n_other + assign_block("doc_id", n_largest)).otherwise(
        assign_block("doc_id", n_other)
    )
    block_pairs = (
        skew_join(
            members,
            _find_unresolved_buckets(members, labelled, block_weight),
            "key",
            "inner",
        )
        .join(labelled, "doc_id")
        .withColumn("block", block)
        .withColumn(
            "partner",
            explode_blocks(F.when(in_largest, n_other).otherwise(n_other + n_largest)),
        )
    )
    return block_pairs.select(
        F.xxhash64(
            "key", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        F.pmod("key", F.lit(1 << _SLOT_BITS)).alias("slot"),
        (F.col("block") <= F.col("partner")).alias("is_left"),
        (F.col("block") >= F.col("partner")).alias("is_right"),
        *labelled.columns,
    )


def _suspects(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the documents in each tile that have a candidate match in another component.

    Each pair is counted only at its first shared key.
    """

    def compare_signatures(
        batch: pa.RecordBatch, groups: Iterator[np.ndarray]
    ) -> Columns:
        signatures = flatten_list_array(batch["signature"])[0].reshape(
            -1, scheme.symbols
        )
        slots, is_left, is_right, components, sizes = columns_to_numpy(
            batch, "slot", "is_left", "is_right", "component", "n_shingles"
        )
        is_candidate = np.zeros(batch.num_rows, bool)
        for rows in groups:
            if len(rows) > 1:
                left, right = rows[is_left[rows]], rows[is_right[rows]]
                mask = scheme.may_link(signatures, sizes, left, right) & (
                    components[left, None] != components[right]
                )
                if mask.any():
                    left_idx, right_idx = (
                        side[indices]
                        for side, indices in zip((left, right), np.nonzero(mask))
                    )
                    is_first = (
                        scheme.first_shared_slots(
                            signatures[left_idx], signatures[right_idx]
                        )
                        == slots[left_idx]
                    )
                    is_candidate[left_idx[is_first]] = is_candidate[
                        right_idx[is_first]
                    ] = True
        return (
            batch.select(["tile", "doc_id", "component"]).filter(is_candidate).columns
        )

    return map_small_groups(
        tiles, "tile", compare_signatures, "tile long, doc_id long, component long"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return edges (`high`, `low`) between components that match within a tile: a spanning forest, not all matches."""

    def compare_shingle_sets(
        batch: pa.RecordBatch, groups: Iterator[np.ndarray]
    ) -> Columns:
        (components,), contents = (
            columns_to_numpy(batch, "component"),
            batch["text"].cast(pa.binary()).to_pylist(),
        )
        merged = components.copy()
        for rows in groups:
            merged[rows] = _merge_linked(
                [scheme.shingles(contents[row]) for row in rows],
                components[rows],
                scheme,
            )
        changed = merged != components
        return components[changed], merged[changed]

    return map_small_groups(
        tiles.join(texts, "doc_id"), "tile", compare_shingle_sets, "high long, low long"
    )


def _merge_linked(
    shingle_sets: list[np.ndarray], components: np.ndarray, scheme: MinHashScheme
) -> np.ndarray:
    """Merge the components of matching documents, skipping pairs that are already in the same component."""
    rows = np.arange(len(shingle_sets))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    candidates = scheme.may_link(
        np.stack([scheme.signature(shingles) for shingles in shingle_sets]),
        sizes,
        rows,
        rows,
    )
    for i in rows:
        for j in np.flatnonzero(candidates[i, :i] & (components[:i] != components[i])):
            if components[i] != components[j] and scheme.are_similar(
                shingle_sets[i], shingle_sets[j]
            ):
                low, high = sorted((components[i], components[j]))
                components[components == high] = low
    return components
