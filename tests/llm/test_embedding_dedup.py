"""Test the multi-index and embedding near-duplicate detection against a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np

from cuadre.llm.arrays import union_components
from cuadre.llm.embedding_dedup import (
    IndexSettings,
    embedding_duplicate_groups,
    tile_vectors,
)
from cuadre.llm.multi_index import MultiIndex
from cuadre.llm.queries import embedding_near_duplicates
from cuadre.llm.vectors import normalize_rows
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(vectors, labels):
    normalized = normalize_rows(vectors)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = np.arange(len(normalized))
    for _ in range(20):
        components = np.where(adjacency, components, components[:, None]).min(axis=1)
    return adjacency.sum(axis=1), components


def search(spark, vectors, labels, settings):
    df = spark.createDataFrame(
        zip(range(len(labels)), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    result = embedding_duplicate_groups(df, 0.93, settings).orderBy("vec_id").toPandas()
    return result.n_links.to_numpy(), result.component_id.to_numpy()


def test_nearest_cells_are_sorted_by_distance():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    assert (
        index.nearest_cells(vectors, 25)
        == np.square(vectors[:, None] - centroids).sum(axis=2).argsort(axis=1)
    ).all()


def test_union_components_uses_smallest_member_as_root():
    roots = np.arange(7)
    union_components(roots, np.array([5, 3, 1, 6]), np.array([3, 4, 4, 2]))
    assert roots.tolist() == [0, 1, 2, 1, 1, 1, 2]


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((1000, 64)), 3, axis=0
    ) + 0.27 * rng.standard_normal((3000, 64))
    labels = (np.arange(3000) % 10 == 0).astype(int)
    (links, components), (true_links, true_components) = (
        search(spark, vectors, labels, IndexSettings(sample_rows=1000)),
        brute_force(vectors, labels),
    )
    assert true_links.sum() > 1500 and links.sum() >= 0.98 * true_links.sum()
    assert (links <= true_links).all() and (
        true_components[components] == true_components
    ).all()


def test_dense_cluster_split_across_tiles_counts_each_link_once(spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(16) + 0.05 * rng.standard_normal((150, 16))
    vectors = rng.permutation(
        np.concatenate(
            [cluster, cluster[:40], cluster[:5], rng.standard_normal((200, 16))]
        )
    )
    labels = np.arange(len(vectors)) % 2
    actual = search(
        spark, vectors, labels, IndexSettings(target_recall=1.0, block_rows=20)
    )
    assert np.array_equal(actual, brute_force(vectors, labels))


def collect_tiles(spark, cell_lists, num_cells, block_rows):
    rows = [(0, node, cells) for node, cells in enumerate(cell_lists)]
    indexed = spark.createDataFrame(rows, "label int, node long, cells array<int>")
    tiles = defaultdict(list)
    for row in tile_vectors(indexed, num_cells, block_rows).collect():
        tiles[row.zone, row.resident_block, row.visitor_block].append(row)
    return list(tiles.values())


def test_label_that_fits_one_block_is_not_replicated(spark):
    rng = np.random.default_rng(3)
    (tile,) = collect_tiles(
        spark,
        [rng.permutation(400)[:30].tolist() for _ in range(60)],
        400,
        block_rows=100,
    )
    assert sorted(row.node for row in tile) == list(range(60))


def test_each_query_candidate_pair_occurs_once_in_bounded_tiles(spark):
    rng = np.random.default_rng(4)
    cell_lists = [rng.permutation(400)[:3].tolist() for _ in range(400)] + [
        [7, 8, 399]
    ] * 200
    tiles = collect_tiles(spark, cell_lists, 400, block_rows=20)
    pair_counts = Counter(
        (query.node, candidate.node)
        for tile in tiles
        for query in tile
        for candidate in tile
        if query.visits and candidate.resides and candidate.cells[0] in query.cells
    )
    expected = [
        (query, candidate)
        for query in range(600)
        for candidate in range(600)
        if cell_lists[candidate][0] in cell_lists[query]
    ]
    assert pair_counts == Counter(expected) and max(map(len, tiles)) <= 70


def test_replicas_keep_only_primary_cell_and_target_zone_cells(spark):
    rng = np.random.default_rng(5)
    cell_lists = [rng.permutation(400)[:100].tolist() for _ in range(300)]
    actual = defaultdict(dict)
    for tile in collect_tiles(spark, cell_lists, 400, block_rows=20):
        for row in tile:
            actual[row.node][row.zone] = row.cells
    for node, (primary, *probes) in enumerate(cell_lists):
        zones = {cell // 20 for cell in probes}
        replica_cells = {
            zone: [primary, *sorted(cell for cell in probes if cell // 20 == zone)]
            for zone in zones
        }
        assert actual[node] == replica_cells | {primary // 20: [primary, *probes]}


def test_invalid_vectors_have_no_links(spark):
    linked = [(1, [1.0, 0.0], 7), (2, [1e300, 1e299], 7), (3, [1e-300], 7)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 0.0],
        [float("inf"), 0.0],
    ]
    isolated = [(10 + n, vector, 7) for n, vector in enumerate(invalid_vectors * 2)]
    isolated += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 8)]
    df = with_clashing_columns(
        spark.createDataFrame(
            [*linked, *linked, *isolated, (None, [1.0, 0.0], 7)], VECTORS_SCHEMA
        )
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((row[0], 0, row[0], True) for row in isolated),
    ]
    assert sorted(embedding_duplicate_groups(df).collect()) == expected


def test_empty_input_returns_no_groups(spark):
    assert (
        embedding_duplicate_groups(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_source):
    table = (
        spark.read.parquet(f"{small_source}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    links, components = brute_force(np.stack(table.embedding), table.label.to_numpy())
    actual = embedding_near_duplicates(spark, small_source).orderBy("vec_id").toPandas()
    assert (actual.n_links == links).all() and (
        actual.component_id == table.vec_id.to_numpy()[components]
    ).all()
