"""Tests for top-k search against a brute-force reference."""

import random

import pytest

from cuadre.llm.queries import exact_top_k
from cuadre.llm.sql import TOP_INNER_PRODUCTS_SQL
from cuadre.llm.top_k import top_k_search
from tests.llm.corpus import make_dirty_rows, with_clashing_columns
from tests.llm.duck import run_duckdb_query


def brute_force(vectors, query_ids, k, exclude_self=True):
    def get_top_k(query_id):
        candidate_ids = (
            vec_id for vec_id in vectors if vec_id != query_id or not exclude_self
        )
        return sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )[:k]

    return sorted(
        (q, rank, vec_id, -score)
        for q in query_ids
        for rank, (score, vec_id) in enumerate(get_top_k(q), 1)
    )


def test_tie_breaking_is_consistent_across_tiles_and_merge_levels(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.randint(-1, 1) for _ in range(4)] for vec_id in range(-30, 120)
    } | {200: [1], 201: []}
    df = spark.createDataFrame(
        make_dirty_rows(vectors) + [(300, None), (303, [1, None])],
        "vec_id long, embedding array<int>",
    )
    df = with_clashing_columns(df)
    result_df = top_k_search(
        df.filter("vec_id % 3 = 0"), df, k=7, tile_rows=16, fan_in=3
    )
    assert sorted(result_df.collect()) == brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 3 == 0], 7
    )


def test_returns_all_finite_candidates_when_fewer_than_k(spark):
    vectors = {1: [0.5, 2.0], 2: [-1.0, 0.25], 3: [0.0, 0.0]}
    non_finite_rows = [(4, [float("nan"), 1.0]), (5, [1.0, float("-inf")])]
    df = spark.createDataFrame(
        [*vectors.items(), *non_finite_rows], "vec_id long, embedding array<float>"
    )
    result_df = top_k_search(df, df, 20, exclude_self=False)
    assert sorted(result_df.collect()) == brute_force(vectors, vectors, 20, False)
    assert (
        top_k_search(df, df.limit(0), 20).collect()
        == top_k_search(df.limit(0), df, 20).collect()
        == []
    )


def test_large_integer_scores_are_exact_and_clamped_to_long_range(spark):
    vectors = {1: [2**30 + 1, 1], 2: [2**30 + 1, 2], 3: [2**62, 0], 4: [-(2**62), 0]}
    df = spark.createDataFrame(vectors.items(), "vec_id long, embedding array<long>")
    result_df = top_k_search(df.filter("vec_id = 1"), df, 3).orderBy("rank")
    assert [row.score for row in result_df.collect()] == [
        2**63 - 1,
        (2**30 + 1) ** 2 + 2,
        -(2**63),
    ]


def test_single_tile_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    vectors = {vec_id: [vec_id] for vec_id in range(1, 6)}
    df = spark.createDataFrame(vectors.items(), "vec_id long, embedding array<int>")
    assert sorted(top_k_search(df, df, 2).collect()) == brute_force(vectors, vectors, 2)


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="k must be"):
        top_k_search(spark.range(0), spark.range(0), 0)


def test_query_matches_sql(spark, sample_tables):
    source = sample_tables("sf0.1")
    assert sorted(exact_top_k(spark, source).collect()) == run_duckdb_query(
        TOP_INNER_PRODUCTS_SQL, source
    )
