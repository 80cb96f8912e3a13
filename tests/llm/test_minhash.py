"""Test MinHash near-duplicate detection against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cuadre.llm import minhash
from cuadre.llm.minhash import drop_near_duplicates, near_duplicate_groups
from cuadre.llm.queries import minhash_near_duplicates
from cuadre.llm.signatures import MinHashScheme
from cuadre.llm.sql import SHINGLE_COMPONENTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_dirty_rows,
)
from tests.llm.duck import run_duckdb_query


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force(texts):
    shingles, component = {n: shingle_set(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for a, b in combinations(texts, 2):
        if (
            component[a] != component[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                n: low if root == high else root for n, root in component.items()
            }
    return sorted((n, len(shingles[n]), component[n], n == component[n]) for n in texts)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("block_documents", [256, 8])
def test_matches_brute_force_on_borderline_clusters_chains_and_dirty_rows(
    spark, block_documents
):
    rng = random.Random(block_documents)
    base_text = generate_text(rng, 100)
    chain_words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 5000)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)]
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in [*range(0, 150, 10), *range(151, 300, 10)]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "two words",
        "words two",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = near_duplicate_groups(
        create_documents_df(spark, make_dirty_rows(texts)),
        block_documents=block_documents,
    )
    assert sorted(actual.collect()) == brute_force(texts)


def test_documents_that_only_share_a_passage_are_not_compared_pairwise(
    spark, monkeypatch
):
    rng = random.Random(0)
    tile_row_counts = []
    original_suspects = minhash._suspects
    passage = generate_text(rng, 64)
    texts = [f"{passage} {generate_text(rng, 25)}" for _ in range(300)]
    # The two documents with ten unique words each have a Jaccard similarity of exactly 75%.
    texts += [
        f"{passage} {generate_text(rng, num_words)}" for num_words in (10, 10, 11, 11)
    ]
    texts = dict(enumerate(texts))

    def spy_on_suspects(tiles, scheme):
        tile_row_counts.append(tiles.count())
        return original_suspects(tiles, scheme)

    monkeypatch.setattr(minhash, "_suspects", spy_on_suspects)
    actual = sorted(
        near_duplicate_groups(
            create_documents_df(spark, texts.items()), block_documents=4
        ).collect()
    )
    assert actual == brute_force(texts) and [
        row.doc_id for row in actual if not row.kept
    ] == [301]
    assert tile_row_counts[0] < 2 * len(texts)


def test_overlap_filter_keeps_documents_meeting_cross_component_threshold(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 64)
    suffix = generate_text(rng, 40)
    rows = [
        (1, 1, passage),
        (2, 2, f"{passage} {generate_text(rng, 20)}"),
        (3, 3, f"{passage} {generate_text(rng, 21)}"),
    ]
    rows += [(4, 4, f"{passage} {suffix}"), (5, 4, f"{passage} {suffix} more")]
    texts = spark.createDataFrame(rows, "doc_id long, component long, text string")
    assert sorted(minhash._find_high_overlap_ids(texts, MinHashScheme()).collect()) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "scheme",
    [MinHashScheme(), MinHashScheme(chunks=8, chunk_symbols=7, chunk_errors=2)],
)
def test_signatures_within_hamming_radius_always_share_a_key(scheme):
    rng = np.random.default_rng(0)
    round_robin = np.argsort(
        np.arange(scheme.symbols) % scheme.chunk_symbols, kind="stable"
    )
    for positions in [
        round_robin,
        *(rng.permutation(scheme.symbols) for _ in range(200)),
    ]:
        match_mask = ~np.isin(
            np.arange(scheme.symbols), positions[: scheme.radius]
        ).reshape(scheme.chunks, -1)
        assert any(
            match_mask[:, pattern].all(axis=1).any()
            for pattern in scheme.error_patterns
        )


def test_signature_distances_follow_binomial_distribution():
    rng = np.random.default_rng(0)
    scheme = MinHashScheme()
    distances = []
    for _ in range(2000):
        union = rng.integers(0, 2**64, 80, np.uint64)
        distances.append(
            np.count_nonzero(
                scheme.signature(union[:70]) != scheme.signature(union[10:])
            )
        )
    assert np.mean(distances) == pytest.approx(25, abs=0.5) and np.std(
        distances
    ) == pytest.approx(4.33, abs=0.3)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    documents = create_documents_df(
        spark, [(3, "a b"), (2, "A B"), (2, "A B"), (4, None), (5, None), (None, "c")]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (2, "A B"),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_tables):
    source = sample_tables("sf0.01")
    assert sorted(minhash_near_duplicates(spark, source).collect()) == run_duckdb_query(
        SHINGLE_COMPONENTS_SQL, source
    )
