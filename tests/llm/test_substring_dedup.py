"""Tests for Burrows-Wheeler transform (BWT) merging and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from cuadre.llm.bwt import merge, transform
from cuadre.llm.minimizers import anchor_runs
from cuadre.llm.queries import repeated_substrings
from cuadre.llm.substring_dedup import deduplicate_bytes, remove_repeats
from cuadre.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    make_dirty_rows,
    generate_sample_texts,
)
from tests.shuffles import get_max_shuffle_rows


def brute_force(texts, length):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return rows


def test_bwt_matches_known_example():
    bwt = transform([b"banana"])
    assert bwt.last_column == b"annb\xffaa" and bwt.whole_rows.tolist() == [4]


@pytest.mark.parametrize("depth", [1, 2, 7, 40])
def test_merge_sorts_suffixes_and_computes_lcp_array(depth):
    rng = random.Random(depth)
    shards = [
        [bytes(rng.choices(b"\0\0\0\xff", k=rng.randint(0, 30))) for _ in range(20)]
        for _ in range(3)
    ]
    suffixes = [
        string[offset:][:depth]
        for shard in shards
        for string in shard
        for offset in range(len(string) + 1)
    ]
    merged = merge([transform(shard) for shard in shards], depth)
    assert [suffixes[position] for position in merged.positions] == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]
    assert merged.common_prefixes.tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", bytes(range(256))], ids=len)
def test_interleaved_shards_match_full_bwt(alphabet):
    rng = random.Random(0)
    for _ in range(100):
        sizes = rng.choices(range(1, 5), k=rng.randint(1, 4))
        shards = [
            [bytes(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(size)]
            for size in sizes
        ]
        shard_bwts, full_bwt = list(map(transform, shards)), transform(
            [string for shard in shards for string in shard]
        )
        last_columns = np.concatenate([bwt.symbols() for bwt in shard_bwts])
        assert np.array_equal(
            last_columns[merge(shard_bwts, depth=21).interleave], full_bwt.symbols()
        )


def test_equal_windows_have_equal_anchors_and_runs_cover_all_windows():
    data, anchors, covered = bytes(random.Random(0).choices(b"aaab", k=100_000)), {}, 0
    for runs in anchor_runs(data, 12, 4):
        for anchor, start, window_count, _ in runs.T.tolist():
            assert start == covered
            covered += window_count
            assert all(
                anchors.setdefault(data[offset : offset + 12], anchor) == anchor
                for offset in range(start, covered)
            )
    assert covered == len(data) - 11


@pytest.mark.parametrize("settings", [{}, {"bucket_bytes": 3000, "crowded_runs": 5}])
def test_deduplicates_shared_passages_exact_copies_and_periodic_texts(spark, settings):
    rng = random.Random(0)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 12)
    injected = [
        generate_text(rng, 20)
        + passage[rng.randint(0, 60) :]
        + generate_text(rng, 9)
        + line
        + generate_text(rng, 20)
        for _ in range(30)
    ]
    injected += [
        "ab" * 200,
        "q" * 100,
        "w" * 101,
        line * 5,
        "1" + passage[:99] + "2",
        "🙂" * 26,
        "🙃" + "🙂" * 24 + "🙃",
    ]
    texts = dict(enumerate(injected, 2000)) | generate_sample_texts()
    result_df = deduplicate_bytes(
        create_documents_df(spark, make_dirty_rows(texts)), 100, **settings
    )
    assert sorted(result_df.collect()) == brute_force(texts, 100)


@pytest.mark.parametrize("length", [1, 13])
def test_deduplicates_repetitive_texts_over_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(0, 80))) for doc_id in range(60)
    }
    result_df = deduplicate_bytes(
        create_documents_df(spark, texts.items()),
        length,
        bucket_bytes=2000,
        crowded_runs=30,
    )
    assert sorted(result_df.collect()) == brute_force(texts, length)


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    documents_df = create_documents_df(
        spark,
        [
            (1, "abcdé"),
            (2, "-abcdè!"),
            (3, "abcdé"),
            (3, "abcdé"),
            (4, None),
            (None, "x"),
        ],
    )
    result_df = remove_repeats(documents_df, length=5)
    assert result_df.columns == documents_df.columns
    assert sorted(row[:3] for row in result_df.collect()) == [
        (doc_id, text, "spans")
        for doc_id, text in enumerate(["abcdé", "-!", "", None], 1)
    ]


def test_span_join_does_not_shuffle_texts_without_duplicates(spark):
    rng = random.Random(0)
    texts = {doc_id: rng.randbytes(60).hex() for doc_id in range(300)}
    texts[300] = texts[0]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = deduplicate_bytes(create_documents_df(spark, texts.items()))
        assert sorted(result_df.collect()) == brute_force(texts, 100)
    assert get_max_shuffle_rows(result_df) < 10


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_bytes(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_source, small_texts):
    assert sorted(repeated_substrings(spark, small_source).collect()) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(small_texts, 100)
    ]
