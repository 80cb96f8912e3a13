"""Test that power-of-two packing assigns every token to exactly one sequence."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from cuadre.llm.packing import split_into_binary_pieces, pack_documents
from cuadre.llm.queries import END_ID, WORD_TOKENIZER, power_of_two_packing
from cuadre.llm.tokens import vocabulary_path
from tests.llm.corpus import create_documents_df, make_dirty_rows, generate_sample_texts


def test_splits_into_max_length_pieces_then_powers_of_two():
    doc_indices, lengths = split_into_binary_pieces(np.array([1, 8, 23]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 2),
        (2, 1),
    ]


def test_sequences_are_bucketed_by_length_and_reconstruct_documents(
    spark, document_ids
):
    texts = generate_sample_texts()
    rows = pack_documents(
        create_documents_df(spark, make_dirty_rows(texts)),
        vocabulary_path(WORD_TOKENIZER),
        END_ID,
        256,
    ).collect()
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert rows == sorted(rows, key=lambda row: (-row.length, row.doc_id, row.start))
    reconstructed = defaultdict(list)
    for row in rows:
        assert (
            row.length.bit_count() == 1
            and row.length <= 256
            and len(row.ids) == 2 * row.length
        )
        assert row.start == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += np.frombuffer(row.ids, "<u2").tolist()
    assert reconstructed == {
        doc_id: document_ids(text) for doc_id, text in texts.items()
    }
    assert all(row.doc_tokens == len(reconstructed[row.doc_id]) for row in rows)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), vocabulary_path(WORD_TOKENIZER), END_ID
        ).collect()
        == []
    )


def test_rejects_non_power_of_two_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []),
            vocabulary_path(WORD_TOKENIZER),
            END_ID,
            1000,
        )


def test_query_returns_checksum_for_each_piece(
    spark, small_source, small_texts, document_ids
):
    token_ids = {
        doc_id: np.array(document_ids(text), "<u4")
        for doc_id, text in small_texts.items()
    }
    rows = power_of_two_packing(spark, small_source).collect()
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert {row.offset for row in rows} == {0}
