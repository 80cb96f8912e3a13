"""Tests that chunked encoding matches the sentencepiece library's output on full texts."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from cuadre.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from cuadre.llm.sentence_pieces import decode_pieces, encode_pieces
from cuadre.llm.tokens import vocabulary_path
from cuadre.session import temporary_settings
from tests.llm.corpus import create_documents_df, make_dirty_rows, generate_sample_texts


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("table_rows", [0, 50, 100_000])
def test_round_trip_matches_sentencepiece_for_any_lookup_table_size(
    spark, model_file, library, table_rows
):
    rng = random.Random(0)
    whitespace_texts = (
        "".join(rng.choices([" ", " " * 7, "▁", "\n", "a", "the", "é", "🙂"], k=12))
        for _ in range(300)
    )
    texts = dict(enumerate(whitespace_texts, 2000)) | generate_sample_texts()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        decoded_df = decode_pieces(
            encode_pieces(
                create_documents_df(spark, make_dirty_rows(texts)),
                model_file,
                table_rows,
            ),
            model_file,
        )
        actual = sorted(decoded_df.collect())
    expected_ids = {
        doc_id: library.encode(text or "") for doc_id, text in sorted(texts.items())
    }
    assert actual == [
        (doc_id, ids, library.decode(ids) if ids else "")
        for doc_id, ids in expected_ids.items()
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_input_without_chunks(spark, model_file, rows):
    assert sorted(
        encode_pieces(create_documents_df(spark, rows), model_file).collect()
    ) == [(row[0], []) for row in rows]


def test_decode_ignores_null_token_ids(spark, model_file, library):
    encoded_df = spark.createDataFrame(
        [(None,), ([None, *library.encode("hola")],)], "ids array<int>"
    )
    assert [row.text for row in decode_pieces(encoded_df, model_file).collect()] == [
        "",
        "hola",
    ]


def test_query_hashes_token_ids_and_decoded_text(
    spark, small_source, small_texts, library
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_ids = {
        doc_id: library.encode(text) for doc_id, text in sorted(small_texts.items())
    }
    assert sorted(sentencepiece_round_trip(spark, small_source).collect()) == [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in expected_ids.items()
    ]
