"""Tests for token files: lossless round trips, selective reads and checksums."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from cuadre.llm import tokens
from cuadre.llm.queries import END_ID, WORD_TOKENIZER, seekable_token_files
from cuadre.llm.seekable import CorruptTokenFileError, TokenFileReader, TokenFileWriter
from cuadre.llm.token_files import read_token_files, write_token_files
from cuadre.llm.tokens import DocumentEncoder, vocabulary_path
from cuadre.session import temporary_settings
from tests.llm.corpus import create_documents_df, make_dirty_rows, generate_sample_texts

TEXTS = dict(sorted(generate_sample_texts().items()))
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("token files"))
    with temporary_settings(spark, SMALL_BATCH_SETTINGS):
        documents_df = create_documents_df(
            spark, make_dirty_rows(generate_sample_texts())
        )
        write_token_files(
            documents_df,
            path,
            vocabulary_path(WORD_TOKENIZER),
            END_ID,
            frame_tokens=100,
            file_tokens=1000,
        )
    return path


def unpack_token_rows(df):
    return {
        row.doc_id: (row.start, np.frombuffer(row.ids, "<u2").tolist())
        for row in df.collect()
    }


def build_expected_layout(texts, tokenize):
    token_ids = [tokenize(texts[doc_id]) for doc_id in sorted(texts)]
    return dict(
        zip(sorted(texts), zip(accumulate(map(len, token_ids), initial=0), token_ids))
    )


def test_round_trip_preserves_token_ids_and_offsets(spark, folder, document_ids):
    assert unpack_token_rows(read_token_files(spark, folder)) == build_expected_layout(
        TEXTS, document_ids
    )


def test_standard_zstd_decoder_reads_token_ids_in_document_order(folder, document_ids):
    paths = sorted(Path(folder).glob("*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(map(Path.read_bytes, paths)), read_across_frames=True
    )
    assert len(paths) > 8
    assert np.frombuffer(stream.readall(), "<u2").tolist() == [
        i for text in TEXTS.values() for i in document_ids(text)
    ]


def test_read_returns_only_requested_documents(spark, folder, document_ids):
    selected_ids = list(TEXTS)[::4]
    requested_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*selected_ids, *selected_ids, None, 5000]],
        "doc_id long",
    )
    layout = build_expected_layout(TEXTS, document_ids)
    assert unpack_token_rows(read_token_files(spark, folder, requested_df)) == {
        doc_id: layout[doc_id] for doc_id in selected_ids
    }


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    documents_df = create_documents_df(spark, [(1, "one")])
    vocabulary = vocabulary_path(WORD_TOKENIZER)
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(
        b"half a file, made up for this test"
    )
    write_token_files(documents_df, str(tmp_path), vocabulary, end_id=70_000)
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4")[-1] == 70_000
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), vocabulary, END_ID)


def test_empty_table_round_trips(spark, output):
    write_token_files(
        create_documents_df(spark, []), output, vocabulary_path(WORD_TOKENIZER), END_ID
    )
    assert read_token_files(spark, output).collect() == []


def build_token_file() -> bytearray:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, frame_tokens=50)
    writer.append(
        np.arange(4),
        np.full(4, 50),
        np.random.default_rng(0).integers(0, 60_000, 200).astype("<u2"),
    )
    writer.finish()
    return bytearray(stream.getvalue())


def test_corrupt_frame_affects_only_its_documents():
    content = build_token_file()
    content[40] ^= 1  # Flip a bit to simulate corruption.
    reader = TokenFileReader(pa.BufferReader(content), "damaged")
    assert [len(reader.document(index)) for index in (1, 2, 3)] == [100] * 3
    with pytest.raises(
        CorruptTokenFileError, match="frame 0 of damaged fails its checksum"
    ):
        reader.document(0)


@pytest.mark.parametrize("part", [slice(0, -1), slice(1, None), slice(0, 0)])
def test_rejects_truncated_file(part):
    with pytest.raises(CorruptTokenFileError):
        TokenFileReader(pa.BufferReader(build_token_file()[part]), "incomplete")


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_do_not_change_token_ids(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    encoder = DocumentEncoder.load(spark, vocabulary_path(name), 2)
    reference = Tokenizer.from_file(vocabulary_path(name))
    for text in filter(None, TEXTS.values()):
        assert encoder.encode(pa.array([text]))[0].tolist() == [
            *reference.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_query_matches_reference_tokenizer(
    spark, small_source, small_texts, document_ids
):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, (start, ids) in build_expected_layout(
            small_texts, document_ids
        ).items()
    ]
    assert sorted(seekable_token_files(spark, small_source).collect()) == expected
