"""Queries that run each operator with its production settings on a full table from a source folder.

Each query returns a compact report of per-row counts, checksums and decisions for comparing runs. To get the texts,
ids or files themselves, call the operators directly.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.embedding_dedup import embedding_duplicate_groups
from cuadre.llm.inputs import read_corpus_table
from cuadre.llm.minhash import near_duplicate_groups
from cuadre.llm.packing import pack_documents
from cuadre.llm.pii import RECOGNIZERS, find_personal_data
from cuadre.llm.scratch import save
from cuadre.llm.sentence_pieces import decode_pieces, encode_pieces
from cuadre.llm.substring_dedup import deduplicate_bytes
from cuadre.llm.token_files import read_token_files, write_token_files
from cuadre.llm.tokens import vocabulary_path
from cuadre.llm.top_k import top_k_search
from cuadre.llm.toxicity import fit_toxicity_model, score_toxicity
from cuadre.llm.vectors import is_finite
from cuadre.llm.warc import parse_page_id, read_archives, write_archives
from cuadre.operators.joins import skew_join
from cuadre.sources.workspace import resolve_job_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def exact_top_k(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, with components quantized in steps of 1/64."""
    vectors = read_corpus_table(spark, source, "embeddings").filter(
        is_finite("embedding")
    )
    quantized = vectors.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    )
    return top_k_search(quantized.filter(F.col("vec_id") % 20 == 0), quantized, k=20)


def seekable_token_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, length and checksum."""
    folder = resolve_job_folder(spark, output, "token_files")
    write_token_files(
        read_corpus_table(spark, source, "documents"),
        folder,
        vocabulary_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", _ids_crc32("ids", "n_tokens")
    )


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.93."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, source, "embeddings"), min_cosine=0.93
    )


def minhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents connected by a similarity of at least 75% between their five-word shingle sets."""
    return near_duplicate_groups(read_corpus_table(spark, source, "documents"))


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write pages as WARC files and report the records read back. A revisit reports its original response's size."""
    folder = resolve_job_folder(spark, output, "archives")
    write_archives(
        read_corpus_table(spark, source, "pages"), folder, min_revisit_bytes=0
    )
    headers = F.col("headers")
    records = read_archives(spark, folder).filter(F.isnull("problem"))
    metadata = records.select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )
    metadata = save(metadata, "records")
    sizes = metadata.select(
        F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("response_bytes"),
    )
    resolved = skew_join(metadata, sizes, "refers_to")
    return resolved.withColumn(
        "payload_bytes", F.coalesce("response_bytes", "payload_bytes")
    ).drop("response_bytes")


def sentencepiece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each text, and report its token count and the digests of the token ids and decoded text."""
    model_file = vocabulary_path(PIECE_MODEL)
    decoded = decode_pieces(
        encode_pieces(read_corpus_table(spark, source, "documents"), model_file),
        model_file,
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report all PII spans in each text, with counts and a digest for the kinds that are always reported."""
    base_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.always_reported
    ]
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each text for toxicity with a model trained without the holdout labels."""
    documents = read_corpus_table(spark, source, "documents")
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, source, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def power_of_two_packing(spark: SparkSession, source: str) -> DataFrame:
    """Split the corpus into sequences of at most 4,096 tokens and report their layout and checksums."""
    return packed_sequences(read_corpus_table(spark, source, "documents")).drop("ids")


def packed_sequences(documents: DataFrame) -> DataFrame:
    """Return each document chunk with its checksum and `ids`. A chunk fills a whole sequence, so `offset` is 0."""
    sequences = pack_documents(
        documents, vocabulary_path(WORD_TOKENIZER), END_ID, max_length=4096
    )
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        _ids_crc32("ids", "length"),
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, reporting each text's removed bytes and the remainder's digest."""
    return deduplicate_bytes(
        read_corpus_table(spark, source, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _ids_crc32(ids_col: str, count_col: str) -> Column:
    """Compute the CRC-32 of packed token ids as little-endian 32-bit integers, regardless of their stored width."""

    @F.arrow_udf("long")
    def ids_crc32(packed: pa.Array, counts: pa.Array) -> pa.Array:
        rows = (
            np.frombuffer(data, f"<u{len(data) // n}")
            for data, n in zip(packed.to_pylist(), counts.to_pylist())
        )
        return pa.array([zlib.crc32(row.astype("<u4")) for row in rows], pa.int64())

    return ids_crc32(ids_col, count_col).alias("ids_crc32")
