"""Read and write web pages as WARC archives, with payload deduplication and recovery from corrupt archives."""

import logging
import string
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import storage
from cuadre.llm.inputs import deduplicate_by_id
from cuadre.llm.warc_records import (
    Gap,
    Record,
    SalvageReader,
    base32_sha1,
    format_record,
)
from cuadre.llm.workers import BATCH_BYTES, Batches, Columns, map_partitions
from cuadre.operators.joins import skew_join
from cuadre.sources import files
from cuadre.sources.workspace import eager_shuffle_cleanup

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    compress: bool = True,
    file_bytes: int = 256 << 20,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a folder with no existing archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is written as a
    response and the rest as revisits that refer to it. The payload is the UTF-8 encoded HTML, or empty if null. A
    missing URL defaults to `about:blank`, and whitespace in URLs is percent-encoded. Rows with a null id are dropped
    and the rest are deduplicated by id. Empty input produces only an empty manifest.
    """
    spark = pages.sparkSession
    uri = storage.qualify_path(spark, folder)
    payloads = (
        deduplicate_by_id(pages, "page_id", "html", "url")
        .select(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("sha1", F.unhex(F.sha1("payload")))
    )
    responses = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_files(batches: Batches) -> Iterator[Columns]:
        records = (
            _format_page_record(page, captured_at, compress)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            file_name, stream = storage.create_file(
                uri, "pages", ".warc.gz" if compress else ".warc"
            )
            num_records = num_bytes = 0
            with stream:
                for record in chain([first_record], records):
                    num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                        record
                    )
                    if num_bytes >= file_bytes:
                        break
            yield [file_name], [num_records], [num_bytes]

    schema = "file string, n_records long, n_bytes long"
    manifest = map_partitions(
        skew_join(payloads, responses, "sha1"), write_files, schema
    )
    with eager_shuffle_cleanup(spark):
        manifest.write.parquet(f"{folder}/{storage.MANIFEST}")


def _format_page_record(page: dict, captured_at: str, compress: bool) -> bytes:
    is_response = page["response_id"] in (None, page["page_id"])
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": base32_sha1(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_response:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<urn:page:{page['response_id']}>",
        }
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        headers,
        http_template % len(page["payload"])
        + (page["payload"] if is_response else b""),
        compress,
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by `write_archives`; return null for any other id."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all valid records and quarantined byte ranges (gaps) from a folder's plain or gzipped archives.

    Reads the files listed in the manifest or, without one, all `*.warc` and `*.warc.gz` files recursively. Each row
    has a `file` and a byte range from `start` to `end`. Records have `headers`, keyed by lowercase name, and a
    `payload`. Gaps have a `problem` instead and are also logged. Corrupt data never fails the job, and a record too
    large for a Spark row (`max_record_bytes`) is reported as a gap. Empty files produce no rows.
    """
    if files.exists(spark, f"{folder}/{storage.MANIFEST}"):
        file_uri = F.concat(F.lit(storage.qualify_path(spark, folder) + "/"), "file")
        listing = spark.read.parquet(f"{folder}/{storage.MANIFEST}").select(
            file_uri.alias("file")
        )
    else:
        archive_files = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        listing = archive_files.select(F.col("_metadata.file_path").alias("file"))

    def read_files(batches: Batches) -> Iterator[Columns]:
        for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with storage.open_file(uri) as file:
                yield from _batch_archive_items(
                    uri, iter(SalvageReader(file, max_record_bytes))
                )

    schema = "file string, start long, end long, headers map<string, string>, payload binary, problem string"
    return map_partitions(storage.repartition_by_file(listing), read_files, schema)


def _batch_archive_items(uri: str, items: Iterator[Record | Gap]) -> Iterator[Columns]:
    for first_item in items:
        rows, num_bytes = [], 0
        for item in chain([first_item], items):
            if isinstance(item, Gap):
                _log.warning(
                    "quarantined bytes %d to %d of %s: %s",
                    item.start,
                    item.end,
                    uri,
                    item.problem,
                )
                rows.append((uri, item.start, item.end, None, None, item.problem))
            else:
                rows.append(
                    (uri, item.start, item.end, item.headers, item.payload, None)
                )
                num_bytes += len(item.block)
            num_bytes += item.end - item.start
            if num_bytes >= BATCH_BYTES:
                break
        yield list(zip(*rows))
