"""WARC round trips and salvage. The pages, and all damage to the archives, are made up for the tests."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre.llm.queries import warc_round_trip
from cuadre.llm.warc import read_archives, write_archives
from cuadre.llm.warc_records import Gap, Record, SalvageReader, format_record
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"first",
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08 inside",
    random.Random(0).randbytes(40_000),
    b"last",
]


def build_records(compress):
    headers = {"WARC-Type": "resource", "WARC-Date": "2020-01-01T00:00:00Z"}
    records = [
        (headers | {"WARC-Record-ID": f"<urn:{index}>"}, block)
        for index, block in enumerate(BLOCKS)
    ]
    return [format_record(*record, compress) for record in records]


def read_records_and_gaps(content, max_record_bytes=1 << 20):
    items = list(SalvageReader(pa.BufferReader(content), max_record_bytes))
    return [item.block for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, Gap)
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_corrupt_record_does_not_affect_other_records(compress):
    rng = random.Random(1)
    assert read_records_and_gaps(b"".join(build_records(compress))) == (BLOCKS, [])
    for _ in range(300):
        records = build_records(compress)
        corrupt_index = rng.randrange(len(BLOCKS))
        offset = rng.randrange(1, len(records[corrupt_index]) - 4)
        bit_flipped = (
            records[corrupt_index][:-5]
            + bytes([records[corrupt_index][-5] ^ 0x40])
            + records[corrupt_index][-4:]
        )
        records[corrupt_index] = rng.choice(
            [
                records[corrupt_index][:offset],
                records[corrupt_index][offset:],
                bit_flipped,
                rng.randbytes(offset),
            ]
        )
        blocks, gaps = read_records_and_gaps(b"".join(records))
        assert blocks == BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :]
        assert [gap[:2] for gap in gaps] == [
            list(pairwise(accumulate(map(len, records), initial=0)))[corrupt_index]
        ]


def test_wrong_content_length_does_not_drop_later_records():
    content = b"".join(build_records(False)).replace(
        b"Content-Length: 5\r", b"Content-Length: 500\r"
    )
    blocks, (gap,) = read_records_and_gaps(content)
    assert (
        blocks == BLOCKS[1:]
        and gap.problem == "record does not end at its stated length"
    )


def test_reads_single_member_gzip_archive():
    assert read_records_and_gaps(gzip.compress(b"".join(build_records(False)))) == (
        BLOCKS,
        [],
    )


@pytest.mark.parametrize("compress", [False, True])
def test_reports_oversized_record(compress):
    blocks, (gap,) = read_records_and_gaps(
        b"".join(build_records(compress)), max_record_bytes=10_000
    )
    assert len(blocks) == len(BLOCKS) - 1 and "max_record_bytes" in gap.problem


def test_reports_gaps_in_external_archives_as_rows(spark, tmp_path):
    first, *others = build_records(True)
    (tmp_path / "a crawl.warc.gz").write_bytes(first + b"junk" + b"".join(others))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    rows = read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.payload for row in rows if row.headers] == BLOCKS
    assert [(row.start, row.end, row.problem) for row in rows if row.problem] == [
        (len(first), len(first) + 4, "no version line")
    ]


def test_only_large_duplicate_payloads_become_revisit_records(spark, output):
    large_html = "<p>ñ\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [
        (1, "http://a.example/x y\r\nZ: 1", large_html),
        (2, None, large_html),
        (3, "", "<b>"),
        (4, "u", "<b>"),
        (5, "u", None),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[2], (None, "u", "x")], PAGES_SCHEMA)
    )
    write_archives(pages_df, output, min_revisit_bytes=4, compress=False, file_bytes=1)
    records_by_id = {
        row.headers["warc-record-id"]: row
        for row in read_archives(spark, output).collect()
    }
    assert {
        record_id: row.payload.decode() for record_id, row in records_by_id.items()
    } == {
        f"<urn:page:{page_id}>": html
        for page_id, html in enumerate(["", large_html, "<b>", "<b>", ""], 1)
    }
    assert len({row.file for row in records_by_id.values()}) == 5
    assert records_by_id["<urn:page:1>"].headers["warc-refers-to"] == "<urn:page:2>"
    assert (
        records_by_id["<urn:page:1>"].headers["warc-target-uri"]
        == "http://a.example/x%20y%0D%0AZ:%201"
    )


@pytest.mark.parametrize("htmls", [[], ["a", None, "é", "a", "", "b", "a"]])
def test_query_resolves_revisit_records(spark, tmp_path, htmls):
    columns = {
        "page_id": pa.array(range(-1, len(htmls) - 1), "int64"),
        "html": pa.array(htmls, "string"),
    }
    pq.write_table(
        pa.table(columns | {"url": columns["html"]}), tmp_path / "pages.parquet"
    )
    payloads = dict(enumerate(((html or "").encode() for html in htmls), -1))
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    assert sorted(warc_round_trip(spark, str(tmp_path)).collect()) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
