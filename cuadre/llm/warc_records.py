"""Serialize WARC records and recover valid records from potentially corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_CANDIDATE = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER_END = re.compile(re.escape(BLANK_LINE))
_FIELD = re.compile(r"([\w.-]+):[ \t]*(.*)", re.DOTALL)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_MARKER_LENGTH = len(b"WARC/1.1\r\n")
_STEP_BYTES = 1 << 14
_WINDOW_BYTES = 1 << 20


class Record(NamedTuple):
    """A valid record and the byte range that it, or its gzip member, occupies in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A quarantined byte range and the validation error at its start offset."""

    start: int
    end: int
    problem: str


class _InvalidRecordError(Exception):
    """Raised when no valid record starts at the current offset."""


def base32_sha1(digest: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def format_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding its length and block digest. A compressed record is its own gzip member."""
    fields = {
        **headers,
        "WARC-Block-Digest": base32_sha1(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, level=3, wbits=31) if compress else record


class SalvageReader:
    """Iterate over a file's records and gaps, which together cover the entire file.

    Each record is validated for its gzip checksum, version line, header syntax, declared length, trailing blank line
    and block digest, if present. After a failure, the reader resynchronizes by trying each subsequent gzip header or
    version line. Reads are buffered, so memory usage scales with the largest record rather than the file size.
    """

    def __init__(self, file: pa.NativeFile, max_record_bytes: int) -> None:
        self.file = file
        self.size = file.size()
        self.max_record_bytes = max_record_bytes
        self.window_at, self.window = 0, b""

    def __iter__(self) -> Iterator[Record | Gap]:
        position, gap = 0, None
        while position < self.size:
            try:
                items = (
                    self._member(position)
                    if self._read(position, 3) == GZIP_MAGIC
                    else [self._record(position)]
                )
            except _InvalidRecordError as error:
                gap = gap or Gap(position, self.size, str(error))
                position = self._find(_RECORD_START_CANDIDATE, position + 1)
                continue
            if gap:
                yield gap._replace(end=position)
            yield from items
            position, gap = items[-1].end, None
        if gap:
            yield gap

    def _read(self, start: int, size: int) -> bytes:
        end = min(start + size, self.size)
        if start < self.window_at or end > self.window_at + len(self.window):
            self.window_at, self.window = start, self.file.read_at(
                min(max(size, _WINDOW_BYTES), self.size - start), start
            )
        return self.window[start - self.window_at : end - self.window_at]

    def _find(self, pattern: re.Pattern, start: int) -> int:
        """Return the offset of the next match, or the file size if there is none."""
        for position in range(start, self.size, _STEP_BYTES):
            if match := pattern.search(
                self._read(position, _STEP_BYTES + _MAX_MARKER_LENGTH)
            ):
                return position + match.start()
        return self.size

    def _member(self, start: int) -> list[Record | Gap]:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = start
        while not decompressor.eof:
            if position == self.size:
                raise _InvalidRecordError("gzip member is cut short")
            chunk = self._read(position, _STEP_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise _InvalidRecordError("gzip member is damaged") from error
            if len(content) > self.max_record_bytes:
                raise _InvalidRecordError("gzip member exceeds max_record_bytes")
        if not _VERSION_LINE.match(content):
            raise _InvalidRecordError("gzip member holds no record")
        end = position - len(decompressor.unused_data)
        member_reader = SalvageReader(pa.BufferReader(content), self.max_record_bytes)
        return [item._replace(start=start, end=end) for item in member_reader]

    def _record(self, start: int) -> Record:
        if not _VERSION_LINE.match(self._read(start, _MAX_MARKER_LENGTH)):
            raise _InvalidRecordError("no version line")
        header_end = self._find(_HEADER_END, start)
        if header_end - start > self.max_record_bytes:
            raise _InvalidRecordError("header exceeds max_record_bytes")
        headers = _parse_fields(self._read(start, header_end - start))
        block_start = header_end + len(BLANK_LINE)
        length = int(headers["content-length"])
        end = block_start + length + len(BLANK_LINE)
        if (
            end > self.size
            or self._read(block_start + length, len(BLANK_LINE)) != BLANK_LINE
        ):
            raise _InvalidRecordError("record does not end at its stated length")
        if length > self.max_record_bytes:
            raise _InvalidRecordError("record exceeds max_record_bytes")
        block = self._read(block_start, length)
        _check_digest(headers.get("warc-block-digest", ""), block)
        return Record(start, end, headers, block)


def _parse_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the version line into a dict keyed by lowercase name."""
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        field = _FIELD.fullmatch(line)
        if not field:
            raise _InvalidRecordError("malformed header line")
        name = field[1].lower()
        if name in headers and name in _REQUIRED_FIELDS:
            raise _InvalidRecordError("header runs into another record")
        headers[name] = field[2].rstrip()
    if not all(map(headers.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _InvalidRecordError("a required field is missing or malformed")
    return headers


def _check_digest(expected_digest: str, block: bytes) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _InvalidRecordError("block digest differs")
