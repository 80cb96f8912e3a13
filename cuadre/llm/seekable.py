"""Reader and writer for a single token file in the Zstandard seekable format.

    frame ... frame | document index | seek table

Each frame independently compresses a fixed number of little-endian token ids. The index lists every document's id
and length. The seek table stores each frame's sizes and the low 32 bits of its content's XXH64. Both are skippable
frames, so `zstd -d` outputs only the token ids.
"""

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from cuadre.llm.arrays import lengths_to_offsets

# Magic numbers and the checksum flag of the seekable format, and the skippable frame type chosen for the index.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
INDEX_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptTokenFileError(ValueError):
    """Raised when a token file fails an integrity check."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to a stream, buffering less than one frame of token ids."""

    def __init__(self, stream: pa.NativeFile, frame_tokens: int) -> None:
        self.stream = stream
        self.frame_tokens = frame_tokens
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.entries: list[bytes] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.pending = np.empty(0, "<u2")
        self.n_tokens = 0

    def append(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, which must be in ascending id order. `token_ids` holds their concatenated tokens."""
        self.doc_ids += doc_ids.tolist()
        self.lengths += lengths.tolist()
        self.n_tokens += len(token_ids)
        self.pending = np.concatenate([self.pending, token_ids], dtype=token_ids.dtype)
        while len(self.pending) >= self.frame_tokens:
            self._write_frame()

    def finish(self) -> None:
        """Write the last frame, the document index and the seek table."""
        if len(self.pending):
            self._write_frame()
        index_values = np.array(
            [self.pending.itemsize, *self.doc_ids, *self.lengths], "<i8"
        )
        index = zstandard.ZstdCompressor(write_checksum=True).compress(
            index_values.tobytes()
        )
        self._write(_SKIPPABLE_HEADER.pack(INDEX_MAGIC, len(index)) + index, b"")
        seek_table = b"".join(self.entries) + _FOOTER.pack(
            len(self.entries), WITH_CHECKSUMS, FOOTER_MAGIC
        )
        self.stream.write(
            _SKIPPABLE_HEADER.pack(SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self) -> None:
        content, self.pending = (
            self.pending[: self.frame_tokens].tobytes(),
            self.pending[self.frame_tokens :],
        )
        self._write(self.compressor.compress(content), content)

    def _write(self, frame: bytes, content: bytes) -> None:
        self.stream.write(frame)
        self.entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Reads individual documents, decompressing and verifying only the frames that contain them."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file, self.name = file, name
        self.decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, content_sizes, self.checksums = self._seek_table().T
        self.stored_at = lengths_to_offsets(compressed_sizes)
        self.content_at = lengths_to_offsets(content_sizes)
        index = np.frombuffer(
            self._decompress(len(content_sizes) - 1, _SKIPPABLE_HEADER.size), "<i8"
        )
        self.id_bytes = int(index[0])
        self.doc_ids, self.lengths = index[1:].reshape(2, -1)
        self.starts = lengths_to_offsets(self.lengths)
        self._frame = lru_cache(maxsize=1)(self._checked_frame)

    def document(self, doc_index: int) -> bytes:
        """Return the packed token ids of the document at position `doc_index` in `doc_ids`."""
        start, end = self.starts[doc_index : doc_index + 2] * self.id_bytes
        first_frame, last_frame = (
            self.content_at.searchsorted([start, end - 1], side="right") - 1
        )
        return b"".join(
            self._frame(frame)[
                max(start - self.content_at[frame], 0) : end - self.content_at[frame]
            ]
            for frame in range(first_frame, last_frame + 1)
        )

    def _tail(self, size: int) -> bytes:
        if size > self.file.size():
            raise CorruptTokenFileError(f"{self.name} is too short for its seek table")
        return self.file.read_at(size, self.file.size() - size)

    def _seek_table(self) -> np.ndarray:
        num_frames, flags, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if (flags, magic) != (WITH_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptTokenFileError(f"{self.name} does not end in a seek table")
        seek_table = self._tail(
            _SKIPPABLE_HEADER.size + num_frames * _ENTRY.size + _FOOTER.size
        )
        entries = np.frombuffer(
            seek_table[_SKIPPABLE_HEADER.size : -_FOOTER.size], "<u4"
        ).reshape(-1, 3)
        if entries[:, 0].sum() + len(seek_table) != self.file.size():
            raise CorruptTokenFileError(
                f"the seek table of {self.name} does not match its size"
            )
        return entries

    def _decompress(self, frame: int, skip_bytes: int = 0) -> bytes:
        start = int(self.stored_at[frame]) + skip_bytes
        end = int(self.stored_at[frame + 1])
        try:
            return self.decompressor.decompressobj().decompress(
                self.file.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame} of {self.name} cannot be decompressed"
            ) from error

    def _checked_frame(self, frame: int) -> bytes:
        content = self._decompress(frame)
        if _checksum(content) != self.checksums[frame]:
            raise CorruptTokenFileError(
                f"frame {frame} of {self.name} fails its checksum"
            )
        return content
