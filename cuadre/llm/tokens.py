"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cuadre.llm.arrays import flatten_list_array

REMEMBERED_BYTES = 32 << 20

_IDS_TYPE = pa.list_(pa.int32())
_SPACING_PROBE = " It's  a\ttest .\n\n12 34\r\nÉté ́x\x0b's\x0c<a> ! ? of the "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts without special tokens and appends `end_id` to each. Serializable for use in Spark tasks."""

    vocabulary: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> "DocumentEncoder":
        """Read the tokenizer file on the driver and broadcast it, so executors do not need a local copy."""
        return cls(
            spark.sparkContext.broadcast(
                Path(tokenizer_file).read_text(encoding="utf-8")
            ),
            end_id,
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids (little-endian uint16 if the vocabulary fits, else uint32) and each text's offset."""
        encoder = _get_word_encoder(self.vocabulary.value)
        ids, offsets = encoder.encode(texts)
        dtype = "<u2" if max(encoder.greatest_id, self.end_id) < 1 << 16 else "<u4"
        return np.insert(
            ids.astype(dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class _WordEncoder:
    """Wraps a tokenizer, caching token ids per word if the tokenizer discards whitespace between words."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        full_text_ids = self._tokenize([_SPACING_PROBE])
        per_word_ids = self._tokenize(_SPACING_PROBE.split())
        self.drops_spaces = full_text_ids.flatten().equals(per_word_ids.flatten())
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _IDS_TYPE)

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            encoding
            for start in range(0, len(texts), 1024)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + 1024], add_special_tokens=False
            )
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if not self.drops_spaces:
            return flatten_list_array(self._tokenize(texts.to_pylist()))
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = flatten_list_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        """Return each word's token ids, tokenizing and caching any cache misses.

        When the cache is full, the newer half is evicted, because frequent words tend to be seen first.
        """
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words, self.ids = (
            pa.concat_arrays([self.words, uncached_words]),
            pa.concat_arrays([self.ids, self._tokenize(uncached_words.to_pylist())]),
        )
        return self.ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_word_encoder(vocabulary: str) -> _WordEncoder:
    return _WordEncoder(vocabulary)
