"""Hashed word n-gram and skip-gram text features."""

import re
import string

import numpy as np
from xxhash import xxh3_64_intdigest

from cuadre.llm.arrays import run_start_mask

# Distances between the two words of a pair: 1 produces bigrams, larger values produce skip-grams.
PAIR_DISTANCES = (1, 2, 3)

_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_SEPARATORS = re.compile(r"[^\w\x00-\x7f]")
_PAIR_WEIGHTS = [
    np.uint64(xxh3_64_intdigest(b"word pair", distance) | 1)
    for distance in PAIR_DISTANCES
]


def text_features(text: str) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's lowercased words and word pairs. Pair hashes are odd."""
    normalized = (
        text.lower() if text.isascii() else _OTHER_SEPARATORS.sub(" ", text.lower())
    )
    words = np.fromiter(
        map(xxh3_64_intdigest, normalized.encode().translate(_PUNCTUATION).split()),
        np.uint64,
    )
    pairs = [
        (words[:-offset] * weight + words[offset:]) | 1
        for offset, weight in zip(PAIR_DISTANCES, _PAIR_WEIGHTS)
    ]
    features = np.sort(np.concatenate([words >> 1 << 1, *pairs]).view(np.int64))
    return features[run_start_mask(features)]


def is_pair(features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the features that represent word pairs rather than single words."""
    return features & 1 == 1
