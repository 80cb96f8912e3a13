"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", WWW 2010)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

_SHINGLE_BATCH_SIZE = 2048


def _generate_odd_hashes(salt: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(salt.encode(), seed) | 1 for seed in range(count)], np.uint64
    )


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and signature layout for near-duplicate detection.

    A signature has `chunks` chunks of `chunk_symbols` symbols, each 16 bits of one MinHash value. By the pigeonhole
    principle, two signatures within Hamming distance `radius` have a chunk with at most `chunk_errors` mismatches.

    With the defaults, documents with exactly 75% Jaccard similarity differ in 25 of 100 symbols on average. The radius
    is 39, and candidate pairs that the index finds beyond it are still verified up to `max_distance`. The false
    negative rate is about 1 in 10^7 at the threshold, and far lower for more similar pairs. Retune the signature
    layout when you change `min_percent`.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1
    max_distance: int = 49

    def __post_init__(self) -> None:
        if self.chunk_errors >= self.chunk_symbols or self.max_distance < self.radius:
            raise ValueError(
                "a chunk needs more symbols than errors, and max_distance must reach the radius"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share an index key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def error_patterns(self) -> list[tuple[int, ...]]:
        """The positions in a chunk that must match, for each combination of allowed mismatches."""
        return list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )

    @cached_property
    def _key_places(self) -> np.ndarray:
        chunk_starts = np.arange(0, self.symbols, self.chunk_symbols)[:, None, None]
        return (chunk_starts + np.array(self.error_patterns)).reshape(
            self.chunks * len(self.error_patterns), -1
        )

    @cached_property
    def _word_weights(self) -> np.ndarray:
        return _generate_odd_hashes("word place", self.shingle_words)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return _generate_odd_hashes("permutation", self.symbols).astype(np.uint32)[
            :, None
        ]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        num_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        weights = self._word_weights[: len(word_hashes)]
        hashes = np.sort(
            sum(
                word_hashes[i : i + num_shingles] * weight
                for i, weight in enumerate(weights)
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return 16 bits of the minimum hash under each permutation, or zeros for an empty set."""
        values = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(
            self.symbols, np.iinfo(np.uint32).max if len(values) else 0, np.uint32
        )
        for i in range(0, len(values), _SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (self._permutations * values[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1),
            )
        return (min_hashes >> 1).astype(np.int16)

    def may_link(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of the (left, right) pairs that pass the Hamming distance and set size filters."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        if distances.size < 1024:
            distances += (signatures[left, None] != signatures[right]).sum(
                axis=2, dtype=np.uint16
            )
        else:
            for left_symbols, right_symbols in zip(
                signatures[left].T.copy(), signatures[right].T.copy()
            ):
                distances += left_symbols[:, None] != right_symbols
        min_size = np.minimum.outer(sizes[left], sizes[right])
        max_size = np.maximum.outer(sizes[left], sizes[right])
        return (distances <= self.max_distance) & (
            100 * min_size >= self.min_percent * max_size
        )

    def first_shared_slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching (chunk, error pattern) slot for pairs of signatures that share an index key."""
        return (left == right)[:, self._key_places].all(axis=2).argmax(axis=1)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two non-empty shingle sets is at least `min_percent`."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )
