"""Word shingle sets and their fast similarity sketches (Dahlgaard et al., FOCS 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linemill.llm.workers import iter_chunks, split_words

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The low bits of a hash select the bin. The stored value drops them and prepends the round number.
_BIN_BITS = 20
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the LSH parameters used to find candidate pairs.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, with A to Z
    lower-cased. A shorter text has a single shingle of all its words, and a text without words has
    an empty set. Two sets are similar if their Jaccard similarity is at least ``threshold``.

    A pair with similarity ``j`` shares no band with a probability of about
    ``(1 - j ** band_width) ** bands``: 3 in 100 million at the default threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 64
    band_width: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    def is_reached(self, intersection, union):
        """Check set sizes against the threshold without rounding. Also accepts arrays or columns."""
        return (
            intersection * self._fraction.denominator
            >= union * self._fraction.numerator
        )

    def confirms(self, text: str, other: str) -> bool:
        """Check whether two texts are similar by comparing exact shingles rather than hashes."""
        left = self._shingles(text)
        right = self._shingles(other)
        intersection = len(left & right)
        return intersection > 0 and self.is_reached(
            intersection, len(left) + len(right) - intersection
        )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        for chunk in iter_chunks(texts):
            words = split_words(pc.ascii_lower(chunk))
            vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
                words.codes
            ]
            for start, stop in pairwise(words.bounds.tolist()):
                yield _distinct_shingles(hashes[start:stop], self.shingle_words)

    def buckets(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of a set's sketch. An empty set has no buckets."""
        if not len(shingle_hashes):
            return np.empty(0, np.int64)
        coordinates = _mix64(
            compute_sketch(shingle_hashes, self.bands * self.band_width)
        )
        return (
            coordinates.reshape(self.bands, self.band_width).sum(axis=1).view(np.int64)
        )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def compute_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set.

    Two sketches match in a coordinate with probability equal to the sets' Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from its
    earliest round. Rounds from ``size`` on target one bin each, so all bins are filled after
    ``2 * size`` rounds. Later rounds cannot change a filled bin, so the loop exits after about
    ``size * log(size)`` hashes, or after one round for a large set.
    """
    bins = np.full(size, _EMPTY_BIN)
    rounds_per_batch = -(-size * size.bit_length() // (2 * len(elements)))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = _mix64(elements + rounds * _GOLDEN_GAMMA)
        bin_indices = (hashes & ((1 << _BIN_BITS) - 1)) * size >> _BIN_BITS
        if start + rounds_per_batch > size:
            bin_indices = np.where(rounds < size, bin_indices, rounds - size)
        values = rounds << (64 - _BIN_BITS) | hashes >> _BIN_BITS
        np.minimum.at(bins, bin_indices.ravel().view(np.int64), values.ravel())
        if bins.max() < _EMPTY_BIN:
            break
    return bins


def _distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingles = shingles[:-1] * _GOLDEN_GAMMA + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31
