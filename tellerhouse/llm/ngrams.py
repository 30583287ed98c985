"""TF-IDF vectors of hashed character n-grams."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4
_SPACE = np.array([ord(" ")], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 18


class SparseVector(NamedTuple):
    """A sparse vector of unique feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


@cache
def _normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, normalized), np.uint32)


def has_letter(text: str) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text))


def to_normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased letters and marks, with one space before, between and after words."""
    code_points = _normalization_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    in_word = code_points != _SPACE
    return np.concatenate([_SPACE, code_points[1:][in_word[1:] | in_word[:-1]]])


def _ngram_features(code_points: np.ndarray, num_starts: int) -> np.ndarray:
    """Return the hashed feature index of each n-gram that starts within the first ``num_starts`` code points."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        features.append(hashes[:num_starts])
    return np.concatenate(features) >> np.uint32(32 - FEATURE_BITS)


def ngram_counts(code_points: np.ndarray) -> SparseVector:
    """Count the occurrences of each n-gram feature. Long inputs are processed in chunks to bound memory use."""
    if len(code_points) <= _CHARACTERS_AT_ONCE:
        return SparseVector(
            *np.unique(
                _ngram_features(code_points, len(code_points)), return_counts=True
            )
        )
    counts = np.zeros(NUM_FEATURES, np.int64)
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        counts += np.bincount(
            _ngram_features(chunk, _CHARACTERS_AT_ONCE), minlength=NUM_FEATURES
        )
    features = np.flatnonzero(counts)
    return SparseVector(features, counts[features])


def tf_idf(code_points: np.ndarray, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector, using sublinear (logarithmic) term frequencies."""
    features, counts = ngram_counts(code_points)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return SparseVector(features, weights / np.linalg.norm(weights))
