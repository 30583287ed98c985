"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tellerhouse.llm.arrays import mix64

_FRACTION_BITS = 40
_PERMUTATION_CELLS = 1 << 22
_EMPTY_SLOT = np.iinfo(np.int64).max


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text on ASCII whitespace, lowercasing only A-Z."""
    return text.lower().split()


def shingle_set(words: list[bytes], shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``shingle_size`` words. Shorter input gives one shingle, and empty input none."""
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in :func:`shingle_set`."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for shift in range(1, min(shingle_size, len(words))):
        hashes = mix64(hashes[:-1]) + word_hashes[shift:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def super_min_hash(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature per set of hashes. Two sets match in a slot with probability equal to their Jaccard index.

    Each element draws a random permutation of the slots, and hashes to each slot's rank plus a random fraction.
    Each slot keeps its minimum value. An element has rank 0 in only one slot, so the slots are distributed more evenly
    over the elements than with independent hashes, which lowers the variance.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    batch_size = max(_PERMUTATION_CELLS // num_slots, 1)
    for start in range(0, len(elements), batch_size):
        _update_signatures(
            signatures,
            elements[start : start + batch_size],
            set_ids[start : start + batch_size],
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place, one Fisher-Yates step per rank. Skip a set once no later rank can lower its slots."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * num_slots
    active_sets = np.unique(set_ids)
    for rank, salt in enumerate(mix64(np.arange(1, num_slots + 1, dtype=np.uint64))):
        hashes = mix64(elements ^ salt).view(np.int64)
        fraction = hashes & (1 << _FRACTION_BITS) - 1
        choice = hashes >> _FRACTION_BITS & (1 << 64 - _FRACTION_BITS) - 1
        swap_indices = (
            perm_offsets + rank + (choice * (num_slots - rank) >> 64 - _FRACTION_BITS)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slots,
            rank << _FRACTION_BITS | fraction,
        )

        can_improve = signatures[active_sets].max(axis=1) >> _FRACTION_BITS > rank
        if not can_improve.any():
            return
        if not can_improve.all():
            active_sets = active_sets[can_improve]
            is_active = np.isin(set_ids, active_sets)
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            perm_offsets = perm_offsets[is_active]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split signatures into ``num_bands`` equal LSH bands and hash each to a 64-bit key, seeded by its band index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for slot in np.moveaxis(
        signatures.view(np.uint64).reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys) ^ slot
    return keys.view(np.int64)
