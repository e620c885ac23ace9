"""Minimal perfect hashing with hash-and-displace: n known keys map to exactly n slots, with one probe per lookup."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from propense.llm.texts import hash_strings, lengths_to_offsets, splitmix64

_SEED_BATCH_SIZE = 32


@dataclass(frozen=True)
class PerfectHash:
    """A key's hash selects a displacement: a rehash seed or, if negative, the bitwise complement of the key's slot."""

    displacements: np.ndarray

    @classmethod
    def of(cls, keys: list[bytes]) -> "PerfectHash":
        """Build the hash, placing the largest buckets while most slots are free and single-key buckets last."""
        hashes, num_slots = hash_strings(keys), len(keys)
        if not num_slots or len(np.unique(hashes)) < num_slots:
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        buckets = (hashes % num_slots).astype(np.intp)
        bucket_sizes = np.bincount(buckets, minlength=num_slots)
        hashes = hashes[np.argsort(buckets)]
        starts = lengths_to_offsets(bucket_sizes)
        displacements = np.zeros(num_slots, np.int64)
        is_occupied = np.zeros(num_slots, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            displacements[bucket], slots = _find_displacement_seed(
                hashes[starts[bucket] : starts[bucket + 1]], is_occupied
            )
            is_occupied[slots] = True
        displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        return cls(displacements)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys collide with known ones, so callers must check key equality."""
        hashes = hash_strings(keys)
        num_slots = len(self.displacements)
        displacements = self.displacements[hashes % num_slots]
        return np.where(
            displacements < 0,
            ~displacements,
            _hash_to_slots(hashes, displacements, num_slots),
        )


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, num_slots: int) -> np.ndarray:
    return (splitmix64(hashes + seeds.astype(np.uint64)) % num_slots).astype(np.int64)


def _find_displacement_seed(
    hashes: np.ndarray, is_occupied: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the first seed that maps the hashes to distinct free slots, along with those slots."""
    for base_seed in count(0, _SEED_BATCH_SIZE):
        slots = _hash_to_slots(
            hashes,
            np.arange(base_seed, base_seed + _SEED_BATCH_SIZE)[:, None],
            len(is_occupied),
        )
        for seed_offset in np.flatnonzero(~is_occupied[slots].any(axis=1)):
            if len(set(slots[seed_offset].tolist())) == len(hashes):
                return base_seed + seed_offset, slots[seed_offset]
