"""Learned 64-bit binary codes and exact Hamming range search within a shard, using multi-index hashing.

A code holds the sign bits of a vector after a learned rotation (Gong and Lazebnik, CVPR 2011). Codes are split into m
substrings, each with its own hash table. Two codes within radius r differ by at most r // m bits in some substring,
so probing every table to that distance finds all matches (Norouzi, Punjani and Fleet, CVPR 2012).
"""

from dataclasses import dataclass

import numpy as np

CODE_BITS = 64

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, seed: int = 0) -> "BinaryCoder":
        """Fit by iterative quantization (ITQ): alternately binarize and solve for the rotation with the lowest error."""
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        cross_covariance = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vh
            cross_covariance = centred.T @ np.sign(centred @ rotation)
        return cls(centre, rotation)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits((unit_vectors - self.centre) @ self.rotation > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )

    def flip_chance(self, unit_vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Estimate the bit-flip probability for a neighbour at each given cosine, from the angle after centring."""
        half_chord = np.sqrt(np.maximum(1 - cosines, 0) / 2)
        distance = np.maximum(np.linalg.norm(unit_vectors - self.centre, axis=1), 1e-12)
        return 2 * np.arcsin(np.minimum(half_chord / distance, 1)) / np.pi


class MultiIndex:
    """Multi-index hash tables, keyed by 16-bit substrings if there are enough codes to fill the buckets, else 8-bit."""

    def __init__(self, codes: np.ndarray):
        self._substring = np.dtype(np.uint16 if len(codes) >= 2**16 else np.uint8)
        values = np.arange(256**self._substring.itemsize, dtype=self._substring)
        self._flips = values[np.argsort(np.bitwise_count(values), kind="stable")]
        # Flip masks are sorted by popcount; entry n is the number of masks with fewer than n bits set.
        self._flips_below = np.searchsorted(
            np.bitwise_count(self._flips), np.arange(CODE_BITS)
        )

        tables = self._substrings(codes).T
        self._rows = np.argsort(tables, axis=1, kind="stable")
        self._codes = codes[self._rows]
        self._sizes = np.array(
            [np.bincount(keys, minlength=len(values)) for keys in tables]
        )
        self._starts = self._sizes.cumsum(axis=1) - self._sizes

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row and Hamming distance of every code within a query's radius, without duplicates."""
        matches = [
            self._probe(table_idx, queries, radii)
            for table_idx in range(len(self._rows))
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def _probe(
        self, table_idx: int, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matches for which this is the first table with the minimum substring distance.

        Earlier substrings must differ by more bits, which reduces the number of probes.
        """
        query_idx, mask_idx = _expand_ranges(
            np.zeros(len(queries), np.int64),
            self._flips_below[(radii - table_idx) // len(self._rows) + 1],
        )
        buckets = (
            self._substrings(queries)[query_idx, table_idx] ^ self._flips[mask_idx]
        )
        probe_idx, entry_idx = _expand_ranges(
            self._starts[table_idx, buckets], self._sizes[table_idx, buckets]
        )
        query_idx = query_idx[probe_idx]
        diff_bits = queries[query_idx] ^ self._codes[table_idx, entry_idx]
        distances = np.bitwise_count(diff_bits)
        in_radius = np.flatnonzero(distances <= radii[query_idx])
        matches = in_radius[
            np.bitwise_count(self._substrings(diff_bits[in_radius])).argmin(axis=1)
            == table_idx
        ]
        return (
            query_idx[matches],
            self._rows[table_idx, entry_idx[matches]],
            distances[matches],
        )

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(self._substring).reshape(
            -1, codes.itemsize // self._substring.itemsize
        )


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every element in the given ranges."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        starts - sizes.cumsum() + sizes, sizes
    )
