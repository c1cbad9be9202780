"""Column expressions for word-shingle sets and their circulant MinHash signatures.

A text's shingle set contains its distinct word n-grams of length `shingle_size` after lower-casing A-Z. A shorter text
produces one shingle, and a text without words produces the empty set. Shingles are stored as 64-bit hashes, so two
given shingles collide with a probability of 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from perturbspark.llm.words import (
    ASCII_LOWER_CASE,
    TokenizedTexts,
    limit_arrow_batch_bytes,
    apply_text_udf,
    ngram_hashes,
    splitmix64,
    text_slices,
)
from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)

_SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.of(texts, ASCII_LOWER_CASE)
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets


class CirculantMinHash:
    """C-MinHash (Li and Li 2022), which derives every signature coordinate from the same two permutations.

    The first permutation shuffles the set's elements across the universe. Coordinate `k` is the minimum, over the
    permuted set, of the second permutation shifted circularly by `k` positions. An element's values for all shifts
    are contiguous in memory, so a signature needs only one short read per shingle.
    """

    def __init__(self, n_hashes: int, universe_bits: int, seed: int):
        rng = np.random.default_rng(seed)
        self._unused_bits = np.uint64(64 - universe_bits)
        self.scatter = rng.permutation(np.arange(1 << universe_bits, dtype=np.uint32))
        self.ranks = rng.permutation(np.arange(1 << universe_bits, dtype=np.uint32))
        self._shifted = sliding_window_view(
            np.resize(self.ranks, len(self.ranks) + n_hashes), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of 64-bit hashes. The empty set gets sentinel values outside the universe."""
        positions = self.scatter[shingles >> self._unused_bits]
        min_hashes = np.full(self._shifted.shape[1], len(self.ranks), np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                self._shifted[positions[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key per signature and band. Signatures that match on a band share its key."""
    bands = signatures.reshape(len(signatures), n_bands, -1).astype(np.uint64)
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def minhash_sketch(
    text: Column,
    shingle_size: int,
    n_bands: int,
    rows_per_band: int,
    universe_bits: int,
    seed: int,
) -> Column:
    """Return a struct column of `n_shingles`, a 128-bit `fingerprint` of the full set, and its LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = CirculantMinHash(n_bands * rows_per_band, universe_bits, seed)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _build_sketch_array(
                        shingle_sets(text_slice, shingle_size), hasher, n_bands
                    )
                    for text_slice in text_slices(texts)
                ]
            )

    limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(
        sketch_batches, "n_shingles long, fingerprint binary, buckets array<long>"
    )(text)


def _build_sketch_array(
    sets: list[np.ndarray], hasher: CirculantMinHash, n_bands: int
) -> pa.Array:
    keys = band_keys(
        np.stack([hasher.signature(shingles) for shingles in sets]), n_bands
    )
    fields = {
        "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * n_bands, keys.ravel()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return a text's full shingle set as an array column of hashes."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_size)],
            pa.list_(pa.int64()),
        )

    return apply_text_udf(shingle_batch, "array<long>", text)
