"""Compact document fingerprints that estimate the Jaccard similarity of word shingles.

One-permutation hashing (Li, Owen and Zhang 2012) with optimal densification (Shrivastava 2017),
stored as b-bit signatures (Li and König 2010).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quotemill.llm.shingles import shingle_hashes
from quotemill.llm.udfs import apply_text_udf

_MAX_BINS = 1024


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme that produces fingerprints of ``bins * bits / 8`` bytes.

    Fingerprints are only comparable if they were computed with the same settings. The worst-case
    standard error of a similarity estimate is about ``0.5 / sqrt(bins)``.
    """

    shingle_words: int = 5
    bins: int = 512
    bits: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8")
        if self.bins % 8 or not 0 < self.bins <= _MAX_BINS:
            raise ValueError(f"bins must be a multiple of 8 up to {_MAX_BINS}")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of each text.

        A text shorter than a shingle is treated as a single shingle. Null, empty and blank texts
        share one fingerprint, which is dissimilar to all others.
        """
        return apply_text_udf(
            partial(self._sketch, *self._probe_tables()), pa.binary(), text
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for chance collisions between the b-bit values of unrelated bins.
        """
        collision_prob = 0.5**self.bits
        bit_groups = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(
            256, -1, self.bits
        )
        matches_by_xor = (~bit_groups.any(axis=2)).sum(axis=1, dtype=np.uint8)
        num_bytes = self.bins * self.bits // 8
        num_bins = self.bins

        def to_byte_matrix(fingerprints: pa.Array) -> np.ndarray:
            packed = b"".join(fingerprints.fill_null(bytes(num_bytes)).to_pylist())
            return np.frombuffer(packed, np.uint8).reshape(len(fingerprints), num_bytes)

        @arrow_udf("double")
        def estimate_jaccard(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
            match_rate = (
                matches_by_xor[to_byte_matrix(lhs) ^ to_byte_matrix(rhs)].sum(axis=1)
                / num_bins
            )
            null_mask = np.asarray(lhs.is_null()) | np.asarray(rhs.is_null())
            return pa.array(
                np.maximum((match_rate - collision_prob) / (1 - collision_prob), 0.0),
                mask=null_mask,
            )

        return estimate_jaccard(left, right)

    def _probe_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the densification probe table and its inverse.

        Each bin probes itself first, then all other bins in its own random order. ``probes[i, n]``
        is the bin that ``i`` probes at attempt ``n``, and ``attempts[j, i]`` is the attempt at
        which ``i`` probes ``j``.
        """
        cell_ids = np.arange(self.bins**2, dtype=np.uint64).reshape(self.bins, -1)
        sort_keys = _splitmix64_finalize(
            _splitmix64_finalize(cell_ids) ^ np.uint64(self.seed)
        ) | np.uint64(1)
        np.fill_diagonal(sort_keys, 0)
        probes = sort_keys.argsort(axis=1, kind="stable")
        return probes.astype(np.int16), probes.argsort(axis=1).T.astype(
            np.int16, order="C"
        )

    def _sketch(self, probes: np.ndarray, attempts: np.ndarray, text: bytes) -> bytes:
        min_hashes = np.full(self.bins, np.iinfo(np.uint64).max, np.uint64)
        is_filled = np.zeros(self.bins, bool)
        for hashes in shingle_hashes(text, self.shingle_words, self.seed):
            hash_bins = ((hashes >> 32) * self.bins >> 32).astype(np.intp)
            np.minimum.at(min_hashes, hash_bins, hashes)
            is_filled[hash_bins] = True
        bin_indices = np.arange(self.bins, dtype=np.uint64)
        if is_filled.any():
            min_hashes = min_hashes[
                probes[bin_indices, attempts[is_filled].min(axis=0)]
            ]
        # Mix in the bin index so that chance collisions stay independent across densified bins.
        low_bytes = _splitmix64_finalize(min_hashes + bin_indices).astype(np.uint8)
        low_bits = np.unpackbits(low_bytes).reshape(-1, 8)[:, -self.bits :]
        return np.packbits(low_bits).tobytes()


def add_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add a deterministic binary ``fingerprint`` of each text, without a shuffle."""
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
