"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once, assigns it to a bin, and
keeps each bin's minimum. An empty bin copies the first non-empty bin in its own probe sequence
(optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are stored (b-bit MinHash;
Li and König, 2010), and the estimate is corrected for the resulting random collisions.

Fingerprinting is a stateless column expression and requires no shuffle.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.llm.runtime import select_texts
from baleyard.llm.words import TokenizedTexts, splitmix64, chunk_texts

_EMPTY_BIN = np.uint64(2**64 - 1)


def probed_bin(bins: np.ndarray, attempt: int, n_bins: int) -> np.ndarray:
    """Return the bin that each of ``bins`` probes on the given densification attempt."""
    return splitmix64(bins.astype(np.uint64) + np.uint64(attempt * n_bins)) % np.uint64(
        n_bins
    )


@cache
def _build_first_probe_table(n_bins: int) -> np.ndarray:
    """Build a lookup table to avoid probing: ``[j, i]`` is the attempt on which bin i first probes bin j."""
    bins = np.arange(n_bins)
    not_probed = np.iinfo(np.uint32).max
    attempts = np.full((n_bins, n_bins), not_probed, np.uint32)
    np.fill_diagonal(attempts, 0)
    attempt, n_remaining = 0, n_bins * (n_bins - 1)
    while n_remaining:
        attempt += 1
        probed = probed_bin(bins, attempt, n_bins)
        is_first_probe = attempts[probed, bins] == not_probed
        attempts[probed[is_first_probe], bins[is_first_probe]] = attempt
        n_remaining -= is_first_probe.sum()
    return attempts


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints of ``n_bins * bits`` bits.

    With the defaults, fingerprints are 128 bytes and the similarity estimate has a standard error of at
    most 0.034 for texts with more shingles than bins.
    """

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if not 1 <= self.bits <= 8 or self.n_bins < 8 or self.n_bins % 8:
            raise ValueError("bits must be from 1 to 8, and n_bins a multiple of 8")

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a binary ``fingerprint`` that depends only on its text.

        Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with fewer
        than ``shingle_words`` words forms one shingle. Null, empty and blank texts share a fingerprint.
        Null and duplicate ids are preserved, and empty input produces an empty result.
        """
        return select_texts(docs).select(
            "doc_id", self.fingerprint(F.col("text")).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row.tobytes()
                    for chunk in chunk_texts(texts)
                    for row in self._pack(chunk)
                ],
                pa.binary(),
            )

        return F.arrow_udf(compute_fingerprints, "binary")(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""

        def estimate_similarity(
            left_batch: pa.Array, right_batch: pa.Array
        ) -> pa.Array:
            mismatch_bits = np.bitwise_or.reduce(
                self._planes(left_batch) ^ self._planes(right_batch), axis=1
            )
            match_rate = 1 - np.bitwise_count(mismatch_bits).sum(axis=1) / self.n_bins
            collision_prob = 2.0**-self.bits
            null_mask = pc.or_(left_batch.is_null(), right_batch.is_null()).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                np.maximum(match_rate - collision_prob, 0) / (1 - collision_prob),
                mask=null_mask,
            )

        return F.arrow_udf(estimate_similarity, "double")(left, right)

    def bin_values(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with each bin's minimum hash, filling empty bins by densification."""
        shingles = TokenizedTexts(texts, lower=True).hashes.shingles(self.shingle_words)
        bins = (shingles.values % np.uint64(self.n_bins)).view(np.int64)
        min_hashes = np.full((len(texts), self.n_bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.reshape(-1),
            shingles.owners * self.n_bins + bins,
            shingles.values,
        )
        for row in min_hashes:
            filled = np.flatnonzero(row != _EMPTY_BIN)
            empty = np.flatnonzero(row == _EMPTY_BIN)
            if len(filled) and len(empty):
                row[empty] = row[
                    filled[
                        _build_first_probe_table(self.n_bins)[filled][:, empty].argmin(
                            axis=0
                        )
                    ]
                ]
        return min_hashes

    def _pack(self, texts: pa.Array) -> np.ndarray:
        """Pack the low bits of each text's bins into bit planes, one per bit position."""
        # Rehash with the bin index so that bins densified from the same hash collide independently.
        low_bytes = splitmix64(
            self.bin_values(texts) ^ np.arange(self.n_bins, dtype=np.uint64)
        ).astype(np.uint8)
        bit_planes = np.unpackbits(
            low_bytes[:, None, :], axis=1, count=self.bits, bitorder="little"
        )
        return np.packbits(bit_planes, axis=2)

    def _planes(self, fingerprints: pa.Array) -> np.ndarray:
        buffers = fingerprints.fill_null(
            bytes(self.bits * self.n_bins // 8)
        ).to_pylist()
        return np.frombuffer(b"".join(buffers), np.uint8).reshape(
            len(buffers), self.bits, self.n_bins // 8
        )
