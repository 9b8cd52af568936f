"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle flips one bit of a sketch. Shingles that two sets share cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference.

A sketch is divided into segments, and a shingle's hash determines which segment holds its bit. The XOR
of the hashes in a segment is the segment's *signature*, which identifies the bits set there. Two sets
that differ in ``d`` shingles match in at least one of any ``d + 1`` segments.

The number of segments must grow with set size, so there is one layout per *size band*. A set is
sketched for its own band and for each lower band that could contain a similar set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from baleyard.llm.words import Lists, TokenizedTexts, sizes_to_offsets, splitmix64

# Band i covers sizes in (bound[i - 1], bound[i]]. Each bound is about 1.5 times the previous one.
_BAND_UPPER_BOUNDS = np.array(
    list(accumulate(range(50), lambda bound, _: bound * 3 // 2, initial=16))
)


@dataclass(frozen=True)
class BandSketches:
    """Sketches for a batch of sets. ``signatures`` is band-specific and omits empty segments."""

    rows: np.ndarray
    bands: np.ndarray
    most_different: np.ndarray
    signatures: Lists


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )

    def sets(self, texts: pa.Array) -> Lists:
        return (
            TokenizedTexts(texts, lower=True)
            .hashes.shingles(self.shingle_words)
            .distinct()
        )

    def most_different(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (sizes + other_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def sketches(self, sets: Lists) -> Iterator[BandSketches]:
        """Yield sketches of the non-empty sets, first for their own bands and then for lower bands."""
        own_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
        n_lower_bands = np.where(
            sets.sizes > 0,
            own_bands
            - np.searchsorted(_BAND_UPPER_BOUNDS, self._smallest_partner(sets.sizes)),
            -1,
        )
        for band_offset in range(n_lower_bands.max(initial=-1) + 1):
            rows = np.flatnonzero(n_lower_bands >= band_offset)
            bands = own_bands[rows] - band_offset
            sizes = sets.sizes[rows]
            upper_bounds = _BAND_UPPER_BOUNDS[bands]
            # Extra segments let a set skip its high-frequency signatures.
            n_segments = (
                self.most_different(upper_bounds, self._largest_partner(upper_bounds))
                * 3
                // 2
                + 16
            )
            offsets = sizes_to_offsets(n_segments)
            hashes = sets.values[n_lower_bands[sets.owners] >= band_offset]
            segments = np.repeat(offsets[:-1], sizes) + _segment_index(
                hashes, np.repeat(n_segments, sizes)
            )
            signatures = np.zeros(offsets[-1], np.uint64)
            np.bitwise_xor.at(signatures, segments, hashes)
            non_empty = Lists(signatures, offsets).where(signatures != 0)
            band_signatures = splitmix64(
                non_empty.values + bands[non_empty.owners].astype(np.uint64)
            )
            max_match_sizes = (
                upper_bounds if band_offset else self._largest_partner(sizes)
            )
            yield BandSketches(
                rows,
                bands,
                self.most_different(sizes, max_match_sizes),
                Lists(band_signatures, non_empty.bounds),
            )

    def merge_classes(self, sets: Lists, classes: np.ndarray) -> np.ndarray:
        """Merge the ``classes`` of all similar sets, keeping the smaller class id in each merge."""
        classes = classes.copy()
        for row, other, _ in self.similar_pairs(sets, classes):
            smaller, larger = sorted(classes[[row, other]])
            classes[classes == larger] = smaller
        return classes

    def similar_pairs(
        self, sets: Lists, classes: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs and their similarity, skipping pairs already in the same class when visited.

        Candidates are pruned by the Hamming distance of their sketches before shingles are compared.
        """
        shingles, max_size = list(sets), sets.sizes.max()
        # Use eight bits per allowed difference, so that few differences collide and cancel out.
        n_words = self.most_different(max_size, max_size) // 8 + 1
        bits = np.zeros((len(shingles), n_words), np.uint64)
        bit_masks = np.uint64(1) << (sets.values & np.uint64(63))
        np.bitwise_xor.at(
            bits.reshape(-1),
            sets.owners * n_words + _segment_index(sets.values, n_words),
            bit_masks,
        )
        for row in np.flatnonzero(sets.sizes[:-1]).tolist():
            others = row + 1 + np.flatnonzero(classes[row + 1 :] != classes[row])
            max_diffs = self.most_different(sets.sizes[row], sets.sizes[others])
            is_candidate = (
                np.bitwise_count(bits[others] ^ bits[row]).sum(axis=1, dtype=np.int64)
                <= max_diffs
            )
            for other, max_diff in zip(
                others[is_candidate].tolist(), max_diffs[is_candidate].tolist()
            ):
                if classes[other] == classes[row]:
                    continue
                n_different = len(
                    np.setxor1d(shingles[row], shingles[other], assume_unique=True)
                )
                if n_different <= max_diff:
                    total_size = len(shingles[row]) + len(shingles[other])
                    yield row, other, (total_size - n_different) / (
                        total_size + n_different
                    )


def _segment_index(hashes: np.ndarray, n_segments: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(33)).view(np.int64) * n_segments >> 31
