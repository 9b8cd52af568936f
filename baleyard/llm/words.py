"""Vectorized tokenization and word hashing of Arrow text batches, using flat NumPy arrays.

No Python object is allocated per word. Hashes are 64-bit and deterministic across processes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables that mark which byte values are word characters.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

# Intermediate arrays use tens of bytes of memory per byte of text.
_CHUNK_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _HASH_MULTIPLIER
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Run ``np.isin`` with a bitmap prefilter, for many unsigned ``values`` and few ``test_values``."""
    shift = np.uint64(48)
    bitmap = np.zeros(2**16, bool)
    bitmap[test_values * _HASH_MULTIPLIER >> shift] = True
    matches = bitmap[(values * _HASH_MULTIPLIER >> shift).view(np.int64)]
    matches[matches] = np.isin(values[matches], test_values)
    return matches


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


@dataclass(frozen=True)
class Lists:
    """A ragged array with one list per text: list ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def where(self, mask: np.ndarray) -> "Lists":
        return Lists(self.values[mask], sizes_to_offsets(mask)[self.bounds])

    def sums(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.values)[self.bounds])

    def distinct(self) -> "Lists":
        """Deduplicate each list and sort it in ascending order."""
        sorted_lists = Lists(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        return sorted_lists.where(run_starts(sorted_lists.values, self.owners))

    def windows(self, width: int) -> "Lists":
        """Hash each sliding window of ``width`` consecutive hashes within a list."""
        n_starts = max(len(self.values) - width + 1, 0)
        combined = np.zeros(len(self.values), np.uint64)
        for offset in range(width):
            combined *= _HASH_MULTIPLIER
            combined ^= combined >> np.uint64(29)
            combined[:n_starts] += self.values[offset : offset + n_starts]
        in_bounds = self.positions <= np.repeat(self.sizes - width, self.sizes)
        return Lists(splitmix64(combined), self.bounds).where(in_bounds)

    def shingles(self, width: int) -> "Lists":
        """Like ``windows``, but zero-pad non-empty lists shorter than ``width`` to produce one window."""
        pad_sizes = np.where(self.sizes > 0, np.maximum(width - self.sizes, 0), 0)
        padded = np.insert(self.values, np.repeat(self.bounds[1:], pad_sizes), 0)
        return Lists(padded, sizes_to_offsets(self.sizes + pad_sizes)).windows(width)


class TokenizedTexts:
    """A batch of texts tokenized into words. Null texts are treated as empty.

    ``lower`` lowercases ASCII only. ``respell`` is a byte translation table applied afterwards.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        alphabet: bytes = NOT_WHITESPACE,
        lower: bool = False,
        respell: bytes | None = None,
    ):
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Prefix each text with a space, and pad the buffer so any word can be read 8 bytes at a time.
        self.original = b" ".join([b"", *raw, b" " * 8])
        self.content = self.original.lower() if lower else self.original
        if respell:
            self.content = self.content.translate(respell)
        self.bytes = np.frombuffer(self.content, np.uint8)
        self.text_bounds = (
            sizes_to_offsets(np.array([len(text) + 1 for text in raw], np.int64)) + 1
        )
        in_word = np.frombuffer(self.content.translate(alphabet), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def per_word(self, values: np.ndarray) -> Lists:
        return Lists(values, self.bounds)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._load(self.starts, self.lengths)

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word as a uint64."""
        return self._heads & _PREFIX_BYTE_MASKS[n_bytes]

    @cached_property
    def hashes(self) -> Lists:
        hashes = splitmix64(self._heads) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        tails = Lists(
            np.repeat(long_words, n_tail_blocks), sizes_to_offsets(n_tail_blocks)
        )
        offsets = 8 * (tails.positions + 1)
        blocks = self._load(
            self.starts[tails.values] + offsets, self.lengths[tails.values] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(splitmix64(blocks) + offsets.astype(np.uint64)),
            tails.bounds[:-1],
        )
        return self.per_word(splitmix64(hashes))

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.content)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(offsets) - 1, 2))

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return each text's bytes without the words in ``drop_mask`` and their trailing whitespace."""
        text_ends = self.text_bounds[1:] - 1
        next_starts = np.append(self.starts[1:], len(self.content))[: len(drop_mask)]
        deltas = np.zeros(len(self.content), np.int8)
        deltas[self.starts[drop_mask]] += 1
        deltas[
            np.minimum(next_starts, np.repeat(text_ends, np.diff(self.bounds)))[
                drop_mask
            ]
        ] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        spans = map(slice, self.text_bounds, text_ends)
        return pa.array(
            [self.bytes[span][keep_mask[span]].tobytes() for span in spans], pa.binary()
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words into space-separated bytes, optionally filtering them by ``mask``."""
        words, bounds = self.spelled(), self.bounds
        if mask is not None:
            words = words.filter(mask)
            bounds = sizes_to_offsets(mask)[bounds]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, words),
            pa.scalar(b" ", pa.large_binary()),
        )


def slices_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose weight, excluding the last row, is below ``target_weight``."""
    starts = np.flatnonzero(run_starts(sizes_to_offsets(weights)[:-1] // target_weight))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Group texts into chunks of about 1 MiB without splitting any text."""
    return (texts[rows] for rows in slices_by_weight(text_sizes(texts), _CHUNK_BYTES))


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about 1 MiB in the ``text`` column."""
    for batch in batches:
        for rows in slices_by_weight(text_sizes(batch["text"]), _CHUNK_BYTES):
            yield batch[rows]
