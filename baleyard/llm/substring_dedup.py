"""Deduplicate substrings across documents using relative Lempel-Ziv parsing.

A document's reference consists of all earlier documents, split into overlapping blocks.

1. Index the hash of every sliding window of words to find each document's candidate blocks.
2. Extract the required range of each candidate block and join it to the document.
3. Parse the document against these blocks from left to right, always taking the longest match.
   Matches at least one window long are its duplicate spans.

A plain greedy parse would miss a window that starts inside a factor and extends past its end, so each
factor boundary is checked and parsing resumes from the last window that spans it.

Hashes only select candidates. Factors are compared word by word, so a hash collision never removes text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from baleyard.llm.repeats import Occurrences, DuplicateHashSearch
from baleyard.llm.runtime import stored, stores_result, select_texts, with_ids
from baleyard.llm.words import (
    Lists,
    TokenizedTexts,
    sizes_to_offsets,
    splitmix64,
    run_starts,
    chunk_batches,
)
from baleyard.operators.joins import lookup_join, salted_lookup_join

# Only used to estimate how many tasks the index needs.
_BYTES_PER_WORD = 6

# Ranges are aligned to this many split points per block to limit the number of distinct ranges.
_RANGES_PER_BLOCK = 16

_RANGE_KEY = ["source_id", "first", "last"]
_REQUIRED_RANGES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "source_id", "block", "first", "last"], pa.int64())
)
_RANGE_WORDS_SCHEMA = pa.schema(
    {**dict.fromkeys(_RANGE_KEY, pa.int64()), "words": pa.binary()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept_text": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    block_words: int = 256,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly against the input, before any removal.
    Each row returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, ``start``
    inclusive and ``end`` exclusive) and ``kept_text``: the remaining words joined by spaces, or followed
    by their original whitespace if ``keep_layout`` is set.

    Null and empty texts have no words, and long texts are never truncated. Duplicates within a document
    are kept. Rows that share an ID are not deduplicated against each other, and each gets its own result.
    Rows with a null ID are kept in full and never used as a reference. Empty input returns no rows.
    """
    texts = select_texts(docs)
    blocks = _collect_reference_blocks(
        texts.where(F.col("doc_id").isNotNull()), min_words, block_words
    )
    with_blocks = lookup_join(texts, blocks.hint("merge"), ["doc_id"])
    deduped = with_blocks.mapInArrow(
        partial(_deduplicate_batches, min_words, keep_layout),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return deduped.withColumn("kept_text", F.col("kept_text").cast("string"))


@stores_result
def _collect_reference_blocks(
    texts: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Return the reference ``blocks`` of earlier text for each document with candidate duplicates.

    A document requires at most one block per window.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    index = DuplicateHashSearch(
        partial(_hash_windows, width=width),
        partial(_find_required_ranges, block_words=block_words),
        _REQUIRED_RANGES_SCHEMA,
    )
    alignment = math.ceil(block_words / _RANGES_PER_BLOCK)
    first, last = F.min("first"), F.max("last")
    required_ranges = stored(
        index.run(texts, n_bytes // _BYTES_PER_WORD)
        .groupBy("doc_id", "source_id", "block")
        .agg(
            (first - first % alignment).alias("first"),
            (last - last % alignment + alignment - 1).alias("last"),
        )
    )
    # A source's length bounds its number of distinct ranges, no matter how many documents match it.
    source_ranges = stored(
        required_ranges.groupBy(F.col("source_id").alias("doc_id")).agg(
            F.collect_set(F.struct("first", "last")).alias("ranges")
        )
    )
    sources = (
        with_ids(texts, source_ranges)
        .distinct()
        .join(source_ranges.hint("merge"), "doc_id")
    )
    range_texts = sources.mapInArrow(
        partial(_extract_ranges, width=width), from_arrow_schema(_RANGE_WORDS_SCHEMA)
    )
    doc_blocks = salted_lookup_join(
        required_ranges, range_texts, _RANGE_KEY, ["doc_id"], "inner"
    )
    return doc_blocks.groupBy("doc_id").agg(F.collect_list("words").alias("blocks"))


def _hash_windows(batch: pa.RecordBatch, width: int) -> Occurrences:
    windows = TokenizedTexts(batch["text"]).hashes.windows(width)
    return Occurrences(
        windows.values, batch["doc_id"].to_numpy()[windows.owners], windows.positions
    )


def _find_required_ranges(
    later: Occurrences, earlier: Occurrences, block_words: int
) -> pa.Table:
    """Return the first and last position of each run of windows that a document needs from a block."""
    blocks = earlier.tags // block_words
    is_run_start = run_starts(
        later.doc_ids, earlier.doc_ids, blocks, earlier.tags - np.arange(len(blocks))
    )
    start_values = (
        column[is_run_start]
        for column in (later.doc_ids, earlier.doc_ids, blocks, earlier.tags)
    )
    return pa.table(
        [*start_values, earlier.tags[np.roll(is_run_start, -1)]],
        schema=_REQUIRED_RANGES_SCHEMA,
    )


def _extract_ranges(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = TokenizedTexts(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), batch["ranges"].value_lengths())
        first, last = (
            column.to_numpy() for column in batch["ranges"].flatten().flatten()
        )
        # If two texts share an ID, a range from the longer one may be out of bounds for the shorter.
        starts = words.bounds[row_indices] + first
        ends = np.minimum(
            words.bounds[row_indices] + last + width, words.bounds[row_indices + 1]
        )
        range_texts = [
            words.content[words.starts[a] : words.ends[b - 1]] if a < b else b""
            for a, b in zip(starts, ends)
        ]
        yield pa.record_batch(
            [batch["doc_id"].take(row_indices), first, last, range_texts],
            _RANGE_WORDS_SCHEMA,
        )


def _deduplicate_batches(
    width: int, keep_layout: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = TokenizedTexts(batch["text"])
        is_duplicate = np.zeros(len(words.starts), bool)
        for start, length in _find_long_factors(batch, words, width):
            is_duplicate[start : start + length] = True
        mask = words.per_word(is_duplicate)
        kept_text = (
            words.without(is_duplicate) if keep_layout else words.joined(~is_duplicate)
        )
        columns = [
            batch["doc_id"],
            mask.sizes,
            mask.sums(),
            _mask_to_spans(mask),
            kept_text,
        ]
        yield pa.record_batch(columns, _RESULT_SCHEMA.names).cast(_RESULT_SCHEMA)


def _find_long_factors(
    batch: pa.RecordBatch, words: TokenizedTexts, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the batch-relative word offset and length of each factor of at least ``width`` words."""
    n_blocks = batch["blocks"].value_lengths().fill_null(0).to_numpy()
    if not n_blocks.any():
        return
    blocks = TokenizedTexts(batch["blocks"].flatten())
    word_indices = words.per_word(np.arange(len(words.starts)))
    candidate_indices = word_indices.where(n_blocks[word_indices.owners] > 0)
    # Dictionary-encode so that two words share a symbol if and only if they are equal.
    tokens = pa.concat_arrays(
        [words.spelled().take(candidate_indices.values), blocks.spelled()]
    )
    symbols = splitmix64(
        tokens.dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    text = Lists(symbols[: len(candidate_indices.values)], candidate_indices.bounds)
    reference = blocks.per_word(symbols[len(candidate_indices.values) :])
    for start, length in greedy_factors(
        text, reference, np.repeat(np.arange(len(batch)), n_blocks), width
    ):
        yield candidate_indices.values[start], length


def greedy_factors(
    text: Lists, reference: Lists, block_to_doc: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset in ``text.values`` and length of each factor of at least ``width`` symbols.

    Reference block ``i`` is only matched against list ``block_to_doc[i]`` of ``text``.
    """
    ref_windows = reference.windows(width)
    text_windows = text.windows(width)
    keys = ref_windows.values + block_to_doc[ref_windows.owners].astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    blocks = ref_windows.owners[order]
    ref_starts = reference.bounds[blocks] + ref_windows.positions[order]
    ref_ends = reference.bounds[blocks + 1]

    probes = text_windows.values + text_windows.owners.astype(np.uint64)
    lows = np.searchsorted(keys, probes)
    hits = np.flatnonzero(np.append(keys, np.uint64(0))[lows] == probes)
    lows, highs, doc_indices = (
        lows[hits],
        np.searchsorted(keys, probes[hits], "right"),
        text_windows.owners[hits],
    )
    starts = text.bounds[doc_indices] + text_windows.positions[hits]
    ends = text.bounds[doc_indices + 1]

    def longest_match_length(hit: int) -> int:
        suffix = text.values[starts[hit] : ends[hit]]
        longest = 0
        for candidate in range(lows[hit], highs[hit]):
            ref_symbols = reference.values[ref_starts[candidate] : ref_ends[candidate]][
                : len(suffix)
            ]
            if len(ref_symbols) > longest:
                mismatches = ref_symbols != suffix[: len(ref_symbols)]
                longest = max(
                    longest,
                    int(mismatches.argmax()) if mismatches.any() else len(ref_symbols),
                )
        return longest

    next_hit = factor_end = 0
    while next_hit < len(hits):
        # Try hits starting at or before the factor boundary, latest first; if none, the first hit after it.
        latest_hit = max(
            int(np.searchsorted(starts, factor_end, "right")) - 1, next_hit
        )
        for hit in range(latest_hit, next_hit - 1, -1):
            if starts[hit] + width <= factor_end:
                break
            if (length := longest_match_length(hit)) >= width:
                yield int(starts[hit]), length
                factor_end = starts[hit] + length
                break
        next_hit = latest_hit + 1


def _mask_to_spans(mask: Lists) -> pa.Array:
    """Convert each text's word mask to maximal ``[start, end)`` spans of flagged words."""
    is_run_start = run_starts(mask.values, mask.owners)
    is_first = mask.values & is_run_start
    is_last = mask.values & np.roll(is_run_start, -1)
    spans = pa.StructArray.from_arrays(
        [mask.positions[is_first], mask.positions[is_last] + 1], type=_SPAN_TYPE
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_first)[mask.bounds].astype(np.int32), spans
    )
