"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *mask* selects positions from a sequence of words, and a *seed* is the hash of the selected words.
The masks guarantee that any window within the substitution limit has at least one matching seed. Corpus
seeds are joined to benchmark seeds, and the window around each hit is verified word by word.

All steps are Spark expressions. Corpus seeds are prefiltered with a bounded-size Bloom filter, so only
candidate hits and their surrounding words are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.common import compute_once
from baleyard.llm.runtime import stored, stores_result, select_texts, without_ids
from baleyard.operators.bloom import prefilter
from baleyard.operators.joins import lookup_join, salted_lookup_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed configuration for detecting benchmark overlaps.

    An overlap matches ``window`` consecutive words of a benchmark item with at most ``substitutions``
    mismatches. Shorter items must match exactly and in full. Items under ``min_item_words`` are too short
    to indicate contamination and are ignored. Masks that could miss an overlap raise ``ValueError``.
    """

    masks: Sequence[str] = ("11110111", "111101011", "11001001111")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self):
        seed_positions = [
            {offset + pos for pos in self.picked(mask_idx)}
            for mask_idx, offset in self.placements()
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in seed_positions
            ):
                raise ValueError(
                    f"every mask is spoilt by substitutions at {substituted}"
                )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("the shortest mask must fit into the shortest item")

    def picked(self, mask_idx: int) -> list[int]:
        return [pos for pos, bit in enumerate(self.masks[mask_idx]) if bit == "1"]

    def placements(self) -> list[tuple[int, int]]:
        """Return every (mask index, offset) pair for which the mask fits within a window."""
        return [
            (i, offset)
            for i, mask in enumerate(self.masks)
            for offset in range(self.window - len(mask) + 1)
        ]

    def seed(self, mask_idx: int, words_col: str, start: Column) -> Column:
        return F.xxhash64(
            F.lit(mask_idx),
            *(F.get(words_col, start + pos) for pos in self.picked(mask_idx)),
        )


@stores_result
def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Report whether and where each document overlaps the ``text`` of a ``benchmark`` item.

    Text is tokenized into lowercase alphanumeric words. The output columns are ``doc_id``,
    ``contaminated``, ``n_overlap_words``, ``spans`` (word ranges ``[start, end)``), ``substitutions`` (the
    minimum across matched windows) and ``item_ids`` (the smallest ``item_id`` for each matched window).

    Null and empty texts never match, and long texts are not truncated. Rows with the same id, including
    null, are evaluated together and each receive the combined result. Duplicate items count once. Items
    with a null id can match but are omitted from ``item_ids``. An empty benchmark flags no documents, and
    empty ``docs`` produce an empty result.
    """
    texts = select_texts(docs)
    seed_index = stored(_build_seed_index(benchmark, seeds))
    candidates = stored(_find_candidate_hits(texts, seed_index, seeds))
    hits = salted_lookup_join(
        candidates, seed_index, ["seed"], ["doc_id", "at"], "inner"
    )
    overlaps = _merge_windows_by_document(_verify_hits(hits, seeds))
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    return lookup_join(texts.select("doc_id"), overlaps, ["doc_id"]).select(
        "doc_id",
        F.col("spans").isNotNull().alias("contaminated"),
        F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span.end - span.start
        ).alias("n_overlap_words"),
        spans.alias("spans"),
        "substitutions",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``benchmark_overlaps`` flags as contaminated."""
    contaminated = benchmark_overlaps(docs, benchmark, seeds).where("contaminated")
    clean_docs = without_ids(docs, contaminated)
    return (
        clean_docs
        if contaminated.where(F.col("doc_id").isNull()).isEmpty()
        else clean_docs.dropna(subset="doc_id")
    )


def _with_word_hashes(df: DataFrame, key_col: str) -> DataFrame:
    """Tokenize ``text`` and return ``key_col`` with a ``words`` array of word hashes."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    return df.select(
        key_col,
        compute_once({"words": F.transform(words, lambda word: F.xxhash64(word))}),
    )


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Index each distinct benchmark ``window``, with one row per ``seed`` and its ``offset``."""
    n_words = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n_words - seeds.window + 1, F.lit(1)))
    windows = (
        _with_word_hashes(benchmark, "item_id")
        .where(n_words >= seeds.min_item_words)
        .select(
            "item_id",
            F.explode(
                F.transform(starts, lambda pos: F.slice("words", pos, seeds.window))
            ).alias("window"),
        )
        .groupBy("window")
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_structs = [
        F.when(
            F.size("window") >= offset + len(seeds.masks[mask_idx]),
            F.struct(
                seeds.seed(mask_idx, "window", F.lit(offset)).alias("seed"),
                F.lit(offset).alias("offset"),
            ),
        )
        for mask_idx, offset in seeds.placements()
    ]
    return windows.select("*", F.inline(F.array_compact(F.array(*seed_structs))))


def _find_candidate_hits(
    texts: DataFrame, seed_index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each seed that passes the Bloom filter, with a ``context`` covering all windows around it."""
    min_mask_length = min(map(len, seeds.masks))
    pos = F.col("at")
    max_offset = seeds.window - min_mask_length
    corpus_seeds = (
        _with_word_hashes(texts, "doc_id")
        .where(F.size("words") >= seeds.min_item_words)
        .withColumn(
            "at",
            F.explode_outer(F.sequence(F.lit(0), F.size("words") - min_mask_length)),
        )
        .withColumn(
            "seed",
            F.explode_outer(
                F.array(*(seeds.seed(i, "words", pos) for i in range(len(seeds.masks))))
            ),
        )
    )
    context_start = F.greatest(pos - max_offset, F.lit(0))
    context = F.slice("words", context_start + 1, max_offset + seeds.window)
    candidates = prefilter(corpus_seeds, "seed", seed_index)
    return candidates.select(
        "doc_id",
        "seed",
        "at",
        context_start.alias("context_at"),
        context.alias("context"),
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    start = F.col("at") - F.col("offset")
    length = F.size("window")
    context_offset = start - F.col("context_at")
    mismatches = (F.get("window", i) != F.get("found", i) for i in range(seeds.window))
    substitutions = sum(
        F.when(is_mismatch, 1).otherwise(0) for is_mismatch in mismatches
    )
    max_substitutions = F.when(length == seeds.window, seeds.substitutions).otherwise(0)
    return (
        hits.where((start >= 0) & (context_offset + length <= F.size("context")))
        .select(
            "*", compute_once({"found": F.slice("context", context_offset + 1, length)})
        )
        .select("*", compute_once({"substitutions": substitutions}))
        .where(F.col("substitutions") <= max_substitutions)
        .select(
            "doc_id",
            "item_id",
            start.alias("start"),
            (start + length).alias("end"),
            "substitutions",
        )
    )


def _merge_windows_by_document(windows: DataFrame) -> DataFrame:
    """Merge each document's windows into spans. At most a few distinct windows are collected per word."""
    doc_windows = windows.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("windows"),
        F.min("substitutions").alias("substitutions"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    # With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    bounds = compute_once(
        {"starts": F.sort_array("windows.start"), "ends": F.sort_array("windows.end")}
    )
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    spans = F.arrays_zip(span_starts, span_ends).cast(_SPANS_SCHEMA)
    return doc_windows.select("*", bounds).select(
        "doc_id", spans.alias("spans"), "substitutions", "item_ids"
    )
