"""Cluster near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. The segment signatures of all sketches are self-joined. The smallest id with a signature is its *leader*.
3. Each sketch selects one more segment than the number it may differ in, preferring the largest leader ids
   because those segments tend to be the rarest. By the pigeonhole principle, two similar sets select a
   common segment, so both are assigned to its leader's *cell* (candidate bucket). Most documents select
   only segments for which they are the leader and are not assigned to another document's cell.
4. Within a cell, a Hamming distance filter prunes most pairs, and the rest are verified on their shingles.
   Each task emits only enough edges to preserve connectivity.
5. The edges are merged into connected components.

A cell too large for one task is first searched in two rounds of random blocks, which connects most of a
large near-duplicate cluster in linear time. Only the documents outside its largest component are then
compared with all others, one block pair at a time. This preserves connectivity and bounds task size. The
cost of that last step grows with the cluster size times the number of members that narrowly fail to match.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from baleyard.llm.components import connected_components
from baleyard.llm.parity_sketches import JaccardSimilarity
from baleyard.llm.repeats import Occurrences, DuplicateHashSearch, concat_occurrences
from baleyard.llm.runtime import (
    quoted,
    stored,
    stores_result,
    select_texts,
    with_ids,
    without_ids,
)
from baleyard.llm.words import chunk_batches, text_sizes
from baleyard.operators.joins import lookup_join, salted_lookup_join
from baleyard.session import io_task_count

_SKETCH_TYPE = pa.struct({"band": pa.int64(), "n_spare": pa.int64()})
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_bytes": pa.int64(),
        "n_signatures": pa.int64(),
        "digest": pa.binary(),
        "sketches": pa.list_(_SKETCH_TYPE),
    }
)
_SHARED_SIGNATURE_SCHEMA = pa.schema(
    dict.fromkeys(["signature", "doc_id", "band", "earlier_id"], pa.int64())
)
_PAIR_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)

_BLOCK_BYTES = 2 * 2**20
_TASK_BYTES = 128 * 2**20
_TILE_KEY = ["cell", "tile_row", "tile_column"]


@stores_result
def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_docs: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of
    distinct shingles, identified by 64-bit hashes; a text shorter than ``shingle_words`` is one shingle.
    Two documents match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component. ``block_docs`` limits task size without affecting results.

    Null and empty texts have empty sets and never match. Long texts are not truncated. Duplicate rows
    each produce an output row, and an id with several texts can match through any of them. Rows with a
    null id get a null component. Empty input returns an empty DataFrame.
    """
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    candidates = _find_candidates(docs, similarity)
    edges = _find_similar_pairs(
        candidates.members, candidates.texts, similarity, block_docs
    )
    return _with_component_id(
        candidates.sizes, connected_components(edges.union(candidates.copies))
    )


@stores_result
def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_docs: int = 512,
) -> DataFrame:
    """Return near-duplicate pairs as ``doc_id``, ``other_id`` (the smaller id) and ``similarity``.

    Documents with identical shingle sets are represented by the smallest id, and the rest are paired only
    with it. All matching pairs of distinct sets are returned, so prefer ``near_duplicate_classes``, which
    uses the same matching criteria, when clusters are large.
    """
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    candidates = _find_candidates(docs, similarity)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        pairs = similarity.similar_pairs(similarity.sets(tile["text"]), ids)
        edges = [
            (*sorted(ids[[left, right]], reverse=True), score)
            for left, right, score in pairs
        ]
        return pa.Table.from_struct_array(pa.array(edges, pa.struct(_PAIR_SCHEMA)))

    tiles = _assign_pending_tiles(
        candidates.members.withColumn("component_id", F.col("doc_id")), block_docs
    )
    pairs = _group_texts_by_tile(tiles, candidates.texts).applyInArrow(
        find_tile_pairs, from_arrow_schema(_PAIR_SCHEMA)
    )
    return pairs.union(
        candidates.copies.withColumn("similarity", F.lit(1.0))
    ).distinct()


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from ``near_duplicate_classes``.

    If several rows share that id, keep one whose text sorts first. All rows with a null id are kept.
    """
    clusters = near_duplicate_classes(docs, shingle_words, threshold).where(
        F.col("doc_id").isNotNull()
    )
    is_representative = F.col("doc_id") == F.col("component_id")
    duplicate_ids = stored(
        clusters.groupBy("doc_id", "component_id")
        .count()
        .where(~is_representative | (F.col("count") > 1))
    )
    unique_docs = without_ids(docs, duplicate_ids)
    tied_ids = duplicate_ids.where(is_representative)
    if tied_ids.isEmpty():
        return unique_docs
    first_row = F.min_by(F.struct(*map(quoted, docs.columns)), F.struct("text")).alias(
        "first"
    )
    return unique_docs.union(
        with_ids(docs, tied_ids).groupBy("doc_id").agg(first_row).select("first.*")
    )


class _Candidates(NamedTuple):
    """Per-row shingle counts, (duplicate, representative) id pairs, cell assignments and candidate texts."""

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame
    texts: DataFrame


def _find_candidates(docs: DataFrame, similarity: JaccardSimilarity) -> _Candidates:
    texts = select_texts(docs)
    profiles = stored(
        texts.mapInArrow(
            partial(_compute_profiles, similarity), from_arrow_schema(_PROFILE_SCHEMA)
        )
    )
    valid_profiles = profiles.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    first_ids = valid_profiles.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    valid_profiles = stored(
        salted_lookup_join(valid_profiles, first_ids, ["digest"], ["doc_id"]).drop(
            "digest"
        )
    )
    representatives = valid_profiles.where(F.col("doc_id") == F.col("first_id"))
    duplicates = valid_profiles.where(F.col("doc_id") != F.col("first_id")).select(
        "doc_id", "first_id"
    )

    duplicate_only_ids = stored(duplicates.join(representatives, "doc_id", "left_anti"))
    members = _assign_cells(
        without_ids(texts.where(F.col("doc_id").isNotNull()), duplicate_only_ids),
        representatives,
        similarity,
    )
    member_texts = stored(
        with_ids(texts, stored(members.select("doc_id").distinct())).distinct()
    )
    return _Candidates(
        profiles.select("doc_id", "n_shingles"), duplicates, members, member_texts
    )


def _compute_profiles(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's size and digest, and how many non-empty segments each sketch can skip."""
    for batch in chunk_batches(batches):
        shingle_sets = similarity.sets(batch["text"])
        sketch_stats = [[] for _ in range(len(batch))]
        n_signatures = np.zeros(len(batch), np.int64)
        for sketches in similarity.sketches(shingle_sets):
            n_signatures[sketches.rows] += sketches.signatures.sizes
            spare_counts = sketches.signatures.sizes - sketches.most_different - 1
            for row, band, n_spare in zip(
                sketches.rows.tolist(), sketches.bands.tolist(), spare_counts.tolist()
            ):
                sketch_stats[row].append((band, n_spare))
        digests = [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ]
        columns = [
            batch["doc_id"],
            shingle_sets.sizes,
            text_sizes(batch["text"]),
            n_signatures,
            digests,
            sketch_stats,
        ]
        yield pa.record_batch(columns, _PROFILE_SCHEMA)


def _compute_signatures(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> Occurrences:
    ids = batch["doc_id"].to_numpy()
    return concat_occurrences(
        Occurrences(
            sketches.signatures.values,
            *(
                c[sketches.signatures.owners]
                for c in (ids[sketches.rows], sketches.bands)
            )
        )
        for sketches in similarity.sketches(similarity.sets(batch["text"]))
    )


def _build_shared_signatures(later: Occurrences, earlier: Occurrences) -> pa.Table:
    return pa.table(
        [later.hashes.view(np.int64), later.doc_ids, later.tags, earlier.doc_ids],
        schema=_SHARED_SIGNATURE_SCHEMA,
    )


def _assign_cells(
    texts: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``n_bytes`` rows such that any two similar documents share a cell."""
    n_signatures = profiles.agg(F.sum("n_signatures")).first()[0] or 0
    shared_signatures = stored(
        DuplicateHashSearch(
            partial(_compute_signatures, similarity),
            _build_shared_signatures,
            _SHARED_SIGNATURE_SCHEMA,
        ).run(texts, n_signatures)
    )
    leaders = shared_signatures.groupBy("signature").agg(
        F.min("earlier_id").alias("leader")
    )
    signatures_with_leader = salted_lookup_join(
        shared_signatures.drop("earlier_id"), leaders, ["signature"], ["doc_id"]
    )
    sketches = profiles.select("doc_id", F.inline("sketches"))

    # For each sketch, skip the n_spare segments with the smallest leader ids and select the rest.
    leader_window = Window.partitionBy("doc_id", "band").orderBy("leader")
    leader_assignments = (
        signatures_with_leader.groupBy("doc_id", "band", "leader")
        .count()
        .withColumn("n_so_far", F.sum("count").over(leader_window))
        .join(sketches, ["doc_id", "band"])
        .where(F.col("n_so_far") > F.col("n_spare"))
        .select(
            F.col("leader").alias("cell"),
            F.explode(F.array("doc_id", "leader")).alias("doc_id"),
        )
    )
    # The few sketches that must select an empty segment share one extra cell per band.
    sparse_assignments = sketches.where(F.col("n_spare") < 0).select(
        F.xxhash64("band"), "doc_id"
    )
    doc_sizes = profiles.groupBy("doc_id").agg(F.max("n_bytes").alias("n_bytes"))
    return stored(
        leader_assignments.union(sparse_assignments)
        .distinct()
        .join(doc_sizes, "doc_id")
    )


def _count_blocks(block_docs: int, condition: Column) -> Column:
    """Build an aggregate for the number of blocks the matching rows need, by row count and byte size."""
    n_bytes = F.sum(F.when(condition, F.col("n_bytes")).otherwise(0))
    return F.ceil(
        F.greatest(F.count_if(condition) / block_docs, n_bytes / _BLOCK_BYTES)
    )


def _block(n_blocks_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id", F.lit(seed)), F.col(n_blocks_col))


def _tile_struct(row: Column, column: Column) -> Column:
    return F.struct(
        row.cast("long").alias("tile_row"), column.cast("long").alias("tile_column")
    )


def _find_similar_pairs(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, block_docs: int
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within the cells."""
    block_counts = members.groupBy("cell").agg(
        _count_blocks(block_docs, F.lit(True)).alias("n_blocks")
    )
    members = stored(salted_lookup_join(members, block_counts, ["cell"], ["doc_id"]))
    is_large = F.col("n_blocks") > 1
    tiles_by_seed = F.array(
        *(_tile_struct(F.lit(seed), _block("n_blocks", seed)) for seed in range(2))
    )
    tile_cols = F.inline(F.slice(tiles_by_seed, 1, is_large.cast("int") + 1))
    edges = _search(
        members.select("*", F.col("doc_id").alias("component_id"), tile_cols),
        texts,
        similarity,
    )
    large_cell_members = members.where(is_large)
    if large_cell_members.isEmpty():
        return edges
    components = connected_components(edges)
    tiles = _assign_pending_tiles(
        stored(_with_component_id(large_cell_members, components)), block_docs
    )
    return components.union(_search(tiles, texts, similarity))


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(rows, components, ["doc_id"]).withColumn(
        "component_id", component_id
    )


def _assign_pending_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign documents to tiles covering all pairs in a cell, except pairs within its largest component.

    Blocks outside that component are numbered first. Tile (i, j) contains blocks i and j, for i <= j.
    """
    component_sizes = members.groupBy("cell", "component_id").count()
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component_id")).component_id.alias("main_id")
    )
    members = stored(
        salted_lookup_join(members, largest_components, ["cell"], ["doc_id"])
    )
    in_largest = F.col("component_id") == F.col("main_id")
    block_counts = members.groupBy("cell").agg(
        _count_blocks(block_docs, ~in_largest).alias("n_outside"),
        _count_blocks(block_docs, in_largest).alias("n_inside"),
    )
    n_outside = F.col("n_outside")
    pending_members = salted_lookup_join(
        members, block_counts.where(n_outside > 0), ["cell"], ["doc_id"], "inner"
    )
    block_id = F.when(in_largest, n_outside + _block("n_inside", 0)).otherwise(
        _block("n_outside", 0)
    )
    other_block_ids = F.sequence(
        F.lit(0), n_outside + F.when(in_largest, 0).otherwise(F.col("n_inside")) - 1
    )
    tiles = F.transform(
        other_block_ids,
        lambda other: _tile_struct(
            F.least(block_id, other), F.greatest(block_id, other)
        ),
    )
    return stored(
        pending_members.select(
            "cell", "doc_id", "n_bytes", "component_id", F.inline(tiles)
        )
    )


def _search(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges from each component to the smallest component id it merges with in a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["component_id"].to_numpy()
        merged_ids = similarity.merge_classes(
            similarity.sets(tile["text"]), component_ids
        )
        return pa.table({"doc_id": component_ids, "other_id": merged_ids}).filter(
            component_ids != merged_ids
        )

    return stored(
        _group_texts_by_tile(tiles, texts).applyInArrow(
            find_tile_edges, "doc_id long, other_id long"
        )
    )


def _group_texts_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    """Join texts to their tile assignments, then repartition and group by tile."""
    n_bytes = tiles.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        io_task_count(tiles.sparkSession), math.ceil(n_bytes / _TASK_BYTES)
    )
    tile_texts = tiles.select(*_TILE_KEY, "doc_id", "component_id").join(
        texts.hint("merge"), "doc_id"
    )
    return tile_texts.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
