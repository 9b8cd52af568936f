"""Bloom filters stored as tables, built with an aggregation and probed with a join.

In the stored filter each key sets a few bits in one 4 KiB block. Each block is a row, so the filter
need not fit in one process's memory. ``prefilter`` uses 64-bit blocks and is small enough to broadcast.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.operators.joins import salted_lookup_join
from baleyard.workspace import materialize

_BLOCK_BITS = 32768

# 16 bits and 5 probes per key give about 0.14% false positives.
_BITS_PER_KEY = 16
_N_PROBES = 5

# Caps the bitmap at 8 MiB. The false positive rate climbs beyond a few tens of millions of keys.
_MAX_PREFILTER_WORDS = 2**20
_KEYS_PER_WORD = 2


def _block(digest: Column, n_blocks: int) -> Column:
    return F.pmod(digest, F.lit(n_blocks)).alias("block_no")


def _bit_positions(digest: Column) -> list[Column]:
    return [
        F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(_BLOCK_BITS))
        for probe in range(_N_PROBES)
    ]


def key_digest(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("digest")


def build_bloom_filter(digests: DataFrame) -> DataFrame:
    """Build a Bloom filter from materialized ``key_digest`` values, using two bytes per distinct key."""
    digest = F.col("digest")
    n_keys = digests.agg(F.approx_count_distinct(digest)).first()[0]
    n_blocks = max(1, math.ceil(n_keys * _BITS_PER_KEY / _BLOCK_BITS))
    # Repartition by block before aggregating, or each task would shuffle a whole block per key.
    return (
        digests.distinct()
        .select(digest, _block(digest, n_blocks))
        .repartition("block_no")
        .select("block_no", F.explode(F.array(*_bit_positions(digest))).alias("bit"))
        .groupBy("block_no")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .withColumn("n_blocks", F.lit(n_blocks).cast("long"))
    )


def might_contain(df: DataFrame, blocks: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``: true for every ``digest`` in the stored filter, with rare false positives."""
    digest = F.col("digest")
    n_blocks = blocks.agg(F.max("n_blocks")).first()[0] or 1

    def is_bit_set(position: Column) -> Column:
        byte = F.substring(
            F.col("bits"), (F.shiftright(position, 3) + 1).cast("int"), 1
        )
        return (
            F.bit_get(
                F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
            )
            == 1
        )

    is_match = F.coalesce(
        F.least(*map(is_bit_set, _bit_positions(digest))), F.lit(False)
    )
    probe_df = materialize(df.select("*", _block(digest, n_blocks)))
    return salted_lookup_join(probe_df, blocks, ["block_no"], df.columns).select(
        *df.columns, is_match.alias(output_col)
    )


def prefilter(
    df: DataFrame, join_key: str, keys_df: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Drop most rows whose ``join_key`` is not in ``keys_df``, without shuffling ``df``.

    Apply before a join to avoid shuffling unmatched rows. ``keys_df`` is counted unless ``n_keys``
    is given. The broadcast size is bounded regardless of the number of keys.
    """
    return split_by_prefilter(df, join_key, keys_df, n_keys)[0]


def split_by_prefilter(
    df: DataFrame, join_key: str, keys_df: DataFrame, n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``prefilter`` and rows whose key is definitely not in ``keys_df``."""
    n_words = min(
        (n_keys or keys_df.count()) // _KEYS_PER_WORD + 1, _MAX_PREFILTER_WORDS
    )
    digest = F.xxhash64(join_key)
    word_no = F.shiftrightunsigned(digest, 24) % n_words
    bit_positions = (
        F.shiftright(digest, start).bitwiseAND(63).cast("int")
        for start in range(0, 24, 6)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    filter_df = keys_df.groupBy(word_no.alias("_word_no")).agg(
        F.bit_or(mask).alias("_word")
    )
    filter_df = F.broadcast(filter_df).alias("_filter")
    is_match = (word_no == F.col("_filter._word_no")) & (
        F.col("_filter._word").bitwiseAND(mask) == mask
    )
    return df.join(filter_df, is_match, "left_semi"), df.join(
        filter_df, is_match, "left_anti"
    )
