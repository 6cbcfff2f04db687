"""A Bloom filter backed by a DataFrame, so it can be built, stored and probed in parallel.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id hashes to one row of
eight 64-bit words and sets one bit in each. At 16 bits per id, the false positive rate is about
0.1%.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from viewledger.functions.nulls import all_not_null

BITS_PER_ID = 16
_WORDS = [f"word_{index}" for index in range(8)]


def build_bloom_filter(
    df: DataFrame, key: str, bits_per_id: int = BITS_PER_ID
) -> DataFrame:
    """Build a filter of non-null `key` values: one row per used block, with the filter size."""
    ids_df = df.select(key).filter(all_not_null(key))
    cardinality = ids_df.agg(approx_count_distinct(key, 0.02)).first()[0]
    num_blocks = max(1, math.ceil(cardinality * bits_per_id / (64 * len(_WORDS))))
    word_aggs = [bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS]
    blocks_df = ids_df.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        *word_aggs
    )
    return blocks_df.withColumn("blocks", lit(num_blocks).cast("bigint"))


def filter_definitely_absent(df: DataFrame, key: str, bloom_df: DataFrame) -> DataFrame:
    """Return rows whose `key` is definitely not in the Bloom filter. Expects one row per id."""
    size_row = bloom_df.select("blocks").first()
    if size_row is None:
        return df
    bits_set = [col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS]
    might_contain = coalesce(reduce(operator.and_, bits_set), lit(False))
    probe_df = df.withColumn("block", _block_index(key, size_row.blocks))
    return (
        probe_df.join(bloom_df, "block", "left")
        .filter(~might_contain)
        .select(*df.columns)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_mask(key: str, word: str) -> Column:
    position = pmod(xxhash64(key, lit(word)), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
