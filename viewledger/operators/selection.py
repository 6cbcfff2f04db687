"""Select the top rows per group or overall, and union DataFrames by column name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from viewledger.session import get_shuffle_partitions

MAX_SALT_BUCKETS = 1024


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def first_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the first row of each group by `order`, plus any named aggregates of the group.

    `order` takes column names or sort keys from `functions.ordering`. Partial aggregation means
    each task shuffles only one row per group, regardless of how many duplicates it reads.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_chosen")
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = df.groupBy(*keys).agg(first_row, *extra_aggs)
    return aggregated_df.select(*keys, "_chosen.*", *aggregates).select(
        *df.columns, *aggregates
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], id_col: str, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in a new `position` column.

    Ties are broken by ascending `id_col`, which must be unique within a group. Each group is first
    salted on that column and ranked per salt bucket, so its final ranking processes at most
    `k * MAX_SALT_BUCKETS` rows, regardless of group size.
    """
    num_buckets = min(get_shuffle_partitions(df.sparkSession), MAX_SALT_BUCKETS)
    salted_window = Window.partitionBy(*keys, pmod(xxhash64(id_col), lit(num_buckets)))
    group_window = Window.partitionBy(*keys)
    for window in (salted_window, group_window):
        position = row_number().over(window.orderBy(*order, id_col))
        df = df.withColumn("position", position).filter(col("position") <= k)
    return df


def top_overall(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows overall, with a 1-based rank in a new leading `position` column.

    `order` takes column names or sort keys from `functions.ordering`. Each task keeps only its
    local top `k`, which avoids a global sort.
    """
    keyed_df = df.select(struct(*order).alias("key"), struct(*df.columns).alias("row"))
    top_df = keyed_df.orderBy("key").limit(k)
    ranking_df = top_df.agg(
        sort_array(collect_list(struct("key", "row"))).alias("ranking")
    )
    indexed_df = ranking_df.select(posexplode("ranking.row").alias("index", "row"))
    return indexed_df.select((col("index") + 1).alias("position"), "row.*")
