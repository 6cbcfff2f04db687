"""A skew-resistant equi-join and a helper to isolate hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewledger.session import fits_broadcast, get_shuffle_partitions

ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 10_000
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per join key.

    A lookup within Spark's broadcast threshold is broadcast, so `df` is not shuffled. Otherwise
    hot keys are salted, because adaptive query execution cannot split a skewed join whose other
    side is aggregated on the join key, as nearly every lookup here is. Falls back to a plain join
    if there are no hot keys.

    Hot key detection eagerly scans the key columns of `df`. If that is expensive, pass a cheaper
    DataFrame with the same hot keys as `sized_by`. It affects only partition balance, never the
    join result.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup join must be one of {_JOIN_TYPES}, not {how!r}")
    value_cols = [
        name
        for name in lookup_df.columns
        if name not in on and how in ("inner", "left")
    ]
    left = df
    right = lookup_df.select(*on, *value_cols)
    join_keys = list(on)
    if fits_broadcast(right):
        right = broadcast(right)
    elif (
        hot_keys_df := _find_hot_keys(df if sized_by is None else sized_by, on)
    ) is not None:
        left = _assign_salts(_with_salt_counts(left, hot_keys_df, on))
        right = _replicate_per_salt(_with_salt_counts(right, hot_keys_df, on))
        join_keys.append("_salt")
        if not nulls_match:
            # Force the join's own shuffle, which Spark would skip for single-partition input.
            left = left.repartition(*join_keys)
    right = right.select(*_prefix_columns(join_keys, "_lookup_"), *value_cols)
    joined_df = left.join(
        right, _join_conditions(join_keys, "_lookup_", nulls_match), how
    )
    return joined_df.select(*df.columns, *value_cols)


def split_hot_keys(df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key group fits in one task and rows with hot keys.

    Hot key detection eagerly scans the key columns. Only the hot key list is broadcast, and it is
    capped at `MAX_HOT_KEYS` entries.
    """
    hot_keys_df = _find_hot_keys(df, on)
    if hot_keys_df is None:
        return df, df.limit(0)
    hot_keys_df = broadcast(hot_keys_df)
    is_hot = _join_conditions(on, "_hot_", nulls_match=True)
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


def _assign_salts(df: DataFrame) -> DataFrame:
    """Salt hot-key rows by position, so even exact duplicates spread across `_salts` buckets.

    A retried task may read its rows in a different order but must assign the same salts, so
    hot-key rows are first sorted by content hash. Floating-point columns are only tie-breakers,
    since a recomputed sum can round differently.
    """
    num_salts = col("_salts")
    float_cols = [
        name for name, dtype in df.dtypes if "double" in dtype or "float" in dtype
    ]
    row_hash = when(num_salts > 1, xxhash64(*df.drop(*float_cols).columns))
    salt = pmod(xxhash64(monotonically_increasing_id()), num_salts).cast("int")
    return df.sortWithinPartitions(row_hash, *float_cols).withColumn("_salt", salt)


def _replicate_per_salt(lookup_df: DataFrame) -> DataFrame:
    return lookup_df.withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))


def _with_salt_counts(
    df: DataFrame, hot_keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `_salts`, the number of salt buckets for each row's key (1 unless the key is hot)."""
    is_hot = _join_conditions(on, "_hot_", nulls_match=True)
    return df.join(broadcast(hot_keys_df), is_hot, "left").fillna({"_salts": 1})


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return up to `MAX_HOT_KEYS` hot keys with their salt counts, or None if there are none.

    A key excluded by the cap has less than `1 / MAX_HOT_KEYS` of the rows and is joined unsalted.
    """
    max_salts = 4 * get_shuffle_partitions(df.sparkSession)
    num_salts = least(ceil(col("_rows") / ROWS_PER_SALT), lit(max_salts)).cast("int")
    hot_keys_df = (
        df.groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*_prefix_columns(on, "_hot_"), num_salts.alias("_salts"))
    )
    table = hot_keys_df.toArrow()
    return (
        df.sparkSession.createDataFrame(table, hot_keys_df.schema)
        if len(table)
        else None
    )


def _prefix_columns(names: Sequence[str], prefix: str) -> list[Column]:
    return [col(name).alias(prefix + name) for name in names]


def _join_conditions(
    names: Sequence[str], prefix: str, nulls_match: bool
) -> list[Column]:
    if nulls_match:
        return [col(name).eqNullSafe(col(prefix + name)) for name in names]
    return [col(name) == col(prefix + name) for name in names]
