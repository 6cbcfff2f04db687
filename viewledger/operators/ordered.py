"""Exact running totals, lagged values and medians over groups too large for one task.

A plain window sorts each group in a single task. These operators first range-partition the data
into evenly sized slices, so a large group spans many slices, and evaluate windows per slice. The
carry (the aggregate of the group's other slices) is merged in afterwards. Only groups that cross
a partition boundary need a carry, so there are at most two carry rows per slice, and they are
broadcast.

Rows with equal `keys` and `order` values go to the same slice. Aggregate such ties first, or add
a unique column as the final sort key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from viewledger.functions.nulls import all_not_null
from viewledger.session import materialize

_SLICE = "_slice"


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<column>_before` and `<column>_total` for each column in `value_cols`.

    The first is the sum of the group's preceding rows, starting at 0; the second is the group
    total. If `keys` is empty, the whole DataFrame is one group.
    """
    slice_window = Window.partitionBy(*keys, _SLICE)
    sum_cols = []
    for column in value_cols:
        earlier_sum = zeroifnull(f"_earlier_{column}")
        later_sum = zeroifnull(f"_later_{column}")
        prefix_sum = earlier_sum + zeroifnull(
            F.sum(column).over(_preceding_window(slice_window, order))
        )
        group_total = (
            earlier_sum + zeroifnull(F.sum(column).over(slice_window)) + later_sum
        )
        sum_cols += [
            prefix_sum.alias(f"{column}_before"),
            group_total.alias(f"{column}_total"),
        ]
    return _slices_with_carry(rows, keys, order, value_cols, F.sum).select(
        *rows.columns, *sum_cols
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as column `name`."""
    counts_df = with_running_totals(
        rows.withColumn("rows", lit(1)), keys, order, ["rows"]
    )
    return counts_df.select(*rows.columns, (col("rows_before") + 1).alias(name))


def with_running_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], column: str
) -> DataFrame:
    """Add `<column>_before`, the maximum non-null value over the group's preceding rows.

    For values that increase with the sort order, such as timestamps and sequence numbers, this is
    the previous value.
    """
    slice_max = F.max(column).over(
        _preceding_window(Window.partitionBy(*keys, _SLICE), order)
    )
    running_max = greatest(slice_max, f"_earlier_{column}").alias(f"{column}_before")
    return _slices_with_carry(rows, keys, order, [column], F.max).select(
        *rows.columns, running_max
    )


def with_middle_flag(
    counts_df: DataFrame,
    keys: Sequence[str],
    column: str,
    copies: str,
    *,
    sliced: bool = True,
) -> DataFrame:
    """Add `is_middle` to a frequency table, flagging each group's one or two middle values.

    `counts_df` has one row per group and value, with the frequency in the column named by `copies`.
    Pass `sliced=False` if every group is known to fit in one task; input that is already
    partitioned by `keys` then needs no shuffle.
    """
    if sliced:
        cumulative_df = with_running_totals(counts_df, keys, [column], [copies])
    else:
        group_window = Window.partitionBy(*keys)
        cumulative_df = counts_df.select(
            "*",
            zeroifnull(
                F.sum(copies).over(_preceding_window(group_window, [column]))
            ).alias(f"{copies}_before"),
            F.sum(copies).over(group_window).alias(f"{copies}_total"),
        )
    offset = col(f"{copies}_before")
    count = col(copies)
    is_middle = (count > 0) & col(f"{copies}_total").between(
        2 * offset, 2 * (offset + count)
    )
    return cumulative_df.select(*counts_df.columns, is_middle.alias("is_middle"))


def median_of(column: str) -> Column:
    """Return a median aggregate that averages the values flagged by `with_middle_flag`."""
    return avg(when(col("is_middle"), col(column)))


def exact_medians(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute each group's median as column `name`, ignoring nulls and omitting all-null groups."""
    counts_df = (
        rows.filter(all_not_null(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )
    flagged_df = with_middle_flag(counts_df, keys, column, "copies")
    return flagged_df.groupBy(*keys).agg(median_of(column).alias(name))


def _preceding_window(window: WindowSpec, order: Sequence[Column | str]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _slices_with_carry(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add each row's slice id and aggregate `value_cols` over its group's earlier and later slices.

    Spark picks range boundaries by sampling, so the slices are materialized before being read twice.
    """
    sliced_df = rows.repartitionByRange(*keys, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    if not keys:
        sliced_df = sliced_df.withColumn("_whole_table", lit(True))
        keys = ["_whole_table"]
    sliced_df = materialize(sliced_df)

    group_window = Window.partitionBy(*keys)
    windows = {
        "earlier": _preceding_window(group_window, [_SLICE]),
        "later": _preceding_window(group_window, [desc(_SLICE)]),
    }
    carry_cols = [
        agg_func(column).over(window).alias(f"_{name}_{column}")
        for name, window in windows.items()
        for column in value_cols
    ]
    join_key = struct(*keys, _SLICE)
    carry_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(*[agg_func(column).alias(column) for column in value_cols])
        .select(
            join_key.alias("_piece"),
            F.count("*").over(group_window).alias("_pieces"),
            *carry_cols,
        )
        .filter(col("_pieces") > 1)
    )
    return sliced_df.join(broadcast(carry_df), join_key == col("_piece"), "left")
