"""Running aggregates and row numbers that avoid shuffling a whole group to one task.

A regular window puts all rows of a group, or of the table, into one task. Here the rows are
range-partitioned on sampled keys. Each range computes its own window and combines it with an offset
from the preceding ranges of its group, so a skewed group spreads over tasks in proportion to its size.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyard.functions.numeric import as_column, to_indicator
from tallyard.runtime import create_literal_df, get_shuffle_parallelism

# Sampled ranges vary in size; using several per task balances the load.
RANGES_PER_TASK = 16
MAX_RANGES = 2**16

# Per aggregate: the Spark function, and functions to merge two partial results as columns and as scalars.
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b), operator.add),
    "min": (F.min, least, min),
    "max": (F.max, greatest, max),
}


def with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    how: str = "sum",
    total: str | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add column `name` with the running sum, min or max of the numeric `value` within each group.

    The order is ascending with nulls first, and should have no ties. The current row is included only
    if `inclusive`. `total` names an extra column for the aggregate of the whole group. `df` is
    scanned three times and shuffled once, so materialize it first if it is expensive to compute.
    """
    aggregate, combine_columns, combine_scalars = _AGGREGATES[how]
    ranged_df = with_range_id(df, [*by, *order_by]).withColumn(
        "_slice", struct(*by, "_range")
    )
    subtotals = ranged_df.groupBy("_slice").agg(aggregate(value).alias("_subtotal"))
    offsets = (
        _range_offsets_by_group(subtotals, by, aggregate)
        if by
        else _global_range_offsets(subtotals, combine_scalars)
    )

    running_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return (
        ranged_df.withColumn("_own", aggregate(value).over(running_window))
        .join(offsets, "_slice")
        .select(
            *df.columns,
            combine_columns(col("_carried"), col("_own")).alias(name),
            *([col("_total").alias(total)] if total else []),
        )
    )


def _range_offsets_by_group(
    subtotals: DataFrame, by: Sequence[str], aggregate: Callable
) -> DataFrame:
    """Aggregate the subtotals preceding each range. Even a large group has only one row per range."""
    group_window = Window.partitionBy(*[f"_slice.{key}" for key in by])
    preceding_window = group_window.orderBy("_slice._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        "_slice",
        aggregate("_subtotal").over(preceding_window).alias("_carried"),
        aggregate("_subtotal").over(group_window).alias("_total"),
    )


def _global_range_offsets(subtotals: DataFrame, combine: Callable) -> DataFrame:
    """Compute range offsets on the driver for an ungrouped table, which has just one subtotal per range."""
    offsets, running_total = [], None
    for slice_key, subtotal in sorted(subtotals.collect()):
        offsets.append((slice_key.asDict(), running_total))
        if subtotal is not None:
            running_total = (
                subtotal if running_total is None else combine(running_total, subtotal)
            )
    dtype = dict(subtotals.dtypes)["_subtotal"]
    schema = f"_slice struct<_range int>, _carried {dtype}, _total {dtype}"
    return broadcast(
        create_literal_df(
            subtotals.sparkSession, [(*row, running_total) for row in offsets], schema
        )
    )


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the 1-based row number per group, ordered as in `with_running_aggregate`."""
    return with_running_aggregate(df, name, lit(1), order_by, by)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows of each group.

    For `n` up to 1,000 Spark also applies the limit before the shuffle, so a skewed group shuffles
    only `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def rank_top_n(
    df: DataFrame, name: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows in ascending order, with their 1-based rank in column `name`."""
    sort_key = struct(*order_by).alias("_order")
    sorted_rows = sort_array(collect_list(struct(sort_key, *df.columns)))
    ranked_df = (
        df.orderBy(*order_by)
        .limit(n)
        .select(posexplode(sorted_rows).alias("_index", "_row"))
    )
    return ranked_df.select((col("_index") + 1).alias(name), "_row.*").drop("_order")


def with_range_id(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Add `_range`, a range id that is non-decreasing in the keys. Sampling affects only range balance."""
    key_names = [f"key_{i}" for i in range(len(keys))]
    key_cols = [as_column(key).alias(name) for key, name in zip(keys, key_names)]
    keys_df = df.select(*key_cols)
    n_ranges = min(
        RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession), MAX_RANGES
    )

    # Taking the minimum hash in each hash bucket gives a uniform sample without needing a row count.
    key_hash = xxhash64(*key_names)
    sample = (
        keys_df.groupBy(pmod(key_hash, n_ranges - 1))
        .agg(*[min_by(name, key_hash).alias(name) for name in key_names])
        .orderBy(*key_names)
        .select(to_json(struct(*key_names)))
    )
    bounds = [row[0] for row in sample.head(n_ranges)]

    # Binary search with one projection per step, so that it stays within whole-stage codegen.
    ranged_df = df.withColumns({"_key": struct(*key_cols), "_range": lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots_json = lit(f"[{','.join(bounds[2**bit - 1 :: 2 ** (bit + 1)])}]")
        pivot = get(from_json(pivots_json, ArrayType(keys_df.schema)), "_range")
        ranged_df = ranged_df.withColumn(
            "_range", 2 * col("_range") + to_indicator(col("_key") >= pivot)
        )
    return ranged_df.drop("_key")
