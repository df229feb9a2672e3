"""Joins that handle skewed keys."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    VariantType,
)

from tallyard.runtime import (
    get_broadcast_threshold,
    materialize,
    get_shuffle_parallelism,
)

# Any key outside the 256 most frequent accounts for less than 1/256 of the rows.
MAX_HOT_KEYS = 256
_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup with few rows per key, using a broadcast join if it is small and a salted join otherwise.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Null keys never match.
    """
    return make_lookup_joiner(lookup_df, on, how)(df)


def make_lookup_joiner(
    lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `join_lookup` function that materializes and measures the lookup only once."""
    lookup_df, n_bytes = _materialize_and_measure(lookup_df)
    if n_bytes <= get_broadcast_threshold(lookup_df.sparkSession):
        return lambda df: df.join(broadcast(lookup_df), list(on), how)
    return lambda df: salted_join(df, lookup_df, on, how)


def _materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and estimate its size in bytes in the same pass. Task retries can only inflate the estimate."""
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema),
        lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)),
    )
    metric_name = f"size_{uuid.uuid4().hex}"
    observed_df = df.observe(metric_name, F.sum(row_bytes))
    materialized_df = materialize(observed_df)
    # An `Observation` would block on a listener event, which a busy cluster may drop.
    return (
        materialized_df,
        observed_df._jdf.queryExecution().observedMetrics().apply(metric_name).get(0)
        or 0,
    )


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    return coalesce(octet_length(to_json(field.name)), lit(0)) * 2


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across all tasks.

    Only the lookup rows for hot keys are replicated. Join keys must have the same types on both sides.
    """
    n_salts = get_shuffle_parallelism(df.sparkSession)
    key_hash = xxhash64(*on)
    key_counts_df = (
        df.groupBy(key_hash.alias("key")).count().filter(col("count") > n_salts)
    )
    is_hot = key_hash.isin(
        [row.key for row in key_counts_df.orderBy(desc("count")).head(MAX_HOT_KEYS)]
    )

    # Use a hash rather than a random number so that a row gets the same salt when its task is retried.
    row_salt = pmod(
        F.hash(spark_partition_id(), *map(_to_hashable_column, df.schema)), n_salts
    )
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted_df = df.withColumn(salt_col, when(is_hot, row_salt).otherwise(0))
    lookup_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn(salt_col, explode(lookup_salts))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def _to_hashable_column(field: StructField) -> Column:
    """Quote the column and cast complex types to string: Spark cannot hash maps or variants, even when nested."""
    column = col(f"`{field.name.replace('`', '``')}`")
    is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return column if is_primitive else column.cast("string")


def with_group_stats(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. They are null for rows with a null grouping key.

    Unlike a window function, this aggregates before the shuffle and never moves a whole group into one task.
    """
    stats_df = df.groupBy(*by).agg(
        *[column.alias(name) for name, column in aggregates.items()]
    )
    return join_lookup(df, stats_df, by)


def left_join_distinct(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to the deduplicated `right_df`. Distinct rows that share a join key each produce a match.

    Spark cannot split a skewed key on the right side of a left join, but it can on both sides of an
    inner join, so matched and unmatched rows are computed separately.
    """
    right_df = right_df.distinct()
    unmatched_df = join_lookup(
        left_df, right_df.select(*on).distinct(), on, "left_anti"
    )
    return union_tables(left_df.join(right_df, list(on)), unmatched_df)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by whether their key exists in `keys_df`."""
    distinct_keys_df = keys_df.select(*on).distinct().withColumn("_known", lit(True))
    flagged_df = join_lookup(df, distinct_keys_df, on)
    return (
        flagged_df.filter(col("_known")).select(*df.columns),
        flagged_df.filter(col("_known").isNull()).select(*df.columns),
    )


def find_duplicate_key_rows(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys_df = df.groupBy(*on).count().filter(col("count") > 1).select(*on)
    return join_lookup(df, duplicate_keys_df, on, "left_semi")


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
