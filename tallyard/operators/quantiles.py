"""Exact and approximate quantiles, quantile bins and equal-weight buckets.

Spark's `percentile` and `median` hold all of a group's distinct values in one task. These
operators compute value counts first and find the target ranks with a distributed running total, so
they stay exact at any size. Null, NaN and infinite values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    expr,
    greatest,
    isnan,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tallyard.functions.numeric import as_column, constant_array, is_finite
from tallyard.operators.ordering import with_running_aggregate
from tallyard.runtime import materialize

# Sums of fractional weights have rounding errors; a total this close to a threshold counts as reaching it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def quantile_cuts(
    df: DataFrame, value: str, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the quantiles at 1/n, 2/n, ... 1 of each group, as `cut_no` and `cut_value`.

    Cut i lies at position (N - 1) * i / n of the N sorted values, interpolated linearly.
    """
    grouped = df.filter(is_finite(value)).groupBy(
        *by, col(value).cast("double").alias("value")
    )
    return cuts_from_counts(materialize(grouped.count()), n, by)


def cuts_from_counts(counts: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute `quantile_cuts` from a table of each group's distinct `value`s and their `count`."""
    if n < 1:
        raise ValueError("the number of quantiles must be at least 1")
    ranked = with_running_aggregate(
        counts, "through", "count", ["value"], by, total="size"
    )

    # A value occupies positions `through - count` to `through - 1`, and contributes to the cuts less
    # than one position away. Integer arithmetic keeps a cut exact when it falls on a value.
    ranked = ranked.selectExpr(
        "*",
        f"if(through = count, 1, (through - count - 1) * {n} div (size - 1) + 1) as first_cut",
        f"if(through = size, {n}, (through * {n} - 1) div (size - 1)) as last_cut",
    )
    cut_bounds = (
        ranked.filter("first_cut <= last_cut")
        .withColumn("cut_no", explode(sequence("first_cut", "last_cut")))
        .groupBy(*by, "cut_no", "size")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    cut = expr(f"low + (high - low) * ((size - 1) * cut_no % {n} / {n})")
    return cut_bounds.select(*by, col("cut_no").cast("int"), cut.alias("cut_value"))


def approximate_cuts(
    df: DataFrame, value: str, n: int, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate `quantile_cuts` in one scan with a mergeable sketch, and add the exact `n_values`.

    Each cut is an input value whose rank is off by at most `rank_error` times the number of values;
    the last cut is the maximum.
    """
    probabilities = array(*[lit(i / n) for i in range(1, n + 1)])
    sketch = df.filter(is_finite(value)).agg(
        percentile_approx(value, probabilities, round(1 / rank_error)).alias("cuts"),
        F.max(value).alias("top"),
        count(value).alias("n_values"),
    )
    cuts = sketch.select(posexplode("cuts").alias("index", "cut"), "top", "n_values")
    return cuts.selectExpr(
        "index + 1 as cut_no",
        f"double(if(index + 1 = {n}, top, cut)) as cut_value",
        "n_values",
    )


def column_cuts(
    df: DataFrame, columns: Sequence[str], n: int
) -> dict[str, list[float]]:
    """Compute each column's n - 1 interior cuts in one pass; a column without values gets an empty list."""
    values = df.select([col(c).cast("double") for c in columns])
    values = values.unpivot([], list(columns), "column_name", "value")
    cuts = {column: [] for column in columns}
    for column, cut_no, cut in sorted(
        quantile_cuts(values, "value", n, ["column_name"]).collect()
    ):
        if cut_no < n:
            cuts[column].append(cut)
    return cuts


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median (the mean of the middle two for even counts), or None if it has no values."""
    return {
        name: cuts[0] if cuts else None
        for name, cuts in column_cuts(df, columns, 2).items()
    }


def group_medians(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Return one row per group that has values, with its median in column `name`."""
    medians_df = quantile_cuts(df, value, 2, by).filter("cut_no = 1")
    return medians_df.select(*by, col("cut_value").alias(name))


def quantile_bin(value: Column | str, cuts: Sequence[float]) -> Column:
    """Return the bin index: the number of `cuts` strictly below the value, so equal values share a bin."""
    value = as_column(value)
    cuts_below = F.filter(constant_array(cuts, "double"), lambda cut: cut < value)
    return when(value.isNotNull() & ~isnan(value), array_size(cuts_below))


def filter_valid_weighted_rows(df: DataFrame, value: str, weight: str) -> DataFrame:
    """Keep the rows valid for weighted statistics: those with a finite value and a finite, positive weight."""
    return df.filter(is_finite(value) & is_finite(weight) & (col(weight) > 0))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def weighted_bucket_means(
    df: DataFrame, value: str, weight: str | None, n: int = 100
) -> DataFrame:
    """Compute the mean of each of `n` equal-weight buckets, as `bucket` (1-based) and `bucket_mean`.

    A row on a boundary is split between buckets, and a row with a large weight may span several.
    """
    intervals = _cumulative_weight_intervals(df, value, weight, n)
    spanned_buckets = expr(
        f"sequence(least(floor(start) + 1, {n}), greatest(least(ceil(stop), {n}), 1))"
    )
    overlaps = intervals.withColumn("bucket", explode(spanned_buckets)).selectExpr(
        "int(bucket)",
        "value",
        "least(stop, bucket) - greatest(start, bucket - 1) as overlap",
    )
    # Clamp the mean to the bucket's value range so that rounding cannot make it decrease across buckets.
    mean = least(
        greatest(weighted_mean("value", "overlap"), F.min("value")), F.max("value")
    )
    return (
        overlaps.filter("overlap > 0").groupBy("bucket").agg(mean.alias("bucket_mean"))
    )


def weighted_bucket_medians(
    df: DataFrame, value: str, weight: str | None, n: int = 100
) -> DataFrame:
    """For each equal-weight `bucket`, return the smallest value whose cumulative weight reaches its midpoint."""
    bucket_ranges = _cumulative_weight_intervals(df, value, weight, n).selectExpr(
        "value",
        "greatest(floor(start + 0.5d), 1) as first_bucket",
        f"least(floor(stop * {_ROUNDING_TOLERANCE_FACTOR!r}d + 0.5d), {n}) as last_bucket",
    )
    return (
        bucket_ranges.filter("first_bucket <= last_bucket")
        .withColumn("bucket", explode(sequence("first_bucket", "last_bucket")))
        .groupBy(col("bucket").cast("int").alias("bucket"))
        .agg(F.min("value").alias("bucket_median"))
    )


def _cumulative_weight_intervals(
    df: DataFrame, value: str, weight: str | None, n: int
) -> DataFrame:
    """Return each distinct value's cumulative weight interval (`start`, `stop`), scaled to [0, `n`]."""
    if n < 1:
        raise ValueError("the number of buckets must be at least 1")
    weighted_df = df.select(
        col(value).cast("double").alias("value"),
        (col(weight) if weight else lit(1)).cast("double").alias("weight"),
    )
    value_weights = filter_valid_weighted_rows(weighted_df, "value", "weight").groupBy(
        "value"
    )
    value_weights = materialize(value_weights.agg(F.sum("weight").alias("weight")))
    return with_running_aggregate(
        value_weights, "through", "weight", ["value"], total="total"
    ).selectExpr(
        "value",
        f"greatest(through - weight, 0) / total * {n} as start",
        f"through / total * {n} as stop",
    )
