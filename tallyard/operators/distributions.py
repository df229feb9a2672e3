"""Aggregates for density, box and scatter plots. The output stays small regardless of input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    posexplode,
    struct,
    when,
)

from tallyard.functions.numeric import constant_array, equal_width_bin, is_finite
from tallyard.operators.joins import join_lookup
from tallyard.operators.quantiles import cuts_from_counts
from tallyard.runtime import materialize

# The Gaussian kernel is below 2e-22 of its peak beyond 10 bandwidths. Within that radius, 8 cells
# per bandwidth and 14 series terms keep the relative error under 1e-13.
KERNEL_RADIUS = 10
CELLS_PER_BANDWIDTH = 8
SERIES_TERMS = 14
# Rounding tolerance, as a fraction of bin width: a value this close below an edge is treated as on it.
EDGE_TOLERANCE = 1e-9


def density(
    df: DataFrame, value_col: str, by: Sequence[str], n_points: int = 1000
) -> DataFrame:
    """Estimate each group's Gaussian kernel `density` at `n_points` equally spaced values of `x`.

    The grid points, indexed by `point_no`, span the group's range plus half that range on each side.
    The bandwidth follows Scott's rule. Groups with a null key or a single distinct value produce no rows.

    To avoid a cross join of values and grid points, values are aggregated into power moments of narrow
    cells, which give the kernel sum to within rounding error (the fast Gauss transform of Greengard and
    Strain, 1991). Each cell is then evaluated only at nearby grid points.
    """
    values_df = (
        df.filter(is_finite(value_col))
        .select(*by, col(value_col).alias("value"))
        .dropna()
    )
    grids_df = materialize(
        values_df.groupBy(*by)
        .agg(
            expr("count(*) as n"),
            expr("stddev_samp(value) * pow(count(*), -0.2d) as bandwidth"),
            expr("min(value) - (max(value) - min(value)) / 2 as origin"),
            expr(f"2 * (max(value) - min(value)) / {n_points - 1} as step"),
        )
        .filter("step > 0")
    )

    # Positions are measured in bandwidths from the first grid point.
    offsets_df = (
        join_lookup(values_df, grids_df, by, "inner")
        .selectExpr(*grids_df.columns, "(value - origin) / bandwidth as at")
        .selectExpr(
            "*", f"rint(at * {CELLS_PER_BANDWIDTH}) / {CELLS_PER_BANDWIDTH} as centre"
        )
        .selectExpr(
            "*", "at - centre as offset", "exp(-pow(at - centre, 2) / 2) as damping"
        )
    )
    moments_sql = ", ".join(
        f"sum({' * '.join(['damping'] + ['offset'] * k)}) / {math.factorial(k)}"
        for k in reversed(range(SERIES_TERMS))
    )
    cells_df = offsets_df.groupBy(*grids_df.columns, "centre").agg(
        expr(f"array({moments_sql}) as moments")
    )

    first_point_sql = (
        f"greatest(floor((centre - {KERNEL_RADIUS}) * bandwidth / step), 0)"
    )
    last_point_sql = (
        f"least(ceil((centre + {KERNEL_RADIUS}) * bandwidth / step), {n_points - 1})"
    )
    kernel_sum_sql = "exp(-z * z / 2) * aggregate(moments, 0d, (series, moment) -> series * z + moment)"
    contributions_df = (
        cells_df.selectExpr(
            "*",
            f"explode(sequence(int({first_point_sql}), int({last_point_sql}))) as point_no",
        )
        .selectExpr("*", "point_no * step / bandwidth - centre as z")
        .selectExpr(*grids_df.columns, "point_no", f"{kernel_sum_sql} as kernels")
    )
    zero_fill_df = grids_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) point_no", "0d kernels"
    )
    return (
        contributions_df.unionByName(zero_fill_df)
        .groupBy(*grids_df.columns, "point_no")
        .agg(expr("sum(kernels) / (n * bandwidth * sqrt(2 * pi())) as density"))
        .selectExpr(*by, "point_no", "origin + point_no * step as x", "density")
    )


def box_stats(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute the size `n`, exact quartiles, whiskers and outlier count of each group with a non-null key.

    Whiskers extend to the most extreme values within `iqr_multiplier` interquartile ranges of the box.
    """
    values_df = df.filter(is_finite(value_col)).dropna(subset=list(by))
    counts_df = materialize(
        values_df.groupBy(*by, col(value_col).cast("double").alias("value")).count()
    )
    quartiles = [
        expr(f"max(if(cut_no = {i}, cut_value, null)) as q{i}") for i in (1, 2, 3)
    ]
    quartiles_df = cuts_from_counts(counts_df, 4, by).groupBy(*by).agg(*quartiles)

    fence_distance = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = col("value").between(
        col("q1") - fence_distance, col("q3") + fence_distance
    )
    return (
        join_lookup(counts_df, quartiles_df, by)
        .groupBy(*by, "q1", "q2", "q3")
        .agg(
            F.sum("count").alias("n"),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
        .select(*by, "n", "q1", "q2", "q3", "whisker_low", "whisker_high", "n_outliers")
    )


def pair_histogram(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Count rows as `n` by group, `x_bin` and `y_bin`. Each axis is binned over its range across all groups."""
    finite_df = materialize(df.filter(is_finite(x) & is_finite(y)).select(*by, x, y))
    x_min, x_max, y_min, y_max = finite_df.agg(
        F.min(x), F.max(x), F.min(y), F.max(y)
    ).first()
    return finite_df.groupBy(
        *by,
        equal_width_bin(col(x), x_min, x_max, bins).alias("x_bin"),
        equal_width_bin(col(y), y_min, y_max, bins).alias("y_bin"),
    ).agg(count("*").alias("n"))


def pair_histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count rows as `n` by `bin_a` and `bin_b` for each column pair with `variable_a` <= `variable_b`.

    Each column uses the same bins in every pair, spanning the range of its finite values. A pair counts
    only rows where both values are finite. One scan computes the ranges and a second counts all pairs.
    """
    names = sorted(columns)
    values_df = materialize(
        df.select([when(is_finite(c), col(c).cast("double")).alias(c) for c in names])
    )
    ranges = values_df.agg(
        *[struct(F.min(name), F.max(name)) for name in names]
    ).first()

    def assign_bin(name: str, low: float, high: float) -> Column:
        return when(
            isnotnull(name), equal_width_bin(col(name), low, high, bins, EDGE_TOLERANCE)
        )

    bin_pairs_df = (
        values_df.select(
            array(
                *[assign_bin(name, *bounds) for name, bounds in zip(names, ranges)]
            ).alias("bins")
        )
        .select("bins", posexplode("bins").alias("a", "bin_a"))
        .select("a", "bin_a", posexplode("bins").alias("b", "bin_b"))
        .filter("a <= b and bin_a is not null and bin_b is not null")
    )
    variable_cols = [
        constant_array(names, "string")[col(side)].alias(f"variable_{side}")
        for side in "ab"
    ]
    counts_df = bin_pairs_df.groupBy("a", "b", "bin_a", "bin_b").agg(
        count("*").alias("n")
    )
    return counts_df.select(*variable_cols, "bin_a", "bin_b", "n")
