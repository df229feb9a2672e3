"""Numeric column expressions that consistently represent missing values as SQL null."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    floor,
    from_json,
    least,
    lit,
    nanvl,
    nullif,
    shiftrightunsigned,
    try_reflect,
    when,
    xxhash64,
)

INFINITY = float("inf")


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks, for data-derived names that may contain dots or quotes."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal in a single call to Spark, whereas `lit` makes one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def nan_to_null(column: Column | str) -> Column:
    return nanvl(column, lit(None).cast("double"))


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(column) < INFINITY


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def null_where(column: Column | str, condition: Column) -> Column:
    """Null out values matching `condition`, such as sentinels or outliers, without dropping the row."""
    return when(condition, None).otherwise(as_column(column))


def zero_to_null(column: Column | str) -> Column:
    """Replace 0 with null, for columns that use 0 as a missing-value sentinel."""
    return nullif(column, lit(0))


def clip_lower(column: Column, lower_bound: float) -> Column:
    """Clip values below `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return when(column < lower_bound, lower_bound).otherwise(column)


def bin_by_thresholds(column: Column, thresholds: Sequence[float]) -> Column:
    """Return the 1-based index of the first threshold above the value, or 0 for no match or null."""
    cases = [
        when(column < threshold, index) for index, threshold in enumerate(thresholds, 1)
    ]
    return coalesce(*cases, lit(0))


def fixed_width_bin(column: Column, width: float, upper_bound: Column) -> Column:
    """Return the 0-based index into bins (0, w], (w, 2w], ..., or null if the bin exceeds `upper_bound`."""
    bin_number = ceil(when((column > 0) & is_finite(column), column / width))
    return when(
        bin_number * float(width) <= upper_bound, (bin_number - 1).try_cast("int")
    )


def equal_width_bin(
    column: Column, low: float, high: float, n_bins: int, tolerance: float = 0.0
) -> Column:
    """Return the value's index among `n_bins` equal-width bins over [low, high]. The last includes `high`."""
    if low == high:
        return lit(0)
    return least(
        floor(n_bins * (column - low) / (high - low) + tolerance), lit(n_bins - 1)
    ).cast("int")


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def student_two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic.

    Uses the regularized incomplete beta function from the Commons Math library bundled with Spark.
    """
    dof = dof.cast("double")
    beta = try_reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        dof / (dof + t * t),
        dof / 2,
        lit(0.5),
    )
    return when(t.isNotNull() & (dof >= 1), beta.cast("double"))
