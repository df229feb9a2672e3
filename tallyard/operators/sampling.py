"""Deterministic hold-out splits, cross-validation folds and class balancing.

Assignments come from a hash of the row's key, so they are unaffected by reruns, task retries, row
order and other rows, and all rows with the same key stay together.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tallyard.functions.numeric import uniform_hash
from tallyard.functions.text import strip
from tallyard.operators.ordering import with_row_number
from tallyard.operators.summaries import MAX_LEVELS
from tallyard.runtime import collect_at_most, create_literal_df


def is_held_out(key: Column | str, fraction: float, seed: int) -> Column:
    """Return a predicate that is true for approximately `fraction` of the keys."""
    return uniform_hash(key, seed) < fraction


def random_fold(key: Column | str, n_folds: int, repeat: Column | int = 1) -> Column:
    """Return a 0-based fold index; each `repeat` is independent of the others and of any hold-out split."""
    return pmod(xxhash64(lit("fold"), lit(repeat), key), n_folds).cast("int")


def with_stratified_fold(
    df: DataFrame, key: str, label: str, n_folds: int
) -> DataFrame:
    """Add `fold`, assigning each label's rows round-robin in random order so its fold sizes differ by at most 1."""
    random_order = [xxhash64(lit("stratified"), key), key]
    numbered_df = with_row_number(df, "fold", random_order, [label])
    return numbered_df.withColumn("fold", ((col("fold") - 1) % n_folds).cast("int"))


def build_label_encoding(
    df: DataFrame,
    name: str,
    expected_classes: Iterable[str] = (),
    max_classes: int = MAX_LEVELS,
) -> DataFrame:
    """Return the trimmed classes of string column `name`, each with its `label` and `class_weight`.

    Labels are numbered from 0 in code-point order; `expected_classes` reserve a label even without rows.
    The weight is the total row count divided by the row count of the class.
    """
    counts = df.groupBy(strip(name).alias(name)).count().dropna()
    class_counts = dict(collect_at_most(counts, max_classes, "classes"))
    classes = sorted({*class_counts, *expected_classes})
    total = sum(class_counts.values())
    encoding_rows = [
        (c, label, total / class_counts[c])
        for label, c in enumerate(classes)
        if c in class_counts
    ]
    return create_literal_df(
        df.sparkSession, encoding_rows, f"{name} string, label int, class_weight double"
    )


def downsample_majority(
    df: DataFrame, label: str, order_by: Sequence[Column | str], ratio: float = 1.5
) -> DataFrame:
    """Downsample the majority class to `ratio` times the second largest, keeping its first rows by `order_by`."""
    top_classes = df.groupBy(label).count().orderBy(desc("count"), label).head(2)
    if len(top_classes) < 2:
        return df
    is_majority = col(label).eqNullSafe(top_classes[0][label])
    majority_df = with_row_number(df.filter(is_majority), "_position", order_by)
    downsampled_df = majority_df.filter(
        col("_position") <= round(ratio * top_classes[1]["count"])
    )
    return df.filter(~is_majority).unionByName(downsampled_df.drop("_position"))
