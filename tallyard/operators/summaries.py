"""Summary statistics and data profiling, for one or more groupings in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from tallyard.functions.numeric import constant_array, to_indicator, is_finite, quoted
from tallyard.operators.joins import join_lookup, union_tables
from tallyard.operators.quantiles import cuts_from_counts
from tallyard.runtime import collect_at_most, create_literal_df, materialize

# Default cardinality limit where levels determine the output width. Exceeding it is likely a mistake.
MAX_LEVELS = 10_000
Z_SCORE_95 = 1.96


def levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values as strings, sorted by code point.

    Raises an error if the total number of levels exceeds `max_levels`.
    """
    string_df = df.select([col(c).cast("string") for c in columns])
    levels_df = (
        string_df.unpivot([], list(columns), "column_name", "level").dropna().distinct()
    )
    levels_by_column = {column: [] for column in columns}
    for column, level in sorted(
        collect_at_most(levels_df, max_levels, f"levels in {list(columns)}")
    ):
        levels_by_column[column].append(level)
    return levels_by_column


def one_hot_columns(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, Column]:
    """Build a 0/1 indicator `<column>_<level>` for each observed level. Nulls encode as all zeros."""
    return {
        f"{column}_{level}": to_indicator(col(column).cast("string") == level)
        for column, column_levels in levels(df, columns, max_levels).items()
        for level in column_levels
    }


def interaction_terms(
    value_col: str, category_col: str, category_levels: Sequence[str]
) -> Column:
    """Build an array with one element per level: `value_col` for the row's level and 0 for the rest.

    If the value is null, every element is null.
    """
    return transform(
        constant_array(category_levels, "string"),
        lambda level: when(col(category_col) == level, col(value_col)).when(
            isnotnull(value_col), 0.0
        ),
    )


def group_summary(
    df: DataFrame, groupings: Sequence[Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Aggregate by several groupings in one scan, excluding rows with a null grouping key.

    `breakdown` holds the grouping's comma-separated column names, and `values` holds the key
    values as strings.
    """
    grouping_keys = [
        struct(
            lit(",".join(grouping)).alias("breakdown"),
            array(*[col(column).cast("string") for column in grouping]).alias("values"),
        )
        for grouping in groupings
    ]
    return (
        df.select("*", inline(array(*grouping_keys)))
        .filter(forall("values", lambda value: value.isNotNull()))
        .groupBy("breakdown", "values")
        .agg(*[column.alias(name) for name, column in aggregates.items()])
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (`n`) of each non-null `value` per `column_name`."""
    counts = group_summary(df, [[column] for column in columns], n=count("*"))
    return counts.selectExpr("breakdown as column_name", "values[0] as value", "n")


def crosstab(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Build zero-filled contingency tables in long format: `breakdown`, `row_value`, `col_value`, `n`."""
    counts = group_summary(df, column_pairs, n=count("*"))
    counts = materialize(
        counts.selectExpr(
            "breakdown", "values[0] row_value", "values[1] col_value", "n"
        )
    )
    row_values, col_values = (
        counts.select("breakdown", axis).distinct()
        for axis in ("row_value", "col_value")
    )
    zero_counts = join_lookup(
        row_values, col_values, ["breakdown"], "inner"
    ).withColumn("n", lit(0))
    return (
        union_tables(counts, zero_counts)
        .groupBy("breakdown", "row_value", "col_value")
        .agg(F.sum("n").alias("n"))
    )


def rate_with_interval(
    df: DataFrame, groupings: Sequence[Sequence[str]], target_col: str
) -> DataFrame:
    """Return a `group_summary` with the count `n`, the mean `rate` and its confidence interval.

    `low` and `high` are the 95% bounds under the normal approximation.
    """
    margin = Z_SCORE_95 * stddev_samp(target_col) / sqrt(count(target_col))
    rate = avg(target_col)
    non_null_df = df.filter(col(target_col).isNotNull())
    return group_summary(
        non_null_df,
        groupings,
        n=count(target_col),
        rate=rate,
        low=rate - margin,
        high=rate + margin,
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's 1-based `position`, `n_rows` and null count `n_missing` in one scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            count("*").alias("n_rows"),
            count_if(isnull(quoted(name))).alias("n_missing"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    return df.select(inline(array(*column_stats)))


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null, non-null and distinct counts per column, plus mean, median and max if numeric.

    All statistics are derived from value counts, so the table is scanned only once.
    """
    value_structs = []
    for field in df.schema:
        column = col(quoted(field.name))
        is_numeric = isinstance(field.dataType, NumericType)
        value_structs.append(
            struct(
                lit(field.name).alias("column_name"),
                (column if is_numeric else lit(None)).cast("double").alias("value"),
                (lit(None) if is_numeric else column).cast("string").alias("text"),
            )
        )
    counts = (
        df.select(inline(array(*value_structs)))
        .groupBy("column_name", "value", "text")
        .count()
    )
    counts = materialize(counts)
    numeric_counts = counts.filter(is_finite("value")).drop("text")
    medians = cuts_from_counts(numeric_counts, 2, ["column_name"]).filter("cut_no = 1")
    column_names_df = create_literal_df(
        df.sparkSession, zip(df.columns), "column_name string"
    )

    is_present = "(value is not null or text is not null)"
    return (
        union_tables(counts, medians, column_names_df)
        .groupBy("column_name")
        .agg(
            expr(f"coalesce(sum(if({is_present}, 0, count)), 0) as n_missing"),
            expr(f"sum(if({is_present}, count, 0)) as n_present"),
            expr(f"count_if({is_present}) as n_distinct"),
            expr(
                "sum(value * count) / sum(if(value is null, null, count)) as mean_value"
            ),
            expr("max(cut_value) as median_value"),
            expr("max(value) as max_value"),
        )
    )
