"""Recoding, patching and imputation of column values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    map_contains_key,
    max_by,
    struct,
    when,
)

from tallyard.functions.numeric import as_column, nan_to_null
from tallyard.functions.text import constant_string_map
from tallyard.operators.joins import join_lookup
from tallyard.operators.ordering import top_n_per_group
from tallyard.operators.quantiles import group_medians, medians

# Lookup tables up to this size are inlined as expressions; larger ones are joined.
MAX_INLINE_ENTRIES = 1000
PATCH_KINDS = ("set", "clear", "median")


class ValueMaps:
    """Manually maintained lookups from a table of `map_name`, `raw_value` and `mapped_value`.

    A null `mapped_value` means "missing", which is different from a value that has no mapping.
    """

    def __init__(
        self, entries: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        self.entries = entries
        rows = entries.head(max_inline_entries + 1)
        self.rows = rows if len(rows) <= max_inline_entries else None

    def with_entry(
        self, df: DataFrame, name: str, key: str, map_name: str
    ) -> DataFrame:
        """Add column `name` with a struct holding the mapped `value`, or null if `key` is not in the map."""
        if self.rows is None:
            entries = self.entries.filter(col("map_name") == map_name).select(
                col("raw_value").alias(key),
                struct(col("mapped_value").alias("value")).alias(name),
            )
            return join_lookup(df, entries, [key]).select(*df.columns, name)
        lookup = constant_string_map(
            {r.raw_value: r.mapped_value for r in self.rows if r.map_name == map_name}
        )
        entry = struct(lookup[col(key)].alias("value"))
        return df.withColumn(name, when(map_contains_key(lookup, col(key)), entry))

    def recode(
        self,
        df: DataFrame,
        column: str,
        map_name: str | None = None,
        key: str | None = None,
    ) -> DataFrame:
        """Replace `column` with the mapped value where the map contains `key` (the column itself by default).

        Unmatched rows keep their value. `map_name` defaults to the column name.
        """
        mapped_df = self.with_entry(df, "_entry", key or column, map_name or column)
        value = when(col("_entry").isNull(), col(column)).otherwise(col("_entry.value"))
        return mapped_df.withColumn(column, value).drop("_entry")

    def label_to_number(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a label such as `6-15 years` with its numeric value; unmapped labels become null."""
        mapped_df = self.with_entry(df, "_entry", column, column)
        return mapped_df.withColumn(
            column, col("_entry.value").try_cast("double")
        ).drop("_entry")


def validate_patches(
    patches: DataFrame, columns: Sequence[str], kinds: Sequence[str] = PATCH_KINDS
) -> DataFrame:
    """Add a rejection `reason` to patches whose target is not in `columns` or kind not in `kinds`; else null."""
    reason = when(~col("target_column").isin(*columns), "unknown column").when(
        ~col("fix_kind").isin(*kinds), "unknown kind"
    )
    return patches.withColumn("reason", reason)


def apply_patches(
    df: DataFrame,
    patches: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: str,
    kinds: Sequence[str] = PATCH_KINDS,
) -> DataFrame:
    """Apply manual corrections to numeric columns, and count each row's patched cells in `n_corrected`.

    A patch has `key`, `target_column`, `fix_kind` and `new_value`. `set` writes the value, `clear`
    writes null, and `median` writes the column's median before patching. If several patches target one
    cell, the one with the highest `order_by` applies. Patches rejected by `validate_patches` are ignored.
    """
    valid_patches = validate_patches(patches, columns, kinds).filter("reason is null")
    kind, patch_aggs = col("fix_kind"), {}
    column_medians = (
        medians(df, columns) if "median" in kinds else dict.fromkeys(columns)
    )
    for column, median in column_medians.items():
        value = when(kind == "set", nan_to_null("new_value")).when(
            kind == "median", median
        )
        priority = when(col("target_column") == column, col(order_by))
        # Wrap in a struct to distinguish a patch that writes null from no patch at all.
        selected_patch = struct(max_by(value, priority).alias("value"))
        patch_aggs[column] = when(count(priority) > 0, selected_patch).alias(
            f"_patch_{column}"
        )

    patched = join_lookup(
        df, valid_patches.groupBy(key).agg(*patch_aggs.values()), [key]
    )
    patch_cols = {column: col(f"_patch_{column}") for column in columns}
    values = {
        column: when(patch.isNull(), col(column)).otherwise(patch["value"])
        for column, patch in patch_cols.items()
    }
    n_corrected = sum(patch.isNotNull().cast("int") for patch in patch_cols.values())
    patched = patched.withColumns({**values, "n_corrected": n_corrected})
    return patched.select(*df.columns, "n_corrected")


def overwrite_if_known(
    df: DataFrame, candidate: str, target: str, reference_df: DataFrame
) -> DataFrame:
    """Copy `candidate` into `target` where its value appears in the `target` column of `reference_df`."""
    known_values = reference_df.select(
        col(target).alias(candidate), lit(True).alias("_known")
    ).distinct()
    value = when(col("_known"), col(candidate)).otherwise(col(target))
    return (
        join_lookup(df, known_values, [candidate])
        .withColumn(target, value)
        .select(*df.columns)
    )


def repair_by_group_mode(
    df: DataFrame,
    value: str,
    by: str,
    is_invalid: Column,
    weight: Column | str | None = None,
) -> DataFrame:
    """Replace invalid values with the mode of their group's valid values, or null if there are none.

    Ties go to the lowest value. `weight` is the number of rows that each row represents.
    """
    value_counts = (
        df.filter(~is_invalid & col(value).isNotNull())
        .groupBy(by, col(value).alias("_mode"))
        .agg(F.sum(lit(1) if weight is None else weight).alias("_votes"))
    )
    modes = top_n_per_group(value_counts, [by], [desc("_votes"), "_mode"]).drop(
        "_votes"
    )
    repaired = when(is_invalid, col("_mode")).otherwise(col(value))
    return join_lookup(df, modes, [by]).withColumn(value, repaired).select(*df.columns)


def compute_upper_outlier_limit(
    df: DataFrame, value: Column | str, n_deviations: float = 3
) -> float | None:
    """Return the mean plus `n_deviations` mean absolute deviations, which outliers inflate less than stddev."""
    mean = df.agg(avg(value)).first()[0]
    if mean is None:
        return None
    return mean + n_deviations * df.agg(avg(F.abs(as_column(value) - mean))).first()[0]


def fill_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill each column's nulls with its entry in `values`; the columns become doubles."""
    filled = {c: coalesce(c, lit(value).cast("double")) for c, value in values.items()}
    return df.withColumns(filled)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its exact median."""
    return fill_nulls(df, medians(df, columns))


def impute_group_median(
    df: DataFrame, value: str, by: Sequence[str], name: str
) -> DataFrame:
    """Add column `name`: `value` with nulls filled by the exact group median, if the group has any values."""
    joined_df = join_lookup(df, group_medians(df, value, by, "_median"), by)
    return joined_df.select(*df.columns, coalesce(value, "_median").alias(name))
