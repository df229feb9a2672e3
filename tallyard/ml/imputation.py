"""K-nearest-neighbor imputation of missing numeric values.

Missing values are initialized to the column's training mean. Each is then replaced with the mean over the `k`
nearest training rows where that column is observed (donors), by unscaled Euclidean distance on the other columns.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    nvl,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from tallyard.functions.numeric import constant_array
from tallyard.ml.base import NeighborModel
from tallyard.ml.design import known_number
from tallyard.operators.neighbors import NeighborIndex, neighbor_mean
from tallyard.runtime import materialize


def _known(columns: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(known_number, columns))})")


def _fill_with_means(columns: Sequence[str], means: Sequence[float]) -> Column:
    return zip_with(
        _known(columns),
        constant_array(means, "double"),
        lambda value, mean: nvl(value, mean),
    )


def _missing_indices(columns: Sequence[str]) -> Column:
    return array_compact(
        transform(_known(columns), lambda value, slot: when(value.isNull(), slot))
    )


def _column_means(columns: Sequence[str], where: str = "true") -> Column:
    means = (
        f"coalesce(avg({known_number(c)}) filter (where {where}), 0)" for c in columns
    )
    return expr(f"array({', '.join(means)})")


def _missing_counts(columns: Sequence[str], where: str = "true") -> Column:
    return array(
        *[expr(f"count_if({known_number(c)} is null and {where})") for c in columns]
    )


def impute_knn(
    df: DataFrame,
    row_id: str,
    columns: Sequence[str],
    is_training: Column,
    k: int = 5,
    max_passes: int = 10,
) -> DataFrame:
    """Impute until convergence or `max_passes`, and return `row_id`, the imputed `columns` and `n_filled`.

    Each pass processes columns in ascending order of missing training values, using the latest values of
    the other columns. Only incomplete rows are rewritten and reindexed; complete rows are indexed once per
    column. A column is skipped if no other column has changed since it was last imputed.
    """
    rows_df = materialize(df.select(row_id, is_training.alias("is_training"), *columns))
    means, train_missing_counts, total_missing_counts, n_training = rows_df.agg(
        _column_means(columns, "is_training"),
        _missing_counts(columns, "is_training"),
        _missing_counts(columns),
        count_if("is_training"),
    ).first()
    slot_order = sorted(
        (s for s, count in enumerate(total_missing_counts) if count),
        key=train_missing_counts.__getitem__,
    )

    rows_df = rows_df.select(
        col(row_id).alias("donor_id"),
        "is_training",
        _missing_indices(columns).alias("gaps"),
        _fill_with_means(columns, means).alias("current"),
    )
    complete_df = rows_df.filter("size(gaps) = 0")
    incomplete_df = rows_df.filter("size(gaps) > 0")

    def build_index(donors_df: DataFrame, slot: int) -> NeighborIndex:
        return NeighborIndex(
            _select_donors(donors_df, slot), k, shape=(n_training, len(columns))
        )

    stale_slots = set(slot_order)
    complete_indexes = {slot: build_index(complete_df, slot) for slot in slot_order}
    for slot in slot_order * max_passes:
        if slot in stale_slots:
            incomplete_index = build_index(incomplete_df, slot)
            imputed_df = materialize(
                _reimpute_column(
                    incomplete_df, complete_indexes[slot], incomplete_index, slot
                )
            )
            incomplete_index.release()
            if not imputed_df.filter("changed").isEmpty():
                stale_slots.update(slot_order)
            stale_slots.discard(slot)
            incomplete_df = imputed_df.drop("changed")
    for index in complete_indexes.values():
        index.release()

    return complete_df.unionByName(incomplete_df).select(
        col("donor_id").alias(row_id),
        *[col("current")[slot].alias(column) for slot, column in enumerate(columns)],
        size("gaps").alias("n_filled"),
    )


def _values_excluding(slot: int) -> Column:
    return expr(f"filter(current, (value, position) -> position != {slot})")


def _select_donors(df: DataFrame, slot: int) -> DataFrame:
    observed_df = df.filter(f"is_training and not array_contains(gaps, {slot})")
    return observed_df.withColumns(
        {"vector": _values_excluding(slot), "values": F.slice("current", slot + 1, 1)}
    )


def _reimpute_column(
    df: DataFrame,
    complete_index: NeighborIndex,
    incomplete_index: NeighborIndex,
    slot: int,
) -> DataFrame:
    """Re-impute one column's missing values and add a `changed` flag to each row."""
    query_slots = expr(f"if(array_contains(gaps, {slot}), array(0), array())")
    neighbors_df = complete_index.search(
        df, _values_excluding(slot), query_slots
    ).withColumnRenamed("neighbors", "settled")
    neighbors_df = incomplete_index.search(
        neighbors_df, _values_excluding(slot), query_slots
    )
    nearest = F.slice(sort_array(concat("settled", "neighbors")), 1, complete_index.k)
    old_value = col("current")[slot]
    new_value = col("new")
    updated_values = transform(
        "current", lambda v, position: when(position == slot, new_value).otherwise(v)
    )
    return (
        neighbors_df.withColumn("new", coalesce(neighbor_mean(nearest), old_value))
        .withColumns({"changed": new_value != old_value, "current": updated_values})
        .drop("settled", "neighbors", "new")
    )


def fit_neighbor_imputer(
    train: DataFrame, row_id: str, columns: Sequence[str], k: int, passes: int = 1
) -> tuple[PipelineModel, DataFrame]:
    """Fit a KNN imputer for unseen rows and return it with the imputed `train` DataFrame.

    Each pass imputes all columns simultaneously, using the previous pass's values for both the row
    and its donors.
    """
    means, n_rows = train.agg(_column_means(columns), F.count("*")).first()
    params = {
        "columns": list(columns),
        "means": means,
        "k": k,
        "skip_slot": True,
        "shape": (n_rows, 2 * len(columns)),
    }
    stages = []
    for pass_number in range(1, passes + 1):
        train = materialize(stages[-1].transform(train)) if stages else train
        donors_df = train.select(
            col(row_id).alias("donor_id"),
            _current_imputed_values(train, columns, means).alias("vector"),
            _known(columns).alias("values"),
        )
        stages.append(
            ImputationPass(donors_df, is_last=pass_number == passes, **params)
        )
    return PipelineModel(stages), stages[-1].transform(train)


def _current_imputed_values(
    df: DataFrame, columns: Sequence[str], means: Sequence[float]
) -> Column:
    return (
        col("_filled") if "_filled" in df.columns else _fill_with_means(columns, means)
    )


class ImputationPass(NeighborModel):
    """Imputes missing values into the `_filled` array. The last pass writes them back to the source columns."""

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = self["columns"]
        initial_values = _current_imputed_values(df, columns, self["means"])

        def impute_value(value: Column, slot: Column) -> Column:
            slot_neighbors = F.filter(
                "neighbors", lambda neighbor: neighbor["slot"] == slot
            )
            return coalesce(neighbor_mean(slot_neighbors), value)

        result_df = self.index().search(df, initial_values, _missing_indices(columns))
        result_df = result_df.withColumn(
            "_filled", transform(initial_values, impute_value)
        ).drop("neighbors")
        imputed_cols = {
            column: expr(f"_filled[{slot}]") for slot, column in enumerate(columns)
        }
        return (
            result_df.withColumns(imputed_cols).drop("_filled")
            if self["is_last"]
            else result_df
        )
