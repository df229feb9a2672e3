"""Encode columns as feature vectors by role, using category levels and scaling fitted on the training data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, Interaction, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    transform,
)

from tallyard.functions.numeric import constant_array, quoted
from tallyard.ml.base import FittedModel
from tallyard.ml.power import PowerTransform, fit_power_transforms
from tallyard.runtime import create_literal_df

MISSING_LEVEL = "None"
# Up to this many features, building a dense vector is faster than assembling a sparse one.
MOST_DENSE_SLOTS = 32


class Roles(NamedTuple):
    """Feature columns grouped by encoding, in the order they appear in the vector.

    - `categorical`: one-hot encoded. Null is its own level, and unseen levels encode as all zeros.
    - `numeric`: mean-imputed, then standardized.
    - `binary`: encoded as the index in the sorted levels; null or unseen values map to 0.
    - `flags`: 0/1 columns passed through unchanged; null maps to 0.
    - `tags`: string arrays, multi-hot encoded.
    - `crossed`: (numeric, categorical) interactions, with the numeric value placed in the level's slot.
    """

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    binary: Sequence[str] = ()
    flags: Sequence[str] = ()
    tags: Sequence[str] = ()
    crossed: Sequence[tuple[str, str]] = ()

    def columns(self) -> list[str]:
        return [*self.categorical, *self.numeric, *self.binary, *self.flags, *self.tags]


def known_number(column: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinite values with null."""
    value = f"double({quoted(column)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def _category_level_sql(column: str) -> str:
    return f"coalesce(string({quoted(column)}), '{MISSING_LEVEL}')"


def fit_design(
    train: DataFrame,
    roles: Roles,
    power: bool = False,
    box_cox_target: str | None = None,
    tags: Sequence[str] | None = None,
) -> "Design":
    """Fit levels, means and standard deviations in one aggregation, plus one per tag column for its vocabulary.

    If `power` is set, numeric columns are Yeo-Johnson transformed before standardization. The transform
    for `box_cox_target` is fitted in the same passes. If `tags` is given, it is used as the vocabulary
    for every tag column.
    """
    level_exprs = {column: _category_level_sql(column) for column in roles.categorical}
    level_exprs |= {column: f"string({quoted(column)})" for column in roles.binary}
    values_df = train.selectExpr(
        *[f"{known_number(column)} as x{i}" for i, column in enumerate(roles.numeric)],
        *[f"{expr} as level{i}" for i, expr in enumerate(level_exprs.values())],
    )
    numeric_aliases = [f"x{i}" for i in range(len(roles.numeric))]
    agg_exprs = (
        [f"coalesce(avg({x}), 0)" for x in numeric_aliases],
        # Mean-imputed values count toward the number of rows but add nothing to the sum of squares.
        [
            f"if(min({x}) < max({x}), sqrt(var_pop({x}) * count({x}) / count(*)), 0)"
            for x in numeric_aliases
        ],
        [f"collect_set(level{i})" for i in range(len(level_exprs))],
    )
    # Safe to collect: one value per slot, no larger than the coefficients of any model on these features.
    summary_df = values_df.selectExpr(
        "count(*)", *[f"array({', '.join(exprs)})" for exprs in agg_exprs]
    )
    n_rows, means, stddevs, observed_levels = summary_df.collect()[0]

    tag_levels = {
        column: sorted(_collect_distinct_tags(train, column) if tags is None else tags)
        for column in roles.tags
    }
    fitted = {
        "roles": roles,
        "n_rows": n_rows,
        "levels": tag_levels | dict(zip(level_exprs, map(sorted, observed_levels))),
        "means": dict(zip(roles.numeric, means)),
        "deviations": dict(zip(roles.numeric, stddevs)),
    }
    imputed_df = train.withColumns(_filled(fitted["means"])) if power else train
    target_cols = [box_cox_target] if box_cox_target else []
    power_transforms = fit_power_transforms(
        imputed_df, roles.numeric if power else (), target_cols
    )
    return Design(**fitted, powers=power_transforms, target=box_cox_target)


def _collect_distinct_tags(train: DataFrame, column: str) -> list[str]:
    tags_df = train.selectExpr(f"explode(cast({quoted(column)} as array<string>))")
    return [row[0] for row in tags_df.dropna().distinct().collect()]


def _filled(means: dict[str, float]) -> dict[str, Column]:
    return {
        c: F.expr(f"coalesce({known_number(c)}, {mean!r}d)")
        for c, mean in means.items()
    }


class Design(FittedModel):
    """Adds the MLlib `vector` column and its dense array form `features`, neither containing null or NaN.

    Wide feature sets use hash lookups for levels, so the cost per row scales with its number of non-zero slots.
    """

    _encoding: tuple[list[Column], PipelineModel] | None = None

    def power_scale(self, column: str) -> PowerTransform | None:
        params = self["powers"].get(column)
        return params and PowerTransform(*params)

    def target_scale(self) -> PowerTransform | None:
        return self.power_scale(self["target"])

    def slots(self) -> list[tuple[str, str, str | None]]:
        """Return the name, source column and level of each vector slot, in order."""
        roles = Roles(*self["roles"])
        levels = self["levels"]

        def expand_levels(columns: Sequence[str]) -> list:
            return [(f"{c}={level}", c, level) for c in columns for level in levels[c]]

        return [
            *expand_levels(roles.categorical),
            *[(c, c, None) for c in (*roles.numeric, *roles.binary, *roles.flags)],
            *expand_levels(roles.tags),
            *[
                (f"{x}*{name}", c, v)
                for x, category_col in roles.crossed
                for name, c, v in expand_levels([category_col])
            ],
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot with the fitted levels, mean and standard deviation of its source column."""
        fitted_stats = [self[name] for name in ("levels", "means", "deviations")]
        rows = [
            (
                slot,
                name,
                column,
                level,
                *[stat.get(column) if level is None else None for stat in fitted_stats],
            )
            for slot, (name, column, level) in enumerate(self.slots())
        ]
        schema = """slot int, slot_name string, column_name string, level string,
            levels array<string>, mean double, deviation double"""
        return create_literal_df(spark, rows, schema)

    def _transform(self, rows: DataFrame) -> DataFrame:
        imputed_cols = {
            f"_filled_{column}": value
            for column, value in _filled(self["means"]).items()
        }
        roles = Roles(*self["roles"])
        width = len(self.slots())
        encoded_df = rows.withColumns(imputed_cols)
        if 0 < width <= MOST_DENSE_SLOTS and not (roles.tags or roles.crossed):
            indicators = [
                F.expr(_category_level_sql(c)) == level
                for c in roles.categorical
                for level in self["levels"][c]
            ]
            vector = array_to_vector(
                array(
                    *[indicator.cast("double") for indicator in indicators],
                    *self._numbers(),
                )
            )
        else:
            input_cols, pipeline = self._encoding = (
                self._encoding or self._build_encoding()
            )
            encoded_df = pipeline.transform(encoded_df.select("*", *input_cols))
            vector = col("_assembled")
        return with_features(
            encoded_df.select(
                *map(quoted, rows.columns), _with_size_metadata(vector, "vector", width)
            )
        )

    def _build_encoding(self) -> tuple[list[Column], PipelineModel]:
        """Return the input column expressions and the pipeline that encodes and assembles them into a vector."""
        roles = Roles(*self["roles"])
        levels = self["levels"]
        input_cols, stages, block_cols = [], [], []

        def add_indicators(token_arrays: dict[str, Column]) -> bool:
            vocabulary = [
                f"{i} {level}"
                for i, column in enumerate(token_arrays)
                for level in levels[column]
            ]
            if vocabulary:
                name = f"_block_{len(block_cols)}"
                prefixed_tokens = [
                    _add_prefix(f"{i} ", tokens)
                    for i, tokens in enumerate(token_arrays.values())
                ]
                input_cols.append(concat(*prefixed_tokens).alias(f"{name}_texts"))
                stages.append(
                    CountVectorizerModel.from_vocabulary(
                        vocabulary, f"{name}_texts", name, binary=True
                    )
                )
                block_cols.append(name)
            return bool(vocabulary)

        add_indicators(
            {
                column: array(F.expr(_category_level_sql(column)))
                for column in roles.categorical
            }
        )
        if numeric_exprs := self._numbers():
            input_cols.append(
                _with_size_metadata(
                    array_to_vector(array(*numeric_exprs)),
                    "_numbers",
                    len(numeric_exprs),
                )
            )
            block_cols.append("_numbers")
        add_indicators(
            {column: coalesce(array_compact(column), array()) for column in roles.tags}
        )
        for numeric_col, category_col in roles.crossed:
            if add_indicators(
                {category_col: array(F.expr(_category_level_sql(category_col)))}
            ):
                one_hot_col = block_cols.pop()
                input_cols.append(
                    self._scaled(numeric_col).alias(f"{one_hot_col}_factor")
                )
                stages.append(
                    Interaction(
                        inputCols=[f"{one_hot_col}_factor", one_hot_col],
                        outputCol=f"{one_hot_col}_crossed",
                    )
                )
                block_cols.append(f"{one_hot_col}_crossed")
        return input_cols, PipelineModel(
            [*stages, VectorAssembler(inputCols=block_cols, outputCol="_assembled")]
        )

    def _numbers(self) -> list[Column]:
        """Return the encoded expressions for the numeric, binary and flag columns."""
        roles = Roles(*self["roles"])
        levels = self["levels"]

        def encode_ordinal(column: str) -> Column:
            position = array_position(
                constant_array(levels[column], "string"), col(column).cast("string")
            )
            return greatest(position - 1.0, lit(0.0))

        flags = [
            F.expr(f"coalesce({known_number(column)}, 0d)") for column in roles.flags
        ]
        return [
            *map(self._scaled, roles.numeric),
            *map(encode_ordinal, roles.binary),
            *flags,
        ]

    def _scaled(self, column: str) -> Column:
        imputed_col = f"_filled_{column}"
        mean = self["means"][column]
        if power_transform := self.power_scale(column):
            return power_transform.scaled(imputed_col)
        stddev = self["deviations"][column]
        return F.expr(
            f"({quoted(imputed_col)} - {mean!r}d) / {stddev!r}d" if stddev else "0d"
        )


def with_features(rows: DataFrame) -> DataFrame:
    """Add `features`, the dense array form of `vector`. Spark only computes the column if it is read."""
    return rows.withColumn("features", vector_to_array(col("vector")))


def _with_size_metadata(vector: Column, name: str, width: int) -> Column:
    """Attach size metadata to the vector column so MLlib does not run a job to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": width}})


def _add_prefix(prefix: str, tokens: Column) -> Column:
    return transform(tokens, lambda token: concat(lit(prefix), token))
