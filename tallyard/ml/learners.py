"""Fit functions for each model family. Each takes a `TrainingSet` and hyperparameters and returns a fitted model.

All regularization is L2. `C` weights the summed loss relative to the penalty, following the SVM
convention; `penalty` weights the penalty relative to the mean loss, following MLlib.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer, classification, regression
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, unwrap_udt

from tallyard.functions.arrays import iter_dense_blocks, from_matrix
from tallyard.ml.base import (
    SEED,
    NeighborModel,
    TrainingSet,
    FittedModel,
    supports_truncation,
)
from tallyard.ml.boosting import (
    BoostedTrees,
    fit_block_boosting,
    can_use_block_boosting,
)
from tallyard.ml.metrics import log_loss
from tallyard.ml.perceptrons import PerceptronTrainer
from tallyard.ml.trees import top_levels
from tallyard.operators.neighbors import neighbor_mean
from tallyard.operators.sampling import is_held_out

_TREE_PARAMS = {"featuresCol": "vector", "maxBins": 64, "seed": SEED}
_UNLIMITED_ITERATIONS = 2**31 - 1
_VALIDATION_FRACTION = 0.2
_VALIDATION_SEED = 11


def fit_logistic(examples: TrainingSet, C: float = 1.0) -> Transformer:
    """Fit L2-regularized logistic regression with an unpenalized intercept; `C=math.inf` disables the penalty."""
    return classification.LogisticRegression(
        featuresCol="vector",
        regParam=1 / (C * examples.count),
        standardization=False,
        tol=1e-8,
    ).fit(examples.rows)


def fit_svm(
    examples: TrainingSet, degree: int = 2, C: float = 1.0, tolerance: float = 1e-3
) -> Transformer:
    """Fit a support vector classifier on explicit polynomial features, which avoids a kernel matrix.

    Training runs until the objective converges within `tolerance`, with no practical iteration limit.
    """
    expansion = PolynomialExpansion(degree=degree, inputCol="vector", outputCol="terms")
    svc = classification.LinearSVC(
        featuresCol="terms",
        regParam=1 / (C * examples.count),
        standardization=False,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=tolerance,
    )
    return Pipeline(stages=[expansion, svc]).fit(examples.rows)


@supports_truncation("max_depth", top_levels)
def fit_tree_classifier(examples: TrainingSet, max_depth: int) -> Transformer:
    return classification.DecisionTreeClassifier(
        **_TREE_PARAMS, maxDepth=max_depth
    ).fit(examples.rows)


@supports_truncation("max_depth", top_levels)
def fit_forest_classifier(
    examples: TrainingSet, n_trees: int, max_depth: int
) -> Transformer:
    forest = classification.RandomForestClassifier(
        **_TREE_PARAMS, numTrees=n_trees, maxDepth=max_depth
    )
    return forest.fit(examples.rows)


def first_trees(model: Transformer, n_trees: int) -> Transformer:
    """Truncate a boosted model to its first `n_trees` trees. MLlib only exposes the constructor on the JVM."""
    if isinstance(model, BoostedTrees):
        return BoostedTrees(trees=model["trees"][:n_trees], width=model["width"])
    java_model = model._java_obj
    java_class = getattr(SparkSession.active()._jvm, java_model.getClass().getName())
    truncated = java_class(
        model.uid, java_model.trees()[:n_trees], java_model.treeWeights()[:n_trees]
    )
    return type(model)(truncated).setFeaturesCol("vector")


@supports_truncation("n_rounds", first_trees)
def fit_boosted_classifier(
    examples: TrainingSet, n_rounds: int, max_depth: int, learning_rate: float
) -> Transformer:
    """Fit gradient-boosted trees with log loss."""
    if can_use_block_boosting(examples, max_depth):
        return fit_block_boosting(examples, n_rounds, max_depth, learning_rate)
    return classification.GBTClassifier(
        **_TREE_PARAMS, maxIter=n_rounds, maxDepth=max_depth, stepSize=learning_rate
    ).fit(examples.rows)


def fit_perceptron_classifier(
    examples: TrainingSet, hidden_units: int, max_iter: int | Sequence[int]
) -> Transformer:
    """Fit a multilayer perceptron with one hidden layer for `max_iter` iterations.

    MLlib's implementation is unregularized, so it overfits if trained too long. If `max_iter` is an increasing
    sequence, early stopping selects the last value that still reduces the loss on a 20% validation split.
    """
    layers = [examples.width, hidden_units, 2]
    if not isinstance(max_iter, int):
        max_iter = _select_max_iter(examples.rows, layers, max_iter)
    return PerceptronTrainer(examples.rows, layers).fit(max_iter)


def _select_max_iter(
    df: DataFrame, layers: Sequence[int], candidates: Sequence[int]
) -> int:
    is_validation = is_held_out("row_id", _VALIDATION_FRACTION, _VALIDATION_SEED)
    best = (math.inf, candidates[0])
    for max_iter, model in zip(
        candidates,
        PerceptronTrainer(df.filter(~is_validation), layers).stages(candidates),
    ):
        scored_df = model.transform(df.filter(is_validation))
        scored_df = scored_df.withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
        loss = scored_df.agg(log_loss("label", "score")).first()[0]
        if loss is None or loss >= best[0]:
            break
        best = loss, max_iter
    return best[1]


def fit_knn_classifier(
    examples: TrainingSet, n_neighbors: int = 5, weighted: bool = False
) -> Transformer:
    """Fit a k-nearest-neighbors classifier with uniform votes, or inverse-distance votes if `weighted`."""
    donors_df = examples.rows.selectExpr(
        "row_id donor_id", "features vector", "array(label) values"
    )
    shape = examples.count, examples.width + 1
    return KNNClassificationModel(
        donors_df, k=n_neighbors, weighted=weighted, skip_slot=False, shape=shape
    )


class KNNClassificationModel(NeighborModel):
    """Adds `score`, the (optionally weighted) fraction of nearest neighbors with label 1."""

    def _transform(self, df: DataFrame) -> DataFrame:
        neighbors_df = self.index().search(df, col("features"))
        score = neighbor_mean(col("neighbors"), self["weighted"])
        return neighbors_df.withColumn("score", score).drop("neighbors")


def fit_least_squares(examples: TrainingSet) -> Transformer:
    return regression.LinearRegression(featuresCol="vector", tol=1e-12).fit(
        examples.rows
    )


def fit_huber(
    examples: TrainingSet, epsilon: float = 1.5, penalty: float = 0.001
) -> Transformer:
    """Fit linear regression with Huber loss, which grows linearly once the scaled residual exceeds `epsilon`."""
    return regression.LinearRegression(
        featuresCol="vector",
        loss="huber",
        epsilon=max(epsilon, 1 + 1e-6),
        regParam=penalty,
        standardization=False,
    ).fit(examples.rows)


def fit_rbf_regression(
    examples: TrainingSet, gamma: float = 0.01, C: float = 1.0, n_waves: int = 256
) -> Transformer:
    """Fit ridge regression with an RBF kernel approximated by random Fourier features (Rahimi and Recht)."""
    feature_map = FourierFeatures(
        width=examples.width, gamma=gamma, n_waves=n_waves, seed=SEED
    )
    ridge = regression.LinearRegression(
        featuresCol="waves", regParam=1 / (C * examples.count), standardization=False
    )
    return PipelineModel([feature_map, ridge.fit(feature_map.transform(examples.rows))])


class FourierFeatures(FittedModel):
    """Adds `waves`, a vector of random Fourier features whose dot products approximate the RBF kernel on `vector`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        shape = (self["width"], self["n_waves"])
        scale = math.sqrt(2 * self["gamma"])
        # Saved models rely on NumPy's guarantee that the RandomState stream is stable across versions.
        frequencies = np.random.RandomState(self["seed"]).normal(0, scale, shape)

        @arrow_udf("array<double>")
        def fourier_features_udf(vectors: pa.Array) -> pa.Array:
            # Round so that a row's result does not depend on its position in the batch.
            phases = np.vstack(
                [block @ frequencies for block in iter_dense_blocks(vectors, shape[0])]
            ).round(8)
            return from_matrix(
                np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(shape[1])
            )

        return df.withColumn(
            "waves", array_to_vector(fourier_features_udf(unwrap_udt("vector")))
        )


@supports_truncation("max_depth", top_levels)
def fit_tree_regressor(examples: TrainingSet, max_depth: int) -> Transformer:
    # Cache node IDs to avoid sending the whole partial tree to every task at every level.
    return regression.DecisionTreeRegressor(
        **_TREE_PARAMS, maxDepth=max_depth, cacheNodeIds=True
    ).fit(examples.rows)


@supports_truncation("max_depth", top_levels)
def fit_forest_regressor(
    examples: TrainingSet, n_trees: int, max_depth: int
) -> Transformer:
    forest = regression.RandomForestRegressor(
        **_TREE_PARAMS, numTrees=n_trees, maxDepth=max_depth
    )
    return forest.fit(examples.rows)


@supports_truncation("n_rounds", first_trees)
def fit_boosted_regressor(
    examples: TrainingSet,
    n_rounds: int,
    max_depth: int,
    learning_rate: float,
    loss: str = "squared",
) -> regression.GBTRegressionModel:
    """Fit gradient-boosted trees with `squared` or `absolute` loss."""
    # With squared loss, MLlib fits each tree to twice the residual, so halve the step size.
    step_size = learning_rate / 2 if loss == "squared" else learning_rate
    return regression.GBTRegressor(
        **_TREE_PARAMS,
        maxIter=n_rounds,
        maxDepth=max_depth,
        stepSize=step_size,
        lossType=loss
    ).fit(examples.rows)
