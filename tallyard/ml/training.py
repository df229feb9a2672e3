"""Train, score and save multiple models that share one preprocessing pipeline."""

import math
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyard.ml.base import TrainingSet, Learner, fit_all
from tallyard.ml.design import Design, Roles, fit_design, with_features
from tallyard.ml.imputation import fit_neighbor_imputer
from tallyard.operators.joins import union_tables
from tallyard.runtime import run_concurrently, create_literal_df, materialize
from tallyard.sources.stored import StoredTable

# Learners make hundreds of passes, so tasks should be neither tiny nor huge. Up to BASE_MAX_TASKS, tasks
# target the minimum row count; beyond that, they grow to MAX_ROWS_PER_TASK before more are added.
BASE_MAX_TASKS = 32
MIN_ROWS_PER_TASK = 4000
MAX_ROWS_PER_TASK = 1_000_000
# Folds are fitted concurrently and share the cluster, so each needs far fewer tasks.
MIN_ROWS_PER_FOLD_TASK = 100_000


class Task(NamedTuple):
    """The target, features and preprocessing options of a prediction task.

    `row_id` is a long column used as a tie-breaker. With `power`, numeric features get a Yeo-Johnson
    transform and the target gets a Box-Cox transform. With `impute_neighbors`, missing values are imputed
    from that many nearest training rows instead of the mean, over `impute_passes` iterations.
    `screen_tags` takes each fit's training rows and returns a single column of tags to use as features.
    """

    row_id: str
    target: str
    roles: Roles
    is_classification: bool
    power: bool = False
    impute_neighbors: int = 0
    impute_passes: int = 2
    screen_tags: Callable[[DataFrame], DataFrame] | None = None


def repartition_for_training(
    df: DataFrame, row_id: str, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Materialize `df` in balanced partitions and a pseudo-random order, both determined only by the data."""
    return _shuffle_deterministically(
        df, row_id, _choose_partition_count(df, min_rows_per_task)
    )


def repartition_for_folds(df: DataFrame, row_id: str) -> DataFrame:
    """Cap the partition count of `df` for fitting folds concurrently.

    Gradient boosting launches a job for each level of each tree, and every nearest-neighbour search task
    rebuilds the donor index, so with small tasks the per-task overhead dominates the per-row cost.
    """
    n_partitions = _choose_partition_count(df, MIN_ROWS_PER_FOLD_TASK)
    return (
        _shuffle_deterministically(df, row_id, n_partitions)
        if df.rdd.getNumPartitions() > n_partitions
        else df
    )


def _choose_partition_count(df: DataFrame, min_rows_per_task: int) -> int:
    n_rows = df.count()
    return max(
        2,
        min(math.ceil(n_rows / min_rows_per_task), BASE_MAX_TASKS),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def _shuffle_deterministically(
    df: DataFrame, row_id: str, n_partitions: int
) -> DataFrame:
    return materialize(
        df.repartition(n_partitions, row_id).sortWithinPartitions(xxhash64(row_id))
    )


class ModelSet:
    """Fitted models keyed by name, with their shared preprocessing pipeline."""

    def __init__(self, preparation: PipelineModel, models: Mapping[str, Transformer]):
        self.preparation = preparation
        self.design: Design = preparation.stages[-1]
        self.models = dict(models)

    @classmethod
    def fit(
        cls, task: Task, train: DataFrame, learners: Mapping[str, Learner]
    ) -> "ModelSet":
        """Fit the preprocessing pipeline, then all learners concurrently, using only `train`."""
        stages = []
        if task.impute_neighbors:
            imputer, train = fit_neighbor_imputer(
                train,
                task.row_id,
                task.roles.numeric,
                task.impute_neighbors,
                task.impute_passes,
            )
            stages, train = [imputer], materialize(train)
        tags = task.screen_tags and [
            row[0] for row in task.screen_tags(train).collect()
        ]
        design = fit_design(
            train, task.roles, task.power, task.target if task.power else None, tags
        )
        if not design["n_rows"]:
            raise ValueError("there are no training rows")

        target_transform = design.target_scale()
        label = (
            target_transform.scaled(task.target)
            if target_transform
            else col(task.target).cast("double")
        )
        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": 2}}
            if task.is_classification
            else {}
        )
        labeled_df = design.transform(train).select(
            col(task.row_id).alias("row_id"),
            "vector",
            label.alias("label", metadata=label_metadata),
        )
        examples = TrainingSet(
            with_features(materialize(labeled_df)),
            design["n_rows"],
            len(design.slots()),
        )
        return cls(PipelineModel([*stages, design]), fit_all(examples, learners))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `pred_<name>` for each model, on the target's original scale, without a join.

        A classifier also adds `score_<name>`: its probability of label 1 if available, otherwise its margin.
        """
        scored_df = self.preparation.transform(df)
        for name, model in self.models.items():
            input_cols = scored_df.columns
            scored_df = model.transform(scored_df)
            output_cols = set(scored_df.columns) - set(input_cols)
            scored_df = scored_df.withColumns(self._results(name, output_cols)).drop(
                *output_cols
            )
        return scored_df.drop("features", "vector")

    def _results(self, name: str, output_cols: set[str]) -> dict[str, Column]:
        if "score" in output_cols:
            score, threshold = col("score"), 0.5
        elif "probability" in output_cols:
            score = vector_to_array(col("probability"))[1]
            threshold = 0.5
        elif "rawPrediction" in output_cols:
            score = vector_to_array(col("rawPrediction"))[1]
            threshold = 0.0
        else:
            prediction = col("prediction")
            target_transform = self.design.target_scale()
            return {
                f"pred_{name}": (
                    target_transform.restored(prediction)
                    if target_transform
                    else prediction
                )
            }
        return {f"score_{name}": score, f"pred_{name}": (score > threshold).cast("int")}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model set to `path`. Any previous version is replaced only after the write completes."""
        version = f"version-{uuid.uuid4().hex}"
        pipelines = [
            self.preparation,
            *(PipelineModel([model]) for model in self.models.values()),
        ]
        run_concurrently(
            spark,
            lambda i: pipelines[i].save(f"{path}/{version}/{i}"),
            range(len(pipelines)),
        )
        manifest = [(version, list(self.models))]
        StoredTable(spark, f"{path}/contents").replace(
            create_literal_df(spark, manifest, "version string, names array<string>")
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return StoredTable(spark, f"{path}/contents").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelSet":
        version, names = StoredTable(spark, f"{path}/contents").read().first()
        pipeline_paths = [f"{path}/{version}/{i}" for i in range(len(names) + 1)]
        preparation, *models = run_concurrently(
            spark, PipelineModel.load, pipeline_paths
        )
        return cls(
            preparation, {name: model.stages[0] for name, model in zip(names, models)}
        )


def predict_out_of_fold(
    task: Task,
    df: DataFrame,
    n_folds: int,
    learners: Mapping[str, Learner],
    refit: bool = False,
) -> tuple[DataFrame, ModelSet | None]:
    """Predict the rows of each `fold` using preprocessing and models fitted on the other folds.

    With `refit`, rows with a null fold are also predicted, using models fitted on all folds;
    those models are returned as well.
    """
    df, fold_col = repartition_for_folds(df, task.row_id), col("fold")

    def fit_and_predict(fold_id: int | None) -> tuple[DataFrame, ModelSet]:
        models = ModelSet.fit(
            task,
            df.filter(fold_col.isNotNull() & ~fold_col.eqNullSafe(fold_id)),
            learners,
        )
        return (
            materialize(models.predict(df.filter(fold_col.eqNullSafe(fold_id)))),
            models,
        )

    held_out_folds = [*range(n_folds), None] if refit else range(n_folds)
    results = run_concurrently(df.sparkSession, fit_and_predict, held_out_folds)
    return union_tables(*(scored_df for scored_df, _ in results)), (
        results[-1][1] if refit else None
    )
