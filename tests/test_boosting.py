"""Test that gradient boosting on binned blocks matches MLlib's models with fewer Spark jobs."""

import uuid
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tallyard.ml import boosting, learners
from tallyard.ml.design import Roles
from tallyard.ml.training import ModelSet, Task

TASK = Task(
    "id", "y", Roles(numeric=["a", "b", "c", "constant"]), is_classification=True
)


@pytest.fixture(scope="module")
def rows(spark):
    random_exprs = [
        f"pmod(xxhash64('{name}', id), {cardinality}) as {name}"
        for name, cardinality in zip("abcd", (40, 7, 2, 30))
    ]
    df = spark.range(0, 12_000, 1, 3).selectExpr("id", "1 as constant", *random_exprs)
    return df.selectExpr("*", "int(a + 4 * b * c + d > 40) as y")


def count_jobs(df, learner):
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex

    def fit_in_job_group(examples):
        sc.setJobGroup(job_group, "one fit")
        return learner(examples)

    ModelSet.fit(TASK, df, {"m": fit_in_job_group})
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("depth", [1, 3])
def test_full_and_truncated_boosters_match_mllib_after_reload(
    spark, rows, tmp_path, depth
):
    fit = partial(learners.fit_boosted_classifier, max_depth=depth, learning_rate=0.3)
    mllib_gbt = GBTClassifier(
        featuresCol="vector", maxBins=64, maxIter=8, maxDepth=depth, stepSize=0.3
    )
    learners_by_name = {
        "whole": partial(fit, n_rounds=8),
        "short": partial(fit, n_rounds=3),
    }
    model_set = ModelSet.fit(
        TASK,
        rows,
        learners_by_name | {"mllib": lambda examples: mllib_gbt.fit(examples.rows)},
    )
    assert isinstance(model_set.models["whole"], boosting.BoostedTrees)
    model_set.models["mllib_short"] = learners.first_trees(model_set.models["mllib"], 3)
    model_set.save(spark, str(tmp_path))

    predictions = ModelSet.load(spark, str(tmp_path)).predict(rows)
    scores = np.array(
        predictions.select([f"score_{name}" for name in model_set.models]).collect()
    )
    assert np.allclose(scores[:, :2], scores[:, 2:], rtol=0, atol=1e-10)


def test_prefetched_nodes_need_no_extra_spark_jobs(rows):
    fit = partial(
        learners.fit_boosted_classifier, n_rounds=20, max_depth=3, learning_rate=0.01
    )
    assert 20 <= count_jobs(rows, fit) < 40


def test_high_cardinality_values_get_equal_frequency_bins():
    values = np.arange(6400.0) ** 2
    assert (
        np.bincount(
            np.searchsorted(boosting._compute_candidate_thresholds(values), values)
        ).tolist()
        == [100] * 64
    )
