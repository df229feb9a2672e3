"""Test that each concurrent fit receives all of its training rows in a small number of partitions."""

import pytest

from tallyard.ml import learners
from tallyard.ml.design import Roles
from tallyard.ml.training import Task, predict_out_of_fold

TASK = Task("id", "y", Roles(numeric=["x"]), is_classification=False)


@pytest.fixture
def scattered(spark):
    return spark.range(0, 600, 1, 16).selectExpr(
        "id", "int(id % 2) as fold", "id % 7 as x", "id % 7 * 2d as y"
    )


def make_recording_learner(fit_stats):
    def fit(examples):
        fit_stats.append((examples.rows.rdd.getNumPartitions(), examples.rows.count()))
        return learners.fit_least_squares(examples)

    return fit


def test_out_of_fold_fits_use_few_partitions(scattered):
    fit_stats = []
    predictions, _ = predict_out_of_fold(
        TASK, scattered, 2, {"m": make_recording_learner(fit_stats)}
    )
    assert fit_stats == [(2, 300)] * 2
    assert predictions.filter("abs(pred_m - y) < 1e-6").count() == 600


def test_stacking_refit_uses_few_partitions_and_predicts_unlabelled_rows(scattered):
    fit_stats = []
    df = scattered.selectExpr(
        "id", "x", "if(id < 500, fold, null) as fold", "if(id < 500, y, null) as y"
    )
    predictions, _ = predict_out_of_fold(
        TASK, df, 2, {"m": make_recording_learner(fit_stats)}, refit=True
    )
    assert sorted(fit_stats) == [(2, 250), (2, 250), (2, 500)]
    assert (
        predictions.filter("fold is null and abs(pred_m - 2 * x) < 1e-6").count() == 100
    )
