"""Candidates that differ only in depth share one fit, and predict what their own fits would."""

from functools import partial, wraps

import numpy as np
import pytest

from tallyard.ml import learners
from tallyard.ml.design import Roles
from tallyard.ml.training import ModelSet, Task


@pytest.fixture(scope="module")
def points(spark):
    rows = spark.range(0, 500, 1, 2).selectExpr(
        "id", *[f"pmod(hash(id, '{c}'), 20) as {c}" for c in "abcn"]
    )
    return rows.selectExpr(
        "*", "int(a - b + c / 2 + n > 14) as passed", "a * b - c + 5 * n as amount"
    )


def check_shared_fit(points, fit, target):
    fitted_depths = []

    @wraps(fit)
    def counted(examples, **settings):
        fitted_depths.append(settings["max_depth"])
        return fit(examples, **settings)

    size = {"n_trees": 5} if "forest" in fit.__name__ else {}
    fits = {
        f"cut{depth}": partial(counted, max_depth=depth, **size) for depth in (1, 3, 6)
    }
    fits |= {
        f"own{d}": lambda examples, d=d: fit(examples, max_depth=d, **size)
        for d in (1, 3)
    }
    task = Task(
        "id", target, Roles(numeric=list("abc")), is_classification=target == "passed"
    )
    scored = ModelSet.fit(task, points, fits).predict(points)
    kind = "score" if task.is_classification else "pred"
    values = np.array(scored.select([f"{kind}_{name}" for name in fits]).collect()).T
    assert fitted_depths == [6]
    assert np.allclose(values[:2], values[3:], rtol=1e-12) and not np.allclose(
        values[1], values[2]
    )


def test_classification_trees(points):
    check_shared_fit(points, learners.fit_tree_classifier, "passed")


def test_regression_trees(points):
    check_shared_fit(points, learners.fit_tree_regressor, "amount")


def test_regression_forests(points):
    check_shared_fit(points, learners.fit_forest_regressor, "amount")


def test_classification_forests(points):
    check_shared_fit(points, learners.fit_forest_classifier, "passed")
