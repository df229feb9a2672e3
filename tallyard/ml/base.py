"""Shared input types and base model classes for learners."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml import Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tallyard.operators.neighbors import NeighborIndex
from tallyard.runtime import run_concurrently

SEED = 3


class TrainingSet(NamedTuple):
    """Preprocessed training data with its row count and feature count.

    `rows` contains `row_id`, `label` and the MLlib feature `vector`. For wide feature sets, the vector is sparse
    when that saves space. The dense array column `features` is only computed if a learner reads it.
    """

    rows: DataFrame
    count: int
    width: int


# A learner returns a model that adds a `prediction` column. Classifiers instead add MLlib's `probability`
# or `rawPrediction`, or the positive-class probability as `score`.
Learner = Callable[[TrainingSet], Transformer]


def supports_truncation(
    param_name: str, truncate_fn: Callable[[Transformer, int], Transformer]
) -> Callable:
    """Mark a fit function whose model `truncate_fn` can reduce to the model for any lower `param_name` value."""

    def decorator(fit_fn: Callable) -> Callable:
        fit_fn.length_setting, fit_fn.shorten = param_name, truncate_fn
        return fit_fn

    return decorator


def fit_all(
    training_set: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Transformer]:
    """Fit the learners concurrently.

    When learners differ only in a truncatable size parameter, fit the largest and truncate it to get the others.
    """
    groups = {}
    for name, learner in learners.items():
        fit_fn = getattr(learner, "func", learner)
        params = dict(getattr(learner, "keywords", {}))
        size = params.pop(getattr(fit_fn, "length_setting", None), None)
        groups.setdefault((fit_fn, repr(sorted(params.items()))) if size else name, {})[
            name
        ] = size

    def fit_group(sizes: dict[str, int | None]) -> dict[str, Transformer]:
        largest = max(sizes, key=sizes.get)
        model = learners[largest](training_set)
        truncated = {
            name: learners[name].func.shorten(model, n)
            for name, n in sizes.items()
            if name != largest
        }
        return truncated | {largest: model}

    results = run_concurrently(
        training_set.rows.sparkSession, fit_group, groups.values()
    )
    models = {
        name: model for group_models in results for name, model in group_models.items()
    }
    return {name: models[name] for name in learners}


class FittedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer with JSON-serializable fitted state, so it supports standard MLlib persistence."""

    fitted = Param(Params._dummy(), "fitted", "the fitted values, by name")

    def __init__(self, **fitted):
        super().__init__()
        self._set(fitted=fitted)

    def __getitem__(self, name: str):
        return self.getOrDefault(self.fitted)[name]


class NeighborModel(FittedModel):
    """A fitted model that also stores its training rows as donors (candidate neighbors) for a `NeighborIndex`."""

    def __init__(self, donors: DataFrame | None = None, **fitted):
        super().__init__(**fitted)
        self.donors = donors
        self._index = None

    def index(self) -> NeighborIndex:
        if self._index is None:
            self._index = NeighborIndex(
                self.donors, self["k"], self["skip_slot"], shape=self["shape"]
            )
        return self._index

    def write(self) -> DefaultParamsWriter:
        return _NeighborModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NeighborModelReader(cls)


class _NeighborModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.donors.write.parquet(f"{path}/donors")


class _NeighborModelReader(DefaultParamsReader):
    def load(self, path: str) -> NeighborModel:
        model = super().load(path)
        model.donors = self.sparkSession.read.parquet(f"{path}/donors")
        return model
