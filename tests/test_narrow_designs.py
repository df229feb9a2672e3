"""Test that a narrow design matrix computed per feature slot matches the vector assembly path."""

from pyspark.ml.linalg import DenseVector

from tallyard.ml import design
from tests.support import NAN, assert_same_rows, collect_rows, table


def test_dense_features_match_assembled_features(spark, monkeypatch):
    schema = "id int, c string, x double, b string, f int"
    train_df = table(
        spark,
        schema,
        [(i, c, i, "ny"[i % 2], 1) for i, c in enumerate(["it's", None, *"pqrstu"])],
    )
    test_df = table(
        spark,
        schema,
        [
            (0, "unseen", NAN, "?", None),
            (1, "it's", 5, "y", 1),
            (2, None, None, None, 0),
        ],
    )
    fitted_design = design.fit_design(
        train_df, design.Roles(["c"], ["x"], ["b"], ["f"])
    )
    dense_df = fitted_design.transform(test_df)
    assert all(isinstance(row.vector, DenseVector) for row in dense_df.collect())
    monkeypatch.setattr(design, "MOST_DENSE_SLOTS", 0)
    assert_same_rows(
        dense_df.select("id", "features"),
        collect_rows(fitted_design.transform(test_df).select("id", "features")),
    )
