"""Truncate fitted trees to a smaller depth without refitting.

MLlib grows trees level by level and never revises a split, so truncating a deep tree gives the
same tree as fitting at the smaller depth.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import ClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, unwrap_udt

from tallyard.functions.arrays import iter_dense_blocks
from tallyard.ml.base import FittedModel
from tallyard.runtime import work_folder
from tallyard.sources.folders import resolve_hadoop_path


def top_levels(model: Transformer, depth: int) -> "TreeTops":
    """Truncate an MLlib tree or forest, fitted on continuous features, to `depth`."""
    if not hasattr(model, "node_table"):
        model.node_table = _extract_tree_nodes(model)
    nodes = model.node_table
    left = nodes["left"]
    right = nodes["right"]
    prediction = nodes["prediction"]

    levels = [np.flatnonzero(nodes["id"] == 0)]
    is_leaf = nodes["is_leaf"].copy()
    for _ in range(depth):
        parents = levels[-1][~is_leaf[levels[-1]]]
        levels.append(np.append(left[parents], right[parents]))
    is_leaf[levels[-1]] = True
    # Match MLlib, which prunes sibling leaves that have the same prediction.
    for level in reversed(levels[:-1]):
        parents = level[~is_leaf[level]]
        left_idx = left[parents]
        right_idx = right[parents]
        is_leaf[parents] = (
            is_leaf[left_idx]
            & is_leaf[right_idx]
            & (prediction[left_idx] == prediction[right_idx])
        )

    retained = np.concatenate(levels)
    new_index = np.zeros(len(left), int)
    new_index[retained] = np.arange(len(retained))
    return TreeTops(
        children=[
            new_index[np.where(is_leaf[retained], retained, side[retained])].tolist()
            for side in (left, right)
        ],
        **{
            name: nodes[name][retained].tolist() for name in ("feature", "cut", "value")
        },
        n_trees=len(levels[0]),
        depth=depth,
        width=model.numFeatures,
        output="score" if isinstance(model, ClassificationModel) else "prediction",
    )


def _extract_tree_nodes(model: Transformer) -> dict[str, np.ndarray]:
    """Return all nodes, ordered by tree. PySpark does not expose them, so the model is saved to a new temp folder."""
    spark = SparkSession.active()
    path = work_folder(spark, "trees")
    model.save(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)

    df = spark.read.parquet(f"{path}/data")
    df = (
        df.select("treeID", "nodeData.*")
        if "treeID" in df.columns
        else df.withColumn("treeID", lit(0))
    )
    probability_sql = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5d)"
    table = df.selectExpr(
        "treeID",
        "id",
        "prediction",
        f"{probability_sql if isinstance(model, ClassificationModel) else 'prediction'} as value",
        "leftChild < 0 as is_leaf",
        "leftChild - id as left",
        "rightChild - id as right",
        "greatest(split.featureIndex, 0) as feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0d) as cut",
    )
    table = table.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    return nodes | {
        side: nodes[side] + np.arange(len(table)) for side in ("left", "right")
    }


class TreeTops(FittedModel):
    """Adds each row's mean leaf `value` across trees. Root nodes are stored first, and leaves point to themselves."""

    def _transform(self, df: DataFrame) -> DataFrame:
        children, feature, threshold, value = (
            np.array(self[name]) for name in ("children", "feature", "cut", "value")
        )
        n_trees = self["n_trees"]
        depth = self["depth"]
        n_features = self["width"]

        def predict_block(block: np.ndarray) -> np.ndarray:
            row_idx = np.arange(len(block))[:, None]
            node_idx = np.tile(np.arange(n_trees), (len(block), 1))
            for _ in range(depth):
                node_idx = children[
                    (block[row_idx, feature[node_idx]] > threshold[node_idx]).astype(
                        int
                    ),
                    node_idx,
                ]
            # Sum the trees sequentially to match MLlib's floating-point rounding.
            return value[node_idx].cumsum(axis=1)[:, -1] / n_trees

        @arrow_udf("double")
        def predict_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        predict_block(block)
                        for block in iter_dense_blocks(vectors, n_features)
                    ]
                )
            )

        return df.withColumn(self["output"], predict_udf(unwrap_udt("vector")))
