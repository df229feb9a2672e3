"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, stack, xxhash64

from tallyard.operators.joins import join_lookup
from tallyard.runtime import get_shuffle_parallelism, stage

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_GROUP = 10**6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `root` for every non-root node, where `root` is the smallest node in its component.

    `edges` must have two non-null integer columns. Each iteration repoints every edge to its grandparent
    (pointer jumping), halving path lengths, then merges each node's parents within bounded-size groups
    of edges. This converges in about log n iterations and never gathers a high-degree root in one task.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_star_edges(*(column.to_numpy() for column in batch.columns))

    def contract_group(group: pa.Table) -> pa.Table:
        return pa.table(
            to_star_edges(group["node"].to_numpy(), group["parent"].to_numpy())
        )

    parent_edges = stage(edges.mapInArrow(contract_batches, EDGE_SCHEMA))
    n_groups = max(
        get_shuffle_parallelism(edges.sparkSession),
        parent_edges.count() // EDGES_PER_GROUP,
    )
    while not (unconverged := stage(_find_unconverged_nodes(parent_edges))).isEmpty():
        repointed = join_lookup(parent_edges, unconverged, ["parent"]).select(
            pmod(xxhash64("node"), n_groups).alias("group"),
            "node",
            coalesce("grandparent", "parent").alias("parent"),
        )
        # Deduplicate first to avoid skew: every group containing a high-degree node emits the same edge for it.
        parent_edges = stage(
            repointed.distinct()
            .groupBy("group")
            .applyInArrow(contract_group, EDGE_SCHEMA)
        )
    return parent_edges.withColumnRenamed("parent", "root")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent plus another parent or a child, each with its smallest parent."""
    endpoints = edges.select(
        stack(lit(2), "node", "parent", "parent", lit(None)).alias("id", "above")
    )
    nodes = endpoints.groupBy("id").agg(
        F.min("above").alias("grandparent"), count("*").alias("degree")
    )
    return nodes.filter("grandparent IS NOT NULL AND degree > 1").selectExpr(
        "id AS parent", "grandparent"
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal `EDGE_SCHEMA` batch linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "parent": nodes[roots[children]]})
