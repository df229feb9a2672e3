"""Traverse chains of "next" links in a table of pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from tallyard.operators.joins import make_lookup_joiner, union_tables
from tallyard.runtime import materialize

# Each iteration multiplies the number of hops that a shortcut spans by this factor.
SPAN_GROWTH_FACTOR = 4


def follow_chains(starts_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return every node reachable in each walk as (`walk`, `node`, `hop`), with the start at hop 0.

    `starts_df` has `walk` and `node`; if a walk has several starts, `hop` is the distance from the
    nearest. `links_df` has `node` and `next`, with at most one row per node. A chain ends at a node
    with no outgoing link or just before revisiting a node; there is no length limit.

    Instead of one join per hop, links are composed into increasingly long shortcuts (pointer
    jumping), so the number of iterations is logarithmic in the length of the longest chain. Visited
    nodes and shortcuts share one DataFrame because the same joins advance both.
    """
    shortcuts_df = links_df.filter("next is not null").selectExpr(
        "node as origin", "next as node"
    )
    visited_df = starts_df.selectExpr("walk", "node", "0L as hop").distinct()
    state_df = materialize(union_tables(visited_df, shortcuts_df))
    span = 1

    # Invariant: all hops below `span` are known. Hops are contiguous, so a chain can only continue
    # if it has reached hop `span - 1`.
    while not state_df.filter(col("hop") == span - 1).isEmpty():
        state_df = materialize(_extend_paths(state_df, span))
        span = span * SPAN_GROWTH_FACTOR
    return state_df.filter("hop is not null").select("walk", "node", "hop")


def _extend_paths(state_df: DataFrame, span: int) -> DataFrame:
    shortcuts_df = state_df.filter("hop is null").selectExpr(
        "origin as node", "node as target"
    )
    # Many chains may converge on one page, so the joins must handle key skew.
    join_shortcuts = make_lookup_joiner(shortcuts_df, ["node"])
    paths_df = state_df.withColumn("path", array("node"))
    for _ in range(SPAN_GROWTH_FACTOR - 1):
        paths_df = join_shortcuts(paths_df).selectExpr(
            "walk",
            "origin",
            "hop",
            "coalesce(target, node) as node",
            "if(target is null, path, array_append(path, target)) as path",
        )
    return (
        paths_df.select(
            "walk", "origin", "hop", posexplode("path").alias("jumps", "node")
        )
        .filter(f"hop is not null or jumps = {SPAN_GROWTH_FACTOR - 1}")
        .groupBy("walk", "origin", "node")
        .agg(F.min(col("hop") + col("jumps").cast("long") * span).alias("hop"))
    )
