"""Exact k-nearest-neighbour join by Euclidean distance, for tables of any size.

Donors that fit the broadcast threshold are broadcast and searched without shuffling the queries.
Otherwise the space is partitioned into cells, and each oversized cell is split again using its own
sample, until a cell fits in one task. A query first searches its home cell (the one containing it)
to get a search radius, which shrinks as donor density grows, and is then sent only to the other
cells within that radius. The number of such cells depends on the effective dimensionality, not on
the number of donors.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyard.functions.arrays import group_into_lists, to_matrix
from tallyard.functions.numeric import array_sum, to_indicator, uniform_hash
from tallyard.operators.ordering import top_n_per_group
from tallyard.operators.split_tree import SplitTree
from tallyard.runtime import (
    get_broadcast_threshold,
    create_literal_df,
    materialize,
    get_shuffle_parallelism,
    stage,
)

# Neighbours are ordered by the rounded `sq_distance`; `distance` is unrounded.
NEIGHBOR_SCHEMA = (
    "slot int, sq_distance double, donor_id long, distance double, value double"
)
_NEIGHBOR_FIELDS = [field.split()[0] for field in NEIGHBOR_SCHEMA.split(", ")]
LEAF_SIZE = 128
SAMPLES_PER_SLOT = 256
MIN_BLOCK_ROWS = 64
# Lower bound on the target number of sampled donors per new cell.
_SAMPLES_PER_CELL = 8
# The cuts are broadcast, so their number is also capped by the broadcast threshold.
_CUT_BYTES = 32
_MIN_CUTS = 4096
_CUT_SCHEMA = "node int, axis int, cut double"
_CUT_ARROW_TYPE = pa.struct(
    {"node": pa.int32(), "axis": pa.int32(), "cut": pa.float64()}
)


class NeighborIndex:
    """A reusable index of donors for k-nearest-neighbour searches.

    `donors` has `donor_id` (long), `vector` (finite doubles) and `values` (doubles). A query requests
    one or more slots (indices into `values`), and gets for each the `k` nearest donors with a non-null
    value in that slot; ties go to the lower `donor_id`. With `skip_slot`, the coordinate at the slot's
    index is excluded from the distance, as needed when imputing that coordinate.

    A `tolerance` above 0 makes the search approximate but faster: no neighbour is then more than
    1 + tolerance times as far away as the true neighbour of the same rank (Arya et al., 1998).

    `shape` is an upper bound on the donor count and the combined length of `vector` and `values`.
    If omitted, it is computed with an extra scan of the donors.
    """

    def __init__(
        self,
        donors: DataFrame,
        k: int,
        skip_slot: bool = False,
        tolerance: float = 0.0,
        shape: Sequence[int] | None = None,
    ):
        self.k = k
        self.skip_slot = skip_slot
        self.shrink = (1 + tolerance) ** -2
        spark = donors.sparkSession
        donors = donors.select("donor_id", "vector", "values")
        n_donors, width = (
            shape
            or donors.selectExpr("count(*)", "max(size(vector || values))").first()
        )
        self.block_rows = max(
            get_broadcast_threshold(spark) // (8 + 8 * (width or 0)), MIN_BLOCK_ROWS
        )
        if n_donors > self.block_rows:
            donors = materialize(_drop_redundant_donors(donors, k))
            n_donors = donors.count()

        self.placed = self.cuts = None
        if n_donors > self.block_rows:
            is_sampled = self._sampled(donors)
            self.placed, self.cuts = self._partitioned(
                donors.filter(~is_sampled), n_donors
            )
            donors = donors.filter(is_sampled)
        self.sample = spark.sparkContext.broadcast(_donor_arrays(donors.toArrow()))

    def release(self) -> None:
        """Unpersist the index's broadcast variables. Executors fetch them again on a later search."""
        for broadcast_var in filter(None, (self.sample, self.cuts)):
            broadcast_var.unpersist()

    def search(
        self, queries: DataFrame, vector: Column, slots: Column | None = None
    ) -> DataFrame:
        """Add `neighbors`, an array of `NEIGHBOR_SCHEMA` structs sorted by slot, then ascending distance.

        `slots` is an ascending array of ints, [0] by default.
        """
        slots = (array(lit(0)) if slots is None else slots).cast("array<int>")
        query_df = queries.withColumn("neighbors", self._search_sample()(vector, slots))
        if self.placed is None:
            return query_df

        query_df = stage(query_df.withColumn("_query", monotonically_increasing_id()))
        nearest, probes = self._near_home(query_df, vector, slots)
        nearest = self._nearest(nearest, self._search_cells(probes))
        neighbor = struct(*_NEIGHBOR_FIELDS)
        neighbor_lists = nearest.groupBy("_query").agg(
            sort_array(collect_list(neighbor)).alias("_found")
        )
        return query_df.join(neighbor_lists, "_query", "left").select(
            *queries.columns, coalesce("_found", "neighbors").alias("neighbors")
        )

    def _partitioned(
        self, donors: DataFrame, n_donors: int
    ) -> tuple[DataFrame, Broadcast]:
        """Return the donors with their `cell`, and the broadcast cuts that define the cells."""
        spark = donors.sparkSession
        tree = SplitTree.from_cuts([])
        attempted_cells = set()
        max_cell_rows = max(
            min(self.block_rows, 2 * n_donors // get_shuffle_parallelism(spark)),
            MIN_BLOCK_ROWS,
        )
        # Cap the number of cells; past the cap, cells get larger and are searched in several blocks each.
        max_cell_rows = max(
            max_cell_rows,
            4
            * n_donors
            // max(get_broadcast_threshold(spark) // _CUT_BYTES, _MIN_CUTS),
        )

        def split_cell(sample: pa.Table) -> pa.Table:
            n_parts = math.ceil(2 * sample["count"][0].as_py() / max_cell_rows)
            cuts = SplitTree(
                to_matrix(sample["vector"]),
                max(len(sample) // n_parts, _SAMPLES_PER_CELL),
            ).cuts()
            return pa.table(
                {
                    "cell": sample["cell"][:1],
                    "cuts": pa.array([cuts], pa.list_(_CUT_ARROW_TYPE)),
                }
            )

        partitioned_df, cuts = donors.withColumn(
            "cell", lit(0)
        ), spark.sparkContext.broadcast([])
        oversized_cells = [(0, n_donors)]
        while oversized_cells:
            oversized_df = partitioned_df.join(
                broadcast(
                    create_literal_df(spark, oversized_cells, "cell int, count long")
                ),
                "cell",
            )
            sample_df = oversized_df.filter(
                uniform_hash("donor_id", len(tree.splits) + 1) * col("count")
                < self.block_rows
            )
            cuts_df = sample_df.groupBy("cell").applyInArrow(
                split_cell, f"cell int, cuts array<struct<{_CUT_SCHEMA}>>"
            )
            for cell, cell_cuts in sorted(cuts_df.collect()):
                cells = [cell]
                for node, axis, cut in cell_cuts:
                    cells += tree.divide(cells[node], axis, cut)
            attempted_cells.update(cell for cell, _ in oversized_cells)
            cuts = spark.sparkContext.broadcast(tree.cuts())
            partitioned_df = stage(
                donors.withColumn("cell", _make_cell_locator(cuts)("vector"))
            )
            oversized_counts = (
                partitioned_df.groupBy("cell")
                .count()
                .filter(col("count") > max_cell_rows)
            )
            oversized_cells = [
                tuple(row)
                for row in oversized_counts.collect()
                if row.cell not in attempted_cells
            ]
        return partitioned_df, cuts

    def _sampled(self, donors: DataFrame) -> Column:
        """Return a predicate that samples donors per slot, to bound the radius when a home cell has too few."""
        slots = donors.select(posexplode("known").alias("slot", "known"))
        counts = sorted(slots.groupBy("slot").agg(count_if("known")).collect())
        sample_size = min(SAMPLES_PER_SLOT, self.block_rows / len(counts))
        rates = lit([sample_size / max(count, 1) for _, count in counts])
        rate = array_max(
            zip_with("known", rates, lambda known, r: known.cast("int") * r)
        )
        return uniform_hash("donor_id", 0) < rate

    def _near_home(
        self, query_df: DataFrame, vector: Column, slots: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the nearest donors in the sample and home cell, and a probe per cell that may hold closer ones."""
        slot_queries = query_df.select(
            "_query", vector.alias("vector"), explode(slots).alias("slot")
        )
        slot_queries = stage(
            slot_queries.withColumn("cell", _make_cell_locator(self.cuts)("vector"))
        )
        home_neighbors = self._search_cells(
            slot_queries.withColumn("reach", lit(math.inf))
        )
        nearest = stage(
            self._nearest(
                query_df.select("_query", inline("neighbors")), home_neighbors
            )
        )

        sq_radius = when(F.count("*") == self.k, F.max("sq_distance")).alias("reach")
        bounded = slot_queries.join(
            nearest.groupBy("_query", "slot").agg(sq_radius), ["_query", "slot"], "left"
        )
        bounded = bounded.withColumn("reach", coalesce("reach", lit(math.inf)))
        cells = array_remove(
            self._cells_within()("vector", "slot", col("reach") * self.shrink),
            col("cell"),
        )
        return nearest, stage(bounded.withColumn("cell", cells)).withColumn(
            "cell", explode("cell")
        )

    def _nearest(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return top_n_per_group(
            left.unionByName(right),
            ["_query", "slot"],
            ["sq_distance", "donor_id"],
            self.k,
        )

    def _search_cells(self, probes: DataFrame) -> DataFrame:
        """Return the nearest donors for each probe within each block of its cell."""
        settings = self.k, self.skip_slot, self.shrink

        def search_block(queries: pa.Table, donors: pa.Table) -> pa.Table:
            searcher = _BlockSearcher(_donor_arrays(donors), *settings)
            slots = queries["slot"].to_numpy()
            sq_radius = queries["reach"].to_numpy()
            query_indices, neighbors = searcher.search(
                to_matrix(queries["vector"]), slots, sq_radius
            )
            return pa.table(
                [queries["_query"].take(query_indices), *neighbors.flatten()],
                ["_query", *_NEIGHBOR_FIELDS],
            )

        def count_shards(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(F.count("*") / self.block_rows).alias(name)
            )

        def group_into_blocks(
            df: DataFrame, key: str, shard_col: str, other_shard_col: str
        ) -> GroupedData:
            # Safe to broadcast: the shard counts have one row per cell, and the number of cells is bounded.
            return (
                df.join(broadcast(shard_counts), "cell")
                .select(
                    *df.columns,
                    pmod(xxhash64(key), col(shard_col)).alias(shard_col),
                    explode(sequence(lit(0), col(other_shard_col) - 1)).alias(
                        other_shard_col
                    ),
                )
                .repartition(
                    get_shuffle_parallelism(df.sparkSession),
                    "cell",
                    "query_shard",
                    "donor_shard",
                )
                .groupBy("cell", "query_shard", "donor_shard")
            )

        shard_counts = materialize(
            count_shards(probes, "query_shard").join(
                count_shards(self.placed, "donor_shard"), "cell"
            )
        )
        query_blocks = group_into_blocks(probes, "_query", "query_shard", "donor_shard")
        donor_blocks = group_into_blocks(
            self.placed, "donor_id", "donor_shard", "query_shard"
        )
        return query_blocks.cogroup(donor_blocks).applyInArrow(
            search_block, f"_query long, {NEIGHBOR_SCHEMA}"
        )

    def _search_sample(self) -> Callable:
        """Return a UDF that maps `vector` and `slots` to the neighbours among the broadcast donors."""
        sample = self.sample
        settings = (self.k, self.skip_slot, self.shrink)

        @arrow_udf(f"array<struct<{NEIGHBOR_SCHEMA}>>")
        def find_neighbors(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            searcher = _BlockSearcher(sample.value, *settings)
            for vectors, slots in batches:
                parent_indices = slots.value_parent_indices().to_numpy()
                slots = slots.flatten().to_numpy()
                unbounded_radius = np.full(len(parent_indices), np.inf)
                query_indices, neighbors = searcher.search(
                    to_matrix(vectors)[parent_indices], slots, unbounded_radius
                )
                yield group_into_lists(
                    parent_indices[query_indices], neighbors, len(vectors)
                )

        # Marked nondeterministic so that the optimiser does not duplicate the UDF in filters on its result.
        return find_neighbors.asNondeterministic()

    def _cells_within(self) -> Callable:
        """Return a UDF that maps `vector`, `slot` and a squared radius to the cells within that radius."""
        cuts, skip_slot = self.cuts, self.skip_slot

        @arrow_udf("array<int>")
        def find_cells(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            tree = SplitTree.from_cuts(cuts.value)
            for vectors, slots, sq_radius in batches:
                queries = to_matrix(vectors).copy()
                if skip_slot:
                    queries[np.arange(len(queries)), slots.to_numpy()] = np.nan
                matches = list(tree.cells_within(queries, sq_radius.to_numpy()))
                query_indices = np.concatenate([rows for _, rows in matches])
                cell_ids = np.concatenate(
                    [np.full(len(rows), cell, np.int32) for cell, rows in matches]
                )
                yield group_into_lists(query_indices, pa.array(cell_ids), len(queries))

        return find_cells


def _make_cell_locator(cuts: Broadcast) -> Callable:
    """Return a UDF that maps `vector` to the cell containing it."""

    @arrow_udf("int")
    def locate_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = SplitTree.from_cuts(cuts.value)
        for vectors in batches:
            cells = np.zeros(len(vectors), np.int32)
            for cell, rows in tree.home_cells(to_matrix(vectors)):
                cells[rows] = cell
            yield pa.array(cells)

    return locate_cell


class _BlockSearcher:
    """Searches one block of donors within a task, lazily building a k-d tree per requested slot."""

    def __init__(self, donors: tuple, k: int, skip_slot: bool, shrink_factor: float):
        self.ids, self.vectors, self.values = donors
        self.k = k
        self.skip_slot = skip_slot
        self.shrink = shrink_factor
        self.known = ~np.isnan(self.values)
        self.trees = {}

    def search(
        self, queries: np.ndarray, slots: np.ndarray, sq_radius: np.ndarray
    ) -> tuple:
        """Return parallel flat arrays of query indices and their neighbours within squared distance `sq_radius`."""
        shape = len(slots), self.k
        sq_distances = np.zeros(shape)
        distances = np.zeros(shape)
        donor_rows = np.full(shape, -1)
        for slot in np.intersect1d(slots, np.flatnonzero(self.known.any(axis=0))):
            eligible_rows = np.flatnonzero(self.known[:, slot])
            skipped_axes = [slot] if self.skip_slot else []
            if slot not in self.trees:
                points = np.delete(self.vectors[eligible_rows], skipped_axes, axis=1)
                self.trees[slot] = SplitTree(points, LEAF_SIZE)
            tree, slot_mask = self.trees[slot], slots == slot
            slot_queries = np.delete(queries[slot_mask], skipped_axes, axis=1)
            sq_distances[slot_mask], rows = tree.nearest(
                slot_queries, sq_radius[slot_mask], self.k, self.shrink
            )
            distances[slot_mask] = np.linalg.norm(
                slot_queries[:, None] - tree.points[rows], axis=2
            )
            donor_rows[slot_mask] = np.where(rows < 0, -1, eligible_rows[rows])

        query_indices, ranks = np.nonzero(
            (donor_rows >= 0) & (sq_distances <= sq_radius[:, None])
        )
        donor = donor_rows[query_indices, ranks]
        slot = slots[query_indices]
        sort_keys = [slot, sq_distances[query_indices, ranks], self.ids[donor]]
        fields = [*sort_keys, distances[query_indices, ranks], self.values[donor, slot]]
        return query_indices, pa.StructArray.from_arrays(fields, _NEIGHBOR_FIELDS)


def _drop_redundant_donors(donors: DataFrame, k: int) -> DataFrame:
    """Add the non-null mask `known`, and keep k donors per vector and mask; the rest can never be selected."""
    flagged_df = donors.withColumn(
        "known", transform("values", lambda value: value.isNotNull())
    )
    # Lead with a hash so that the sort avoids comparing whole vectors.
    return top_n_per_group(
        flagged_df, [xxhash64("vector"), "vector", "known"], ["donor_id"], k
    )


def _donor_arrays(donors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and values sorted by id, so that ties can be broken by row index."""
    donors = donors.sort_by("donor_id")
    return (
        donors["donor_id"].to_numpy(),
        to_matrix(donors["vector"]),
        to_matrix(donors["values"]),
    )


def neighbor_mean(neighbors: Column, weighted: bool = False) -> Column:
    """Return the mean of the neighbours' values, or null if there are no neighbours.

    `weighted` applies inverse-distance weighting; if any neighbours are at distance 0, only those are used.
    """
    if weighted:
        min_sq_distance = get(neighbors, 0)["sq_distance"]
        weights = transform(
            neighbors,
            lambda n: when(min_sq_distance > 0, 1 / n["distance"]).otherwise(
                to_indicator(n["sq_distance"] == 0)
            ),
        )
        terms = zip_with(
            neighbors["value"], weights, lambda value, weight: value * weight
        )
        return try_divide(array_sum(terms), array_sum(weights))
    return try_divide(array_sum(neighbors["value"]), size(neighbors))
