"""Test nearest-neighbour search, nearest sites and KNN imputation against brute-force search."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit
from tallyard.ml.imputation import fit_neighbor_imputer, impute_knn
from tallyard.operators.neighbors import NeighborIndex
from tallyard.plans.passengers import sql
from tests.support import (
    NAN,
    assert_same_rows,
    brute_force_neighbors,
    records,
    run_sql,
    table,
)

DONORS_SCHEMA = "donor_id long, vector array<double>, values array<double>"


def generate_skewed_points(count, seed):
    """Generate points where about a third are identical and many others tie on distance."""
    rng = np.random.default_rng(seed)
    points = np.c_[rng.integers(0, 3, (count, 2)), rng.normal(size=(count, 2)).round(1)]
    points[rng.random(count) < 1 / 3] = [1, 1, 0.1, 0.1]
    return points


def impute_column(values, current, is_training, ids, column, k):
    """Impute one column's missing values, using the other columns of `current` as features."""
    is_missing = np.isnan(values[:, column])
    features = np.delete(current, column, axis=1)
    donors = np.flatnonzero(is_training & ~is_missing)
    imputed = current[:, column].copy()
    for row in np.flatnonzero(is_missing) if len(donors) else ():
        nearest = brute_force_neighbors(features[row], features[donors], ids[donors], k)
        imputed[row] = values[donors[nearest], column].mean()
    return imputed


def impute_with_mean(values, is_training):
    return np.where(
        np.isnan(values),
        np.ma.masked_invalid(values[is_training]).mean(0).filled(0),
        values,
    )


def impute_iteratively(values, is_training, ids, k, passes):
    current = impute_with_mean(values, is_training)
    for column in (
        list(np.argsort(np.isnan(values[is_training]).sum(0), kind="stable")) * passes
    ):
        current[:, column] = impute_column(values, current, is_training, ids, column, k)
    return [(i, *row, np.isnan(raw).sum()) for i, row, raw in zip(ids, current, values)]


def test_search_is_exact_with_skewed_duplicates_and_ties(spark, either_way):
    points = generate_skewed_points(1500, 0)
    queries = np.r_[generate_skewed_points(400, 1), [[50, -50, 9, 9]]]
    ids = np.random.default_rng(2).permutation(len(points))
    donors_df = table(
        spark, DONORS_SCHEMA, [(i, p.tolist(), [0.0]) for i, p in zip(ids, points)]
    )
    queries_df = table(spark, "q int, at array<double>", enumerate(queries.tolist()))
    result = (
        NeighborIndex(donors_df, 5)
        .search(queries_df, col("at"))
        .select("q", "neighbors.donor_id")
    )
    expected = [
        list(ids[brute_force_neighbors(query, points, ids, 5)]) for query in queries
    ]
    assert_same_rows(result, enumerate(expected))


@pytest.mark.parametrize("ids", [[], [7, 3]])
def test_search_returns_all_donors_when_fewer_than_k(spark, ids):
    index = NeighborIndex(
        table(spark, DONORS_SCHEMA, [(i, [1.0], [0.0]) for i in ids]), 5
    )
    result = index.search(spark.range(1), array(lit(0.0)))
    assert_same_rows(result.select("neighbors.donor_id"), [(sorted(ids),)])


def test_probes_per_query_stay_bounded_with_10x_donors(spark, no_broadcast):
    rng, probe_counts = np.random.default_rng(6), []
    queries = rng.random((200, 3))
    queries_df = table(spark, "q int, at array<double>", enumerate(queries.tolist()))
    for points in (rng.random((count, 3)) for count in (2000, 20_000)):
        index = NeighborIndex(
            table(
                spark,
                DONORS_SCHEMA,
                [(i, p, [0.0]) for i, p in enumerate(points.tolist())],
            ),
            3,
        )
        with mock.patch.object(
            index, "_search_cells", wraps=index._search_cells
        ) as search_spy:
            result = index.search(queries_df, col("at")).select(
                "q", "neighbors.donor_id"
            )
        assert_same_rows(
            result,
            enumerate(
                brute_force_neighbors(q, points, range(len(points)), 3) for q in queries
            ),
        )
        block_counts = {
            cell: -(-n // index.block_rows)
            for cell, n in index.placed.groupBy("cell").count().collect()
        }
        probes = [
            probe
            for call in search_spy.call_args_list
            for probe in call.args[0].collect()
        ]
        probe_counts.append(sum(block_counts.get(probe.cell, 0) for probe in probes))
    assert probe_counts[1] <= 1.4 * probe_counts[0] and probe_counts[1] <= 6 * len(
        queries
    )


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(3)
    values = np.c_[generate_skewed_points(400, 4)[:, 1:], np.full(400, NAN)]
    values[rng.random(values.shape) < [0, 0.1, 0.97, 0]] = NAN
    return values, rng.random(400) < 0.7, np.arange(400)


def create_table_with_missing_values(spark, values, is_training, ids):
    rows = [(i, bool(train), *row) for i, train, row in zip(ids, is_training, values)]
    return table(
        spark, "id long, train boolean, a double, b double, c double, d double", rows
    )


def test_iterative_imputation_matches_reference(spark, gappy, either_way):
    result = impute_knn(
        create_table_with_missing_values(spark, *gappy),
        "id",
        list("abcd"),
        col("train"),
        3,
        2,
    )
    assert_same_rows(result, impute_iteratively(*gappy, k=3, passes=2))


def test_fitted_imputer_fills_all_columns_in_each_pass(spark, gappy, either_way):
    values, is_training, ids = gappy
    current, df = impute_with_mean(
        values, is_training
    ), create_table_with_missing_values(spark, *gappy)
    for _ in range(2):
        current = np.column_stack(
            [
                impute_column(values, current, is_training, ids, column, 3)
                for column in range(4)
            ]
        )
    imputer, train_df = fit_neighbor_imputer(
        df.filter("train"), "id", list("abcd"), 3, passes=2
    )
    assert_same_rows(imputer.transform(df).drop("train"), zip(ids, *current.T))
    assert_same_rows(
        train_df.drop("train"), zip(ids[is_training], *current[is_training].T)
    )


@pytest.fixture(scope="module")
def true_neighbors(rough_dir):
    """Map each test passenger to all donors as (id, distance, label), nearest first."""
    encoded = run_sql(rough_dir, sql.PASSENGER_DESIGN_MATRIX)
    labels = {
        p["passenger_id"]: p["survived"] for p in records(rough_dir, "passengers")
    }
    donors = [
        p
        for p in encoded
        if p["source_file"] == "train" and labels[p["passenger_id"]] in (0, 1)
    ]
    vectors = np.array([p["features"] for p in donors])
    ids = [p["passenger_id"] for p in donors]
    neighbors_by_id = {}
    for p in encoded:
        if p["source_file"] == "test":
            distances = np.linalg.norm(vectors - p["features"], axis=1)
            order = brute_force_neighbors(p["features"], vectors, ids, len(ids))
            neighbors_by_id[p["passenger_id"]] = [
                (ids[i], distances[i], labels[ids[i]]) for i in order
            ]
    return neighbors_by_id
