"""Test running aggregates, quantiles, joins, chains and intervals on small tables with a skewed key."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id

from tallyard.operators import intervals, joins, ordering, quantiles
from tallyard.operators.chains import follow_chains
from tallyard.runtime import BROADCAST_SETTING
from tests.support import INF, NAN, assert_same_rows, get_executed_plan, settings, table


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    groups = rng.choices(["hot", "a", "é", "", None], [12, 3, 2, 1, 2], k=1500)
    return [
        (i, group, float(rng.choice([0, rng.randint(-50, 50)])))
        for i, group in enumerate(groups)
    ]


@pytest.mark.parametrize("how, combine", [("sum", None), ("min", min), ("max", max)])
def test_running_aggregates_match_reference(spark, skewed, how, combine):
    expected = []
    for group in {row[1] for row in skewed}:
        rows = [row for row in skewed if row[1] == group]
        totals = list(itertools.accumulate((row[2] for row in rows), combine))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(rows, totals)
        ]
    df = table(spark, "id long, key string, x double", skewed)
    assert_same_rows(
        ordering.with_running_aggregate(df, "run", "x", ["id"], ["key"], how, "all"),
        expected,
    )


@pytest.mark.parametrize("kind", ["long", "double", "decimal(20, 2)"])
def test_ungrouped_running_total_ignores_nulls(spark, kind):
    values = [i if i % 50 == 7 else None for i in range(400)]
    df = table(spark, "id int, x long", enumerate(values))
    result = ordering.with_running_aggregate(
        df, "before", col("x").cast(kind), ["id"], inclusive=False
    )
    assert "SinglePartition" not in get_executed_plan(result)
    assert_same_rows(
        result,
        [(i, x, sum(filter(None, values[:i])) or None) for i, x in enumerate(values)],
    )


def test_range_partitioning_splits_skewed_groups_and_values(spark, skewed):
    df = table(spark, "id long, key string, x double", skewed)
    range_sizes = (
        ordering.with_range_id(df, ["key", "x", "id"])
        .groupBy("_range")
        .count()
        .collect()
    )
    assert max(row["count"] for row in range_sizes) < len(skewed) / 8


def test_top_n_per_group_limits_before_shuffle(spark):
    result = ordering.top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 as g"), ["g"], ["id"], 2
    )
    assert "Partial" in get_executed_plan(result)
    assert_same_rows(result, [(0, 0), (1, 1), (2, 0), (3, 1)])


@pytest.mark.parametrize("n", [1, 4, 100])
def test_quantile_cuts_match_numpy_across_group_sizes(spark, n):
    rng = random.Random(n)
    groups = {
        size: [rng.randint(0, size) / 3 for _ in range(size)]
        for size in (1, 2, 3, 5, 101, 700)
    }
    rows = [
        (size, x) for size, values in groups.items() for x in [*values, None, NAN, INF]
    ]
    expected = [
        (size, i, float(np.quantile(values, i / n)))
        for size, values in groups.items()
        for i in range(1, n + 1)
    ]
    assert_same_rows(
        quantiles.quantile_cuts(table(spark, "g int, x double", rows), "x", n, ["g"]),
        expected,
    )


def test_boundary_value_is_assigned_to_lower_bin(spark):
    df = table(
        spark, "x double, empty double", [(x, None) for x in (1, 2, 3, 4, 5, None)]
    )
    cuts = quantiles.column_cuts(df, ["x", "empty"], 2)
    assert cuts == {"x": [3.0], "empty": []}
    assert_same_rows(
        df.select(quantiles.quantile_bin("x", cuts["x"])), zip([0, 0, 0, 1, 1, None])
    )


def test_approximate_cuts_stay_within_rank_error_bound(spark):
    values = np.sort(np.random.default_rng(0).lognormal(size=40_000).round(3))
    cuts = quantiles.approximate_cuts(
        table(spark, "x double", zip([*values, NAN])), "x", 100
    ).collect()
    assert len(cuts) == 100 and cuts[-1] == (100, values[-1], len(values))
    for percentile, cut, n_rows in cuts:
        assert (
            values.searchsorted(cut) - 21
            <= n_rows * percentile / 100
            <= values.searchsorted(cut, "right") + 21
        )


@pytest.mark.parametrize(
    "rows, means, medians",
    [
        ([(10, 1), (20, 2), (30, 1), (99, 0), (NAN, 1)], [15, 25], [10, 20]),
        ([(10, 2.5), (20, 0.5)], [10, 10, 15], [10, 10, 10]),
        ([(x, 0.1) for x in range(1, 7)], [1.5, 3.5, 5.5], [1, 3, 5]),
        ([(1, -1)], [], []),
    ],
)
def test_weighted_buckets_split_rows_at_boundaries(spark, rows, means, medians):
    df = table(spark, "v double, w double", rows)
    n = len(means) or 2
    assert_same_rows(
        quantiles.weighted_bucket_means(df, "v", "w", n), enumerate(means, 1)
    )
    assert_same_rows(
        quantiles.weighted_bucket_medians(df, "v", "w", n), enumerate(medians, 1)
    )


def test_group_stats_match_for_broadcast_and_salted_joins(spark, skewed, either_way):
    sizes = Counter(row[1] for row in skewed)
    df = table(spark, "id long, key string, x double", skewed)
    result = joins.with_group_stats(df, ["key"], n=count("*"))
    assert_same_rows(
        result,
        [(key, i, x, None if key is None else sizes[key]) for i, key, x in skewed],
    )


@pytest.mark.parametrize("n_rows, is_broadcast", [(0, True), (90, True), (110, False)])
def test_lookup_is_broadcast_only_within_threshold(spark, n_rows, is_broadcast):
    lookup = (
        spark.range(200)
        .filter(col("id") < n_rows)
        .groupBy("id")
        .agg(repeat(lit("é"), 500).alias("name"))
    )
    with settings(
        spark,
        {BROADCAST_SETTING: "100000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined = joins.join_lookup(spark.range(200), lookup.repartition(3), ["id"])
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast
        assert joined.filter("name IS NOT NULL").count() == n_rows


def test_salted_join_supports_arbitrary_column_names_and_types(spark):
    edge_case_exprs = [
        "map('a', id) AS headers",
        "array(parse_json('1')) AS json",
        "'theirs' AS _salt",
        "id AS `a.b`",
    ]
    df = spark.range(100).selectExpr("id % 2 AS key", *edge_case_exprs)
    joined = joins.salted_join(
        df, table(spark, "key long, name string", [(1, "odd")]), ["key"]
    )
    assert joined.columns == [*df.columns, "name"]
    expected = [(i, "theirs", "odd" if i % 2 else None) for i in range(100)]
    assert_same_rows(joined.select("headers.a", "_salt", "name"), expected)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) as key")
    lookup = spark.range(30_000).selectExpr("id as key").hint("merge")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.salted_join(df, lookup, ["key"], "inner")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_left_join_distinct_fans_out_on_conflicts_but_not_duplicates(spark):
    left_df = table(spark, "k int", zip([1, 2, None]))
    right_df = table(
        spark, "k int, v string", [(1, "a"), (1, "a"), (1, None), (None, "b"), (3, "c")]
    )
    assert_same_rows(
        joins.left_join_distinct(left_df, right_df, ["k"]),
        [(1, "a"), (1, None), (2, None), (None, None)],
    )


def test_left_join_distinct_allows_aqe_to_split_right_side_skew(spark):
    right_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) as k", "xxhash64(id) as v"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_join_conf):
        joined = joins.left_join_distinct(
            spark.range(60_000).toDF("k"), right_df, ["k"]
        )
        assert len(joined.collect()) == 100_000
        assert "skew=true" in get_executed_plan(joined)


def test_chains_of_any_length_stop_at_cycles_and_terminal_nodes(spark):
    edges = {i: i + 1 for i in range(300)} | {300: 120, 400: 400, 401: None}
    starts = [
        ("long", 0),
        ("ring", 200),
        ("self", 400),
        ("end", 401),
        ("two", 290),
        ("two", 295),
    ]
    hops = {}
    for walk, node in starts:
        visited = []
        while node is not None and node not in visited:
            hops[walk, node] = min(len(visited), hops.get((walk, node), INF))
            visited.append(node)
            node = edges.get(node)
    result = follow_chains(
        table(spark, "walk string, node int", starts),
        table(spark, "node int, next int", edges.items()),
    )
    assert_same_rows(result, [(*visit, hop) for visit, hop in hops.items()])


def test_free_intervals_match_brute_force(spark, either_way):
    rng = random.Random(2)

    def generate_interval(max_length):
        start = rng.randint(0, 300)
        return start, start + rng.randint(-2, max_length)

    busy = [(rng.choice([0, 0, 1, 2]), *generate_interval(8)) for _ in range(200)] + [
        (0, None, 5)
    ]
    windows = [(i, rng.randint(0, 3), *generate_interval(90)) for i in range(150)]
    expected = []
    for window_id, person, window_start, window_stop in windows:
        busy_minutes = {
            t for p, start, stop in busy[:-1] if p == person for t in range(start, stop)
        }
        for is_busy, run in itertools.groupby(
            range(window_start, window_stop), busy_minutes.__contains__
        ):
            minutes = list(run)
            expected += (
                [] if is_busy else [(window_id, person, minutes[0], minutes[-1] + 1)]
            )
    result = intervals.find_free_intervals(
        table(spark, "id int, who int, start long, stop long", windows),
        table(spark, "who int, start long, stop long", busy),
        "who",
    )
    assert_same_rows(result, expected)


def test_adjacent_intervals_do_not_overlap(spark):
    rows = [(1, *span) for span in [(9, 10), (11, 13), (14, 17), (10, 12), (15, 16)]]
    overlaps = intervals.find_overlaps(
        table(spark, "g int, start long, stop long", rows), ["g"]
    )
    assert_same_rows(overlaps, [(1, 11, 12), (1, 15, 16)])


def test_overlaps_in_large_group_are_found_across_range_partitions(spark):
    staggered = [
        (1, 10 * i + shift, 10 * i + shift + 4) for i in range(1000) for shift in (0, 3)
    ]
    nested = [(None, 0, 10_000), *[(None, 10 * i, 10 * i + 5) for i in range(1000)]]
    duplicated = [(3, 10 * i, 10 * i + 5) for i in range(200)]
    df = table(
        spark,
        "g int, start long, stop long",
        [*staggered, *nested, *duplicated, *duplicated],
    )
    expected = [
        *[(1, 10 * i + 3, 10 * i + 4) for i in range(1000)],
        *nested[1:],
        *duplicated,
    ]
    assert_same_rows(intervals.find_overlaps(df, ["g"]), expected)
