"""Check hypothesis tests, summary statistics and data cleaning against reference computations."""

import statistics

import numpy as np
import pandas as pd
import pytest

from tallyard.operators import distributions, repair, summaries
from tallyard.plans.passengers.exploration import survival_missingness_tests
from tests.support import NAN, assert_same_rows, records, t_test, table


def compute_missingness_t_test(name, present, missing):
    t, p = t_test(present, missing)
    sizes = len(present), len(missing)
    return name, *sizes, np.mean(present), np.mean(missing), t, sum(sizes) - 2, p


def test_density_is_exact_in_tails_and_skips_zero_variance_groups(spark):
    values = np.r_[np.random.default_rng(0).normal(size=500), 40]
    df = table(
        spark,
        "g int, v double",
        [*[(1, v) for v in values], (2, 5), (2, 5), (None, 1), (None, 2)],
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    value_range = np.ptp(values)
    grid = np.linspace(
        values.min() - value_range / 2, values.max() + value_range / 2, 200
    )
    exact = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    expected = [(1, i, x, d) for i, (x, d) in enumerate(zip(grid, exact))]
    assert_same_rows(
        distributions.density(df, "v", ["g"], 200), expected, tolerance=1e-20
    )


def test_outlier_limit_uses_mean_absolute_deviation(spark):
    assert (
        repair.compute_upper_outlier_limit(
            table(spark, "x int", zip([1] * 9 + [101, None])), "x"
        )
        == 65
    )


@pytest.mark.parametrize("inline", [1000, 0])
def test_value_maps_distinguish_null_mappings_from_unmapped_values(spark, inline):
    entries = [
        ("x", "a", "b"),
        ("x", "b", "2"),
        ("x", "gone", None),
        ("other", "c", "no"),
    ]
    schema = "map_name string, raw_value string, mapped_value string"
    maps = repair.ValueMaps(table(spark, schema, entries), inline)
    df = table(spark, "id int, x string", enumerate(["a", "b", "gone", "c", None]))
    assert_same_rows(maps.recode(df, "x"), enumerate(["b", "2", None, "c", None]))
    assert_same_rows(
        maps.label_to_number(df, "x"), enumerate([None, 2.0, None, None, None])
    )


def test_survival_missingness_tests(spark, rough_dir):
    train = pd.DataFrame(records(rough_dir, "passengers")).query(
        "source_file == 'train'"
    )
    train = train.dropna(subset="survived").replace({"fare": {0: NAN}})
    expected = [
        compute_missingness_t_test(
            name,
            train.survived[train[name].notna()],
            train.survived[train[name].isna()],
        )
        for name in ("age", "fare", "cabin")
    ]
    assert_same_rows(
        survival_missingness_tests(spark, rough_dir), expected, rel=1e-6, tolerance=0
    )
