"""Percentiles of a weighted sample, such as incomes weighted by household count."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import quantiles
from tallyard.operators.ordering import with_running_aggregate
from tallyard.sources.tables import read_table

PERCENTILES = 100


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated percentile cut points of the values, ignoring weights."""
    sample_df = read_table(spark, data_dir, "weighted_sample")
    return quantiles.quantile_cuts(sample_df, "val", PERCENTILES)


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentile cut points in a single scan, with at most 0.05% rank error."""
    sample_df = read_table(spark, data_dir, "weighted_sample")
    return quantiles.approximate_cuts(sample_df, "val", PERCENTILES)


def running_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's cumulative weight and cumulative share of total weight, ordered by value."""
    valid_df = quantiles.filter_valid_weighted_rows(
        read_table(spark, data_dir, "weighted_sample"), "val", "wgt"
    )
    cumulative_df = with_running_aggregate(
        valid_df, "cum_weight", "wgt", ["val", "obs_id"], total="total"
    )
    return cumulative_df.selectExpr(
        *valid_df.columns, "cum_weight", "least(cum_weight / total, 1) cum_share"
    )


def weighted_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value of each of 100 equal-weight buckets, along with the overall weighted mean."""
    valid_df = quantiles.filter_valid_weighted_rows(
        read_table(spark, data_dir, "weighted_sample"), "val", "wgt"
    )
    overall_mean = valid_df.agg(quantiles.weighted_mean("val", "wgt")).scalar()
    bucket_means_df = quantiles.weighted_bucket_means(
        valid_df, "val", "wgt", PERCENTILES
    )
    return bucket_means_df.withColumn("overall_mean", overall_mean)


def weighted_bucket_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median value of each of 100 equal-weight buckets."""
    sample_df = read_table(spark, data_dir, "weighted_sample")
    return quantiles.weighted_bucket_medians(sample_df, "val", "wgt", PERCENTILES)
