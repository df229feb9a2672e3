"""Model evaluation metrics and report DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyard.functions.numeric import as_column
from tallyard.operators.quantiles import column_cuts, quantile_bin
from tallyard.operators.statistics import sum_of_squares


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    return sqrt(avg(F.pow(as_column(actual) - as_column(predicted), 2)))


def accuracy(actual: Column | str, predicted: Column | str) -> Column:
    return avg((as_column(actual) == as_column(predicted)).cast("int"))


def log_loss(label: str, probability: str) -> Column:
    """Return the mean negative log-likelihood of the true 0/1 labels."""
    true_class_prob = when(col(label) == 1, col(probability)).otherwise(
        1 - col(probability)
    )
    return -avg(log(greatest(true_class_prob, lit(1e-15))))


def regression_report(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `rmse`, `mae` and `r2` per group; `r2` is null when the actual value is constant."""
    error = col(actual) - col(predicted)
    return df.groupBy(*by).agg(
        count(error).alias("n"),
        rmse(actual, predicted).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(F.sum(error * error), sum_of_squares(actual))).alias("r2"),
    )


def residual_profile(
    df: DataFrame, actual: str, predicted: str, bins: int = 10
) -> DataFrame:
    """Summarize residuals (actual minus predicted) by quantile `bin` of the actual value."""
    bin_edges = column_cuts(df, [actual], bins)[actual]
    residual = col(actual) - col(predicted)
    return df.groupBy(quantile_bin(actual, bin_edges).alias("bin")).agg(
        count("*").alias("n"),
        F.min(actual).alias("min_actual"),
        F.max(actual).alias("max_actual"),
        avg(predicted).alias("mean_prediction"),
        avg(residual).alias("mean_residual"),
        avg(F.abs(residual)).alias("mean_abs_residual"),
        stddev_pop(residual).alias("std_residual"),
    )


def confusion_matrices(
    df: DataFrame, label: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return all four confusion matrix cells (`actual`, `predicted`, `n`) and `accuracy` for each binary `model`."""
    cells = [
        struct(
            lit(model).alias("model"),
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count_if((col(label) == actual) & (prediction == predicted)).alias("n"),
            accuracy(label, prediction).alias("accuracy"),
        )
        for model, prediction in predictions.items()
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return df.select(inline(array(*cells)))
