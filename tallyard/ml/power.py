"""Box-Cox (1964) and Yeo-Johnson (2000) transforms, fitted by maximum likelihood.

Both have the form (exp(p * l) - 1) / p, where l is a signed logarithm of the value. Here l is first
mean-centred, which only changes the result by a scale and a shift that standardisation removes. Without
centring, large values would all round to the same number under a negative exponent.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, inline, isnotnull, log1p, when

from tallyard.functions.numeric import constant_array, is_finite, quoted
from tallyard.runtime import materialize

# The log-likelihood is concave, so each grid search pass narrows to the neighbours of the previous
# best exponent. Three passes refine the range -5 to 5 to a step size of 0.000625.
EXPONENT_LIMIT = 5.0
GRID_STEPS = 40
SEARCH_PASSES = 3


def _signed_log_sql(column: str, box_cox: bool) -> str:
    value = f"double({quoted(column)})"
    return f"ln({value})" if box_cox else f"(sign({value}) * log1p(abs({value})))"


def _power_transform_sql(log: str, exponent: str, centre: str, box_cox: str) -> str:
    power = f"({exponent} - if({log} < 0 and not {box_cox}, 2, 0))"
    return f"if({power} = 0, {log} - {centre}, expm1({power} * ({log} - {centre})) / {power})"


class PowerTransform(NamedTuple):
    """Fitted transform and standardisation parameters; `low` and `high` bound the training log values."""

    box_cox: bool
    exponent: float = 1.0
    centre: float = 0.0
    low: float = 0.0
    high: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    def scaled(self, column: str) -> Column:
        """Return the transformed and standardised column, or zeros if the training values were constant."""
        if not self.deviation:
            return when(isnotnull(quoted(column)), 0.0)
        log_sql = _signed_log_sql(column, self.box_cox)
        transformed_sql = _power_transform_sql(
            log_sql, f"{self.exponent!r}d", f"{self.centre!r}d", str(self.box_cox)
        )
        return expr(f"({transformed_sql} - {self.mean!r}d) / {self.deviation!r}d")

    def restored(self, scaled: Column) -> Column:
        """Invert the Box-Cox transform of `scaled`. The result may lie outside the training range.

        A prediction is clamped to the nearest training bound only if it has no finite, positive inverse.
        """
        if not self.box_cox:
            raise ValueError("only a Box-Cox transform can be restored")
        power = self.exponent
        transformed = scaled * self.deviation + self.mean
        inverse = exp(
            self.centre + (log1p(power * transformed) / power if power else transformed)
        )
        nearest_bound = when(transformed > 0, math.exp(self.high)).when(
            transformed <= 0, math.exp(self.low)
        )
        return when(is_finite(F.log(inverse)), inverse).otherwise(nearest_bound)


def fit_power_transforms(
    df: DataFrame,
    yeo_johnson_cols: Sequence[str] = (),
    box_cox_cols: Sequence[str] = (),
) -> dict[str, PowerTransform]:
    """Fit transforms for all columns together, using their distinct value counts.

    Nulls are ignored, as are non-positive values in Box-Cox columns.
    """
    columns = [*yeo_johnson_cols, *box_cox_cols]
    if not columns:
        return {}
    transforms = [PowerTransform(box_cox=column in box_cox_cols) for column in columns]
    logs_sql = ", ".join(
        _signed_log_sql(c, transform.box_cox)
        for c, transform in zip(columns, transforms)
    )
    logs_df = df.selectExpr(f"posexplode(array({logs_sql})) as (position, log)").filter(
        is_finite("log")
    )
    counts_df = materialize(logs_df.groupBy("position", "log").count())

    mean_logs, brackets = {}, {}
    log_stats = [F.min("log"), F.max("log"), expr("sum(log * count) / sum(count)")]
    for position, low, high, mean_log in (
        counts_df.groupBy("position").agg(*log_stats).collect()
    ):
        transform = transforms[position]
        # The two branches of Yeo-Johnson meet at 0, so columns with mixed signs cannot be centred.
        centre = mean_log if transform.box_cox or low >= 0 or high < 0 else 0.0
        transforms[position] = transform._replace(centre=centre, low=low, high=high)
        if low < high:
            mean_logs[position], brackets[position] = mean_log, (
                -EXPONENT_LIMIT,
                EXPONENT_LIMIT,
            )

    def log_likelihood(trial: Row) -> float:
        if not 0 < trial.variance < math.inf:
            return -math.inf
        centred_mean_log = mean_logs[trial.position] - transforms[trial.position].centre
        return trial.exponent * centred_mean_log - math.log(trial.variance) / 2

    for _ in range(SEARCH_PASSES if brackets else 0):
        trials = _evaluate_exponent_grid(counts_df, transforms, brackets)
        for position, (low, high) in brackets.items():
            best = max(
                (trial for trial in trials if trial.position == position),
                key=log_likelihood,
            )
            step = (high - low) / GRID_STEPS
            brackets[position] = max(best.exponent - step, low), min(
                best.exponent + step, high
            )
            transforms[position] = transforms[position]._replace(
                exponent=best.exponent,
                mean=best.mean,
                deviation=math.sqrt(max(best.variance, 0)),
            )
    return dict(zip(columns, transforms))


def _evaluate_exponent_grid(
    counts_df: DataFrame, transforms: list[PowerTransform], brackets: dict
) -> list[Row]:
    """Compute the transformed mean and variance of each column in `brackets` at each exponent of its grid."""
    grids = [[] for _ in transforms]
    for position, (low, high) in brackets.items():
        exponents = (
            low + (high - low) * step / GRID_STEPS for step in range(GRID_STEPS + 1)
        )
        grids[position] = [
            transforms[position]._replace(exponent=e)._asdict() for e in exponents
        ]
    grids_col = constant_array(
        grids, "array<struct<exponent double, centre double, box_cox boolean>>"
    )
    return (
        counts_df.select("*", inline(grids_col[col("position")]))
        .selectExpr(
            "*", f"{_power_transform_sql('log', 'exponent', 'centre', 'box_cox')} as y"
        )
        .groupBy("position", "exponent")
        .agg(
            expr("sum(y * count) / sum(count) as mean"),
            expr("sum(y * y * count) / sum(count) as square"),
        )
        .selectExpr("position", "exponent", "mean", "square - mean * mean as variance")
        .collect()
    )
