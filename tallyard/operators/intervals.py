"""Find gaps and overlaps in half-open integer intervals [`start`, `stop`).

Both operators use a sweep line, so their cost scales with input and output size, regardless of
interval length or skew towards one calendar.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyard.operators.joins import join_lookup, union_tables
from tallyard.operators.ordering import with_running_aggregate
from tallyard.runtime import materialize

_MAX_TIMESTAMP = 2**63 - 1


def find_free_intervals(
    windows_df: DataFrame, busy_df: DataFrame, entity_col: str
) -> DataFrame:
    """Return the maximal sub-intervals of each window during which its entity is not busy.

    Both inputs have `entity_col`, `start` and `stop`; the other columns of `windows_df` identify a window
    and are preserved. Null, empty and inverted intervals are ignored on both sides.

    Each entity's gaps are numbered chronologically. Sorting the window endpoints together with the gaps
    gives the range of gap numbers that each window spans, and only those gaps are joined to it.
    """
    window_columns = [c for c in windows_df.columns if c != entity_col]
    endpoints_df = windows_df.filter("start < stop").select(
        entity_col,
        struct(*window_columns).alias("window"),
        explode(array("start", "stop").cast("array<long>")).alias("moment"),
    )
    gaps_df = _find_gaps(busy_df, entity_col).selectExpr(
        entity_col, "gap_start", "gap_stop as moment"
    )
    timeline_df = materialize(union_tables(gaps_df, endpoints_df))

    # On ties, gaps sort before windows, so a gap ending exactly at a window endpoint counts as passed.
    is_gap = col("window").isNull()
    order_by = ["moment", when(~is_gap, xxhash64("window"))]
    timeline_df = materialize(
        with_running_aggregate(
            timeline_df, "passed", is_gap.cast("int"), order_by, [entity_col]
        )
    )

    numbered_gaps_df = timeline_df.filter(is_gap).selectExpr(
        entity_col, "passed as gap_no", "gap_start", "moment as gap_stop"
    )
    window_gaps_df = (
        timeline_df.filter(~is_gap)
        .groupBy(entity_col, "window")
        .agg(
            explode(sequence(F.min("passed") + 1, F.max("passed") + 1)).alias("gap_no")
        )
    )
    # Only entities with no busy intervals lack gap 1; `greatest` and `least` skip nulls, leaving their windows intact.
    return (
        join_lookup(window_gaps_df, numbered_gaps_df, [entity_col, "gap_no"])
        .filter("gap_stop is not null or gap_no = 1")
        .select(entity_col, "window.*", "gap_start", "gap_stop")
        .withColumns(
            {"start": greatest("start", "gap_start"), "stop": least("stop", "gap_stop")}
        )
        .filter("start < stop")
        .select(*windows_df.columns)
    )


def _find_gaps(busy_df: DataFrame, entity_col: str) -> DataFrame:
    """Return each entity's free intervals over all time. The first has a null `gap_start`."""
    sentinel_sql = (
        f"named_struct('start', {_MAX_TIMESTAMP}L, 'stop', {_MAX_TIMESTAMP}L)"
    )
    bookings_df = materialize(
        busy_df.filter("start < stop")
        .selectExpr(entity_col, f"inline(array(struct(start, stop), {sentinel_sql}))")
        .groupBy(entity_col, "start")
        .agg(F.max("stop").alias("stop"))
    )
    sweep_df = with_running_aggregate(
        bookings_df,
        "gap_start",
        "stop",
        ["start"],
        [entity_col],
        "max",
        inclusive=False,
    )
    gaps_df = sweep_df.filter("gap_start is null or gap_start < start")
    return gaps_df.selectExpr(entity_col, "gap_start", "start as gap_stop")


def find_overlaps(intervals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the intersections of the intervals in each group. Adjacent intervals do not overlap.

    Each group holds the intervals of two parties. One party's intervals must be disjoint, as in the
    output of `find_free_intervals`. A large group is processed across multiple tasks.
    """
    spans_df = materialize(intervals_df.select(*by, "start", "stop"))
    return (
        with_running_aggregate(
            spans_df,
            "covered_until",
            "stop",
            ["start", "stop"],
            by,
            "max",
            inclusive=False,
        )
        .filter("start < covered_until")
        .select(*by, "start", least("stop", "covered_until").alias("stop"))
    )
