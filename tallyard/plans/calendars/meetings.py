"""Find free intervals and common slots for all meeting requests in one batch.

Intervals are half-open and measured in minutes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least

from tallyard.operators import intervals
from tallyard.sources.tables import read_table

SIDES = ("host", "guest")


def explode_request_sides(requests: DataFrame) -> DataFrame:
    """Return one row per request and side, with `person_id` and the time window as `start` and `stop`."""
    side_structs = ", ".join(
        f"struct('{side}' side, {side}_id person_id, {side}_from start, {side}_to stop)"
        for side in SIDES
    )
    return requests.selectExpr("request_id", f"inline(array({side_structs}))")


def find_common_slots(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find the maximal intervals in which both participants of a request are free."""
    # A slot must fall within both participants' windows, so search only their intersection.
    start = greatest("host_from", "guest_from")
    stop = least("host_to", "guest_to")
    clipped_requests = requests.filter(
        "host_from < host_to and guest_from < guest_to"
    ).withColumns(
        {"host_from": start, "host_to": stop, "guest_from": start, "guest_to": stop}
    )
    free_df = intervals.find_free_intervals(
        explode_request_sides(clipped_requests), bookings, "person_id"
    )
    return intervals.find_overlaps(free_df, ["request_id"])


def _read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = read_table(spark, data_dir, "busy_times")
    return bookings.withColumnsRenamed({"start_min": "start", "end_min": "stop"})


def free_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the free intervals of each host and guest within their own requested time window."""
    request_sides = explode_request_sides(
        read_table(spark, data_dir, "meeting_requests")
    )
    free_df = intervals.find_free_intervals(
        request_sides, _read_bookings(spark, data_dir), "person_id"
    )
    return free_df.withColumnsRenamed({"start": "free_start", "stop": "free_end"})


def meeting_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all available time slots for each meeting request."""
    requests = read_table(spark, data_dir, "meeting_requests")
    return find_common_slots(requests, _read_bookings(spark, data_dir)).selectExpr(
        "request_id",
        "start as slot_start",
        "stop as slot_end",
        "stop - start as minutes",
    )
