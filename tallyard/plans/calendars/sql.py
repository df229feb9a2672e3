"""Independent DuckDB reference queries for the calendar jobs."""


def _gaps_sql(windows_sql: str) -> str:
    """Build a query for the gaps in each window. A gap begins at the window start or a booking's end."""
    return f"""
    WITH windows AS ({windows_sql}),
    booked AS (
        SELECT w.*, start_min, end_min FROM windows w JOIN busy_times b
        ON w.person_id = b.person_id AND start_min < end_min AND start_min < hi AND end_min > lo
        UNION ALL SELECT *, lo - 1, lo FROM windows
        UNION ALL SELECT *, hi, hi FROM windows
    )
    SELECT *, start_min AS gap_end, max(end_min) OVER (
        PARTITION BY request_id, side ORDER BY start_min
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start
    FROM booked WHERE lo < hi QUALIFY gap_start < gap_end
    """


_SIDES = """
SELECT request_id, 'host' AS side, host_id AS person_id, host_from AS lo, host_to AS hi
FROM meeting_requests
UNION ALL SELECT request_id, 'guest', guest_id, guest_from, guest_to FROM meeting_requests
"""

_SHARED_BOUNDS = """
SELECT request_id, 'both' AS side, unnest([host_id, guest_id]) AS person_id,
       greatest(host_from, guest_from) AS lo, least(host_to, guest_to) AS hi
FROM meeting_requests WHERE host_from < host_to AND guest_from < guest_to
"""

FREE_INTERVALS = f"""
SELECT request_id, side, person_id, gap_start AS free_start, gap_end AS free_end
FROM ({_gaps_sql(_SIDES)})
"""

MEETING_SLOTS = f"""
SELECT request_id, gap_start AS slot_start, gap_end AS slot_end, gap_end - gap_start AS minutes
FROM ({_gaps_sql(_SHARED_BOUNDS)})
"""
