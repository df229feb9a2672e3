"""Pack document pieces into as few training sequences as possible.

Packing is global rather than per partition. Spark computes a histogram of piece lengths, the driver
plans slots from that histogram, and each piece is joined to its slot by its rank among pieces of the
same length. Ranking is range-partitioned, so a very common length does not become a hot key.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from tallyard.llm.packing_plan import plan_slots
from tallyard.operators.ordering import with_row_number
from tallyard.runtime import collect_at_most, create_literal_df, stage

_SLOTS_SCHEMA = "slot_length long, after long, upto long, first_sequence long, per_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame, capacity: int, n_groups: int = 256, small_fraction: float = 0.25
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces in a sequence are contiguous from offset 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises.
    Every row gets its own slot, including duplicates and rows with a null id. Empty input returns an
    empty result. Rounding wastes at most about one in `n_groups` sequences. Pieces up to
    `small_fraction` of the capacity are not rounded and are used to fill the gaps. Existing
    `sequence_id` and `offset` columns are overwritten; all other columns are preserved.
    """
    rows = stage(pieces.select("length", "doc_id", "piece", struct("*").alias("row")))
    counts = dict(
        collect_at_most(
            rows.groupBy("length").count(), capacity, "different piece lengths"
        )
    )
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    # Each length and each configuration splits a run of sequences only a few times, so the number
    # of slot rows is bounded by the capacity and the number of groups.
    slots, assigned_counts = [], Counter()
    for length, first_id, n_sequences, per_sequence, offset in plan_slots(
        counts, capacity, n_groups, small_fraction
    ):
        rank_offset = assigned_counts[length]
        assigned_counts[length] += n_sequences * per_sequence
        slots.append(
            (
                length,
                rank_offset,
                assigned_counts[length],
                first_id,
                per_sequence,
                offset,
            )
        )
    slots = broadcast(create_literal_df(pieces.sparkSession, slots, _SLOTS_SCHEMA))

    rows = with_row_number(rows, "rank", ["doc_id", "piece"], by=["length"])
    joined = rows.join(
        slots, expr("length = slot_length AND after < rank AND rank <= upto")
    )
    sequence_id = expr("first_sequence + (rank - after - 1) DIV per_sequence")
    offset = expr("first_offset + (rank - after - 1) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
