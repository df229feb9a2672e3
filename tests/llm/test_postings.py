"""Test round-trip encoding and encoded size of posting lists."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyard.llm.postings import decode_postings, encode_postings

LONGS = st.integers(-(2**63), 2**63 - 1)


def encode_lists(posting_lists):
    doc_ids, positions = (
        np.array(
            [posting for postings in posting_lists for posting in postings], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    return encode_postings(doc_ids, positions, np.cumsum([0, *map(len, posting_lists)]))


def decode_to_tuples(encoded):
    return list(zip(*(column.tolist() for column in decode_postings(encoded))))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(LONGS, LONGS), min_size=1)))
@example(
    [[(2**63 - 1, -(2**63)), (-(2**63), 2**63 - 1), (0, 0)], [(63, 64), (-1, 8256)]]
)
def test_postings_round_trip_regardless_of_row_order(posting_lists):
    expected = [
        (row, *posting)
        for row, postings in enumerate(posting_lists[::-1])
        for posting in postings
    ]
    assert (
        decode_to_tuples(
            pa.array(encode_lists(posting_lists).to_pylist()[::-1], pa.binary())
        )
        == expected
    )


def test_null_decodes_to_no_postings():
    assert decode_to_tuples(
        pa.array([None, *encode_lists([[(5, 6)]]).to_pylist(), None])
    ) == [(1, 5, 6)]


def test_small_deltas_take_two_bytes_regardless_of_id_size():
    postings = [(2**60 + step // 10, 2**40 + 3 * step) for step in range(1000)]
    assert len(encode_lists([postings])[0].as_py()) <= 2 * len(postings) + 16
