"""Compact encoding of (document, position) posting lists to reduce shuffle size.

As in an inverted index, document ids and positions are delta-encoded and written as varints with seven
payload bits per byte. Arbitrary 64-bit integers in any order round-trip losslessly; small deltas take
one byte each.
"""

import numpy as np
import pyarrow as pa

from tallyard.llm.words import from_bytes_and_offsets, to_bytes_and_offsets

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 2**_PAYLOAD_BITS
_VARINT_LENGTH_THRESHOLDS = np.array(
    [2**bits for bits in range(_PAYLOAD_BITS, 64, _PAYLOAD_BITS)], np.uint64
)


def encode_postings(
    doc_ids: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Encode each posting list between consecutive `bounds` as one binary value. Lists must be non-empty."""
    postings = np.column_stack([doc_ids, positions]).astype(np.int64, copy=False)
    deltas = np.diff(postings, axis=0, prepend=0)
    deltas[bounds[:-1]] = postings[bounds[:-1]]
    # ZigZag encoding moves the sign to the lowest bit, so small negative deltas are as short as positive ones.
    data, offsets = _encode_varints(
        ((deltas << 1) ^ (deltas >> 63)).view(np.uint64).ravel()
    )
    return from_bytes_and_offsets(data, offsets[2 * bounds])


def decode_postings(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode `encode_postings` output into row indices, document ids and positions. Nulls yield no postings."""
    data, offsets = to_bytes_and_offsets(encoded.fill_null(b""))
    values, last_byte_offsets = _decode_varints(np.frombuffer(data, np.uint8))
    deltas = ((values >> 1) ^ -(values & 1)).view(np.int64).reshape(-1, 2)
    prefix_sums = np.zeros((len(deltas) + 1, 2), np.int64)
    deltas.cumsum(axis=0, out=prefix_sums[1:])
    bounds = last_byte_offsets.searchsorted(offsets) // 2
    rows = np.arange(len(encoded)).repeat(np.diff(bounds))
    doc_ids, positions = (
        prefix_sums[1:] - prefix_sums[bounds[:-1]].take(rows, axis=0)
    ).T
    return rows, doc_ids, positions


def _encode_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode values as little-endian varints. Return the bytes and each start offset, followed by the end offset."""
    offsets = np.append(
        0, (1 + _VARINT_LENGTH_THRESHOLDS.searchsorted(values, "right")).cumsum()
    )
    data = np.empty(offsets[-1], np.uint8)
    write_pos = offsets[:-1]
    while len(values):
        data[write_pos] = values & (_CONTINUATION_BIT - 1)
        pending = np.flatnonzero(values >= _CONTINUATION_BIT)
        data[write_pos[pending]] |= _CONTINUATION_BIT
        values = values[pending] >> _PAYLOAD_BITS
        write_pos = write_pos[pending] + 1
    return data.tobytes(), offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `_encode_varints` output. Return the values and the offset of each value's last byte."""
    last_bytes = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[last_bytes].astype(np.uint64)
    lengths = np.diff(last_bytes, prepend=-1)
    pending, n_read = np.flatnonzero(lengths > 1), 1
    while len(pending):
        values[pending] = (values[pending] << _PAYLOAD_BITS) + (
            data[last_bytes[pending] - n_read] - _CONTINUATION_BIT
        )
        n_read += 1
        pending = pending[lengths[pending] > n_read]
    return values, last_bytes
