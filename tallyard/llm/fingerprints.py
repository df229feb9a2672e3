"""Homomorphic multiset fingerprints of documents.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the lane-wise sum of its
paragraph vectors modulo 2^16 (Bellare and Micciancio, 1997). The fingerprint is order-independent,
and a paragraph can be inserted or deleted without rehashing the others.

The identity lanes are uniformly distributed, so equal fingerprints imply equal paragraphs. In the
similarity lanes, each paragraph adds or subtracts the square root of its length, which allows estimating
how much text two documents share. Fingerprints resist accidental collisions, but not adversarial ones.
"""

import math
from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from tallyard.functions.arrays import from_matrix
from tallyard.llm.batches import (
    apply_text_udf,
    temp_column_name,
    to_struct_array,
    text_or_empty,
)
from tallyard.llm.words import from_bytes_and_offsets, to_bytes_and_offsets

IDENTITY_LANES = 32
SIMILARITY_LANES = 128
_N_LANES = IDENTITY_LANES + SIMILARITY_LANES
LANE_DTYPE = np.dtype("<i2")
EMPTY_FINGERPRINT = bytes(_N_LANES * LANE_DTYPE.itemsize)

_IDENTITY_BYTES = IDENTITY_LANES * LANE_DTYPE.itemsize
_DIGEST_BYTES = _IDENTITY_BYTES + SIMILARITY_LANES // 8
_PARAGRAPHS_PER_BATCH = 8192


def fingerprint(text: Column | str) -> Column:
    """Compute the 320-byte fingerprint of a text's paragraphs (its non-empty lines).

    Every occurrence of a duplicate paragraph counts. Null or empty text yields `EMPTY_FINGERPRINT`. The
    result depends only on the text, which is never truncated, so duplicate rows get equal fingerprints.
    """
    return apply_text_udf(
        lambda texts: _pack_lanes(_sum_paragraph_hashes(texts)), "binary", text
    )


def update_fingerprint(
    old_fingerprint: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs of `inserted` and removing those of `deleted`.

    Null means no paragraphs in all three arguments. Deleting a paragraph that was never present can be
    undone by inserting it.
    """

    def update_batch(
        inserted_texts: pa.Array, deleted_texts: pa.Array, fingerprints: pa.Array
    ) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(fingerprints)
            + _sum_paragraph_hashes(inserted_texts)
            - _sum_paragraph_hashes(deleted_texts)
        )

    return apply_text_udf(
        update_batch, "binary", inserted, text_or_empty(deleted), old_fingerprint
    )


def sum_fingerprints(
    df: DataFrame, group_cols: Sequence[str], fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Return `group_cols` and `fingerprint_col`, aggregated to one fingerprint of all paragraphs in each group.

    Use this to compare whole sources or snapshots regardless of how their text is split into documents.
    It can also apply any number of changes to stored fingerprints, if each change is a row produced by
    calling `update_fingerprint` on null. Partial aggregation in each task allows groups of any size.
    A null fingerprint is treated as `EMPTY_FINGERPRINT`, null keys form a group, every duplicate row
    counts, and empty input produces no groups.
    """

    @arrow_udf("array<long>")
    def unpack_udf(fingerprints: pa.Array) -> pa.Array:
        return from_matrix(_unpack_lanes(fingerprints).astype(np.int64))

    @arrow_udf("binary")
    def pack_udf(lane_sums: pa.Array) -> pa.Array:
        return _pack_lanes(
            lane_sums.flatten()
            .fill_null(0)
            .to_numpy()
            .astype(LANE_DTYPE)
            .reshape(-1, _N_LANES)
        )

    lanes_col = temp_column_name()
    lane_sums = array(*[F.sum(col(lanes_col)[i]) for i in range(_N_LANES)])
    totals_df = (
        df.select(*group_cols, unpack_udf(fingerprint_col).alias(lanes_col))
        .groupBy(*group_cols)
        .agg(lane_sums.alias(lanes_col))
    )
    return totals_df.select(*group_cols, pack_udf(lanes_col).alias(fingerprint_col))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of their text that is in shared paragraphs, from 0 to 1.

    The result is 1 for equal fingerprints, and otherwise has a standard error below 0.09. Null is
    treated as `EMPTY_FINGERPRINT`.
    """

    @arrow_udf("double")
    def similarity_udf(
        left_fingerprints: pa.Array, right_fingerprints: pa.Array
    ) -> pa.Array:
        return pa.array(
            _estimate_similarity(
                _unpack_lanes(left_fingerprints), _unpack_lanes(right_fingerprints)
            )
        )

    return similarity_udf(left, right)


def compare_texts(text: Column | str, other_text: Column | str) -> Column:
    """Compute a struct of `fingerprint`, `other_fingerprint` and their similarity (`likeness`) in one pass."""

    def compare_batch(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        a = _sum_paragraph_hashes(texts)
        b = _sum_paragraph_hashes(other_texts)
        return to_struct_array(
            fingerprint=_pack_lanes(a),
            other_fingerprint=_pack_lanes(b),
            likeness=_estimate_similarity(a, b),
        )

    result_type = "fingerprint binary, other_fingerprint binary, likeness double"
    return apply_text_udf(compare_batch, result_type, text, text_or_empty(other_text))


def _estimate_similarity(left_lanes: np.ndarray, right_lanes: np.ndarray) -> np.ndarray:
    a, b = (
        lanes[:, IDENTITY_LANES:].astype(np.float64)
        for lanes in (left_lanes, right_lanes)
    )
    return np.maximum(
        1 - ((a - b) ** 2).sum(axis=1) / np.maximum((a * a + b * b).sum(axis=1), 1), 0
    )


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    paragraphs = lines.flatten()
    lengths = pc.binary_length(paragraphs).to_numpy()
    row_indices = np.arange(len(texts)).repeat(lines.value_lengths())
    non_empty_indices = np.flatnonzero(lengths)

    sums = np.zeros((len(texts), _N_LANES), LANE_DTYPE)
    for batch in np.array_split(
        non_empty_indices,
        math.ceil(len(non_empty_indices) / _PARAGRAPHS_PER_BATCH) or 1,
    ):
        digests = b"".join(
            shake_128(line).digest(_DIGEST_BYTES)
            for line in paragraphs.take(batch).to_pylist()
        )
        digests = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)
        signs = (
            2 * np.unpackbits(digests[:, _IDENTITY_BYTES:], axis=1).astype(LANE_DTYPE)
            - 1
        )
        weights = (
            np.sqrt(lengths[batch, None]).round().astype(np.int64).astype(LANE_DTYPE)
        )
        vectors = np.hstack(
            [digests[:, :_IDENTITY_BYTES].view(LANE_DTYPE), signs * weights]
        )
        batch_rows, row_starts = np.unique(row_indices[batch], return_index=True)
        sums[batch_rows] += np.add.reduceat(vectors, row_starts, dtype=LANE_DTYPE)
    return sums


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return from_bytes_and_offsets(
        lanes.tobytes(), np.arange(len(lanes) + 1) * len(EMPTY_FINGERPRINT)
    )


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = to_bytes_and_offsets(
        fingerprints.cast(pa.large_binary()).fill_null(EMPTY_FINGERPRINT)
    )
    return np.frombuffer(data, LANE_DTYPE).reshape(len(fingerprints), _N_LANES)
