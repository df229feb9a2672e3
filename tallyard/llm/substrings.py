"""Substring deduplication with difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue.
If two documents share a passage, their cover positions therefore align within one period of its start.
Only the short windows at cover positions (the anchors) need to be hashed for the whole corpus. An anchor
shared by two documents is then extended to the full windows containing it, and only those are compared.

Occurrences are grouped by hash rather than joined pairwise. They are packed by bucket for the shuffle,
and each task first resolves duplicates map-side, so even a passage found in a third of all documents
does not become a hot key. With a very large bucket count, intermediate shuffle stages (relays) resolve
duplicates again and keep the packed rows large. The texts are shuffled once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, octet_length, pmod, xxhash64

from tallyard.llm.batches import (
    apply_text_udf,
    temp_column_name,
    slice_batches,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)
from tallyard.llm.postings import decode_postings, encode_postings
from tallyard.llm.words import (
    TokenizedTexts,
    ranges_to_mask,
    from_bytes_and_offsets,
    splitmix64,
    to_bytes_and_offsets,
    hash_windows,
)
from tallyard.runtime import get_shuffle_parallelism

# Amount of text whose anchors go to one bucket. A task holds a whole bucket in memory.
TEXT_BYTES_PER_BUCKET = 8 * 2**20
_TEXT_BYTES_PER_DEAL = 2 * 2**20
# Above this fan-out, packed rows would hold too few occurrences to justify the per-row overhead.
MAX_FAN_OUT = 2**14
# Rows with `keys` hold candidates that still need comparing; rows without hold confirmed matches.
# Candidates sent to a relay also carry `routes`, their final bucket ids.
_PACKED = "bucket long, postings binary, keys binary, routes binary"
_ROUTE = np.dtype("<u4")
_POSITION_BITS = 32


@dataclass(frozen=True)
class _WindowSearch:
    """Finds the occurrences of hashed windows that satisfy `matches(doc_id, min_doc_id, max_doc_id)`.

    While `n_relays` is positive, each packed row covers a range of buckets that every relay stage narrows.
    """

    key_type: np.dtype
    matches: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    n_buckets: int
    n_relays: int
    fan_out: int

    def deal(
        self,
        keys: np.ndarray,
        routes: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Pack occurrences by bucket. Only those with a key's minimum document id go to the key's bucket."""
        min_doc_ids, max_doc_ids = _min_max_doc_by_key(keys, doc_ids)
        is_match = self.matches(doc_ids, min_doc_ids, max_doc_ids)
        candidates = np.flatnonzero(doc_ids == min_doc_ids)
        yield self._packed_matches(doc_ids[is_match], positions[is_match])

        candidates = candidates[
            _deduplicate_occurrences(
                keys[candidates], doc_ids[candidates], positions[candidates]
            )
        ]
        buckets = self._buckets(routes[candidates])
        order = buckets.argsort(kind="stable")
        candidates = candidates[order]
        final_buckets = (
            (routes[candidates] % self.n_buckets).astype(_ROUTE)
            if self.n_relays
            else None
        )
        yield _pack_occurrences(
            buckets[order],
            doc_ids[candidates],
            positions[candidates],
            keys[candidates].astype(self.key_type),
            final_buckets,
        )

    def places_by_document(self, packed_df: DataFrame, output_col: str) -> DataFrame:
        """Return one row per document with matching occurrences, with their postings in `output_col`."""

        def find_matches(packed: pa.Table) -> pa.Table:
            (keys, _, doc_ids, positions), (matched_doc_ids, matched_positions) = (
                self._unpacked(packed)
            )
            is_match = self.matches(doc_ids, *_min_max_doc_by_key(keys, doc_ids))
            matches = np.append(matched_doc_ids, doc_ids[is_match]), np.append(
                matched_positions, positions[is_match]
            )
            return pa.table(self._packed_matches(*matches))

        def group_by_document(packed: pa.Table) -> pa.Table:
            _, doc_ids, positions = decode_postings(packed["postings"].combine_chunks())
            order = _argsort_distinct(doc_ids, positions)
            doc_ids, bounds = doc_ids[order], _find_run_bounds(doc_ids[order])
            return pa.table(
                {
                    "doc_id": doc_ids[bounds[:-1]],
                    output_col: encode_postings(doc_ids, positions[order], bounds),
                }
            )

        matched_df = (
            self._delivered(packed_df)
            .groupBy("bucket")
            .applyInArrow(find_matches, _PACKED)
        )
        return (
            self._delivered(matched_df)
            .groupBy("bucket")
            .applyInArrow(group_by_document, f"doc_id long, {output_col} binary")
        )

    def _delivered(self, packed_df: DataFrame) -> DataFrame:
        """Run all relay stages. A range has as many relays as buckets, so each relay gets one bucket's load."""
        if not self.n_relays:
            return packed_df
        next_stage = replace(self, n_relays=self.n_relays - 1)

        def rebucket(packed: pa.Table) -> pa.Table:
            candidates, matched = next_stage._unpacked(packed)
            return pa.Table.from_batches(
                [*next_stage.deal(*candidates), next_stage._packed_matches(*matched)]
            )

        salted_df = packed_df.withColumn(
            "relay", pmod(xxhash64("postings"), self.fan_out**self.n_relays)
        )
        return next_stage._delivered(
            salted_df.groupBy("bucket", "relay").applyInArrow(rebucket, _PACKED)
        )

    def _unpacked(self, packed: pa.Table) -> tuple[tuple, tuple]:
        """Decode rows into candidates (keys, routes, doc ids, positions) and matches (doc ids, positions)."""
        candidates, matched = packed.filter(packed["keys"].is_valid()), packed.filter(
            packed["keys"].is_null()
        )
        keys, routes = (
            np.frombuffer(
                to_bytes_and_offsets(candidates[name].combine_chunks())[0], dtype
            )
            for name, dtype in (("keys", self.key_type), ("routes", _ROUTE))
        )
        candidates, matched = (
            decode_postings(table["postings"].combine_chunks())[1:]
            for table in (candidates, matched)
        )
        return (keys, routes, *candidates), matched

    def _packed_matches(
        self, doc_ids: np.ndarray, positions: np.ndarray
    ) -> pa.RecordBatch:
        """Pack matches into buckets by document id, sorted to minimize the gaps between postings."""
        buckets = self._buckets(splitmix64(doc_ids.astype(np.uint64)))
        order = _argsort_distinct(buckets, doc_ids, positions)
        return _pack_occurrences(buckets[order], doc_ids[order], positions[order])

    def _buckets(self, routes: np.ndarray) -> np.ndarray:
        range_ids = routes % self.n_buckets // self.fan_out**self.n_relays
        # NumPy sorts narrow integers much faster.
        return range_ids.astype(np.min_scalar_type(self.n_buckets))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, period: int | None = None
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, so the first document containing a passage keeps it. `text` is replaced by the
    remaining text, with whitespace preserved, and `n_words` and `n_removed` are added. A larger `period`
    produces fewer but shorter anchors and does not change the result.

    Null text is treated as empty. Rows with a null id neither lose words nor cause removals elsewhere.
    Rows that share an id are not deduplicated against each other, and each gets its own result, including
    exact duplicates. Texts are never truncated, and empty input produces empty output. Existing `n_words`
    and `n_removed` columns are overwritten, and all other columns pass through.
    """
    period = period or (min_words + 1) // 2
    if not 1 <= period <= min_words:
        raise ValueError("period must lie between 1 and min_words")
    anchor_words = min_words - period + 1
    in_cover = np.isin(np.arange(period), build_difference_cover(period))

    doc_id = col("doc_id").cast("long")
    text = text_or_empty("text")
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_parallelism(docs.sparkSession), n_bytes // TEXT_BYTES_PER_BUCKET
    )
    n_relays = int(math.log(n_buckets, MAX_FAN_OUT))
    routing_args = n_buckets, n_relays, math.ceil(n_buckets ** (1 / (n_relays + 1)))
    # An anchor hash collision only costs an extra extension, so anchor keys can be short. A window's
    # position includes a hash of the document text to distinguish rows with the same id.
    anchor_search = _WindowSearch(
        np.dtype("<u4"), lambda doc, min_doc, max_doc: min_doc < max_doc, *routing_args
    )
    duplicate_search = _WindowSearch(
        np.dtype("<u8"), lambda doc, min_doc, max_doc: min_doc < doc, *routing_args
    )

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_bytes=_TEXT_BYTES_PER_DEAL):
            words = TokenizedTexts.split(batch["text"])
            positions = words.positions()
            anchor_starts = np.flatnonzero(
                in_cover[positions % period] & (words.remaining() >= anchor_words)
            )
            keys, _ = hash_windows(words.hashes(), anchor_starts, anchor_words)
            doc_ids = batch["doc_id"].to_numpy()[words.owners()[anchor_starts]]
            yield from anchor_search.deal(
                keys, keys >> 32, doc_ids, positions[anchor_starts]
            )

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_bytes=_TEXT_BYTES_PER_DEAL):
            words = TokenizedTexts.split(batch["text"])
            rows, _, positions = decode_postings(batch["anchors"])
            anchor_starts = (words.firsts[rows] + positions)[
                positions < words.counts[rows]
            ]
            is_candidate = ranges_to_mask(
                np.maximum(anchor_starts - period + 1, 0), anchor_starts + 1, len(words)
            )
            window_starts = np.flatnonzero(
                is_candidate & (words.remaining() >= min_words)
            )
            rows = words.owners()[window_starts]
            versioned_positions = (
                (batch["version"].to_numpy()[rows] << _POSITION_BITS)
                + window_starts
                - words.firsts[rows]
            )
            hashes = hash_windows(words.hashes(), window_starts, min_words)
            yield from duplicate_search.deal(
                *hashes, batch["doc_id"].take(rows).to_numpy(), versioned_positions
            )

    def remove_windows(
        texts: pa.Array, versions: pa.Array, windows: pa.Array
    ) -> pa.Array:
        words = TokenizedTexts.split(texts)
        rows, _, versioned_positions = decode_postings(windows)
        window_versions, positions = np.divmod(versioned_positions, 2**_POSITION_BITS)
        window_starts = (words.firsts[rows] + positions)[
            window_versions == versions.to_numpy()[rows]
        ]
        return _remove_words(
            words, ranges_to_mask(window_starts, window_starts + min_words, len(words))
        )

    postings_col = temp_column_name()
    version = F.hash("text").cast("long").alias("version")
    valid_df = docs.filter(doc_id.isNotNull()).select(doc_id, text.alias("text"))
    anchors_df = anchor_search.places_by_document(
        valid_df.mapInArrow(hash_anchors, _PACKED), postings_col
    )
    # Both joins keep every document so that they can reuse a single shuffle of the texts.
    anchors_df = docs.join(anchors_df, "doc_id", "left").select(
        doc_id,
        version,
        nvl2(postings_col, text, lit("")).alias("text"),
        col(postings_col).alias("anchors"),
    )
    duplicates_df = duplicate_search.places_by_document(
        anchors_df.mapInArrow(extend_anchors, _PACKED), postings_col
    )
    deduplicated = apply_text_udf(
        remove_windows,
        "text string, n_words long, n_removed long",
        "text",
        version,
        col(postings_col),
    )
    return with_struct_fields(
        docs.join(duplicates_df, "doc_id", "left"), deduplicated
    ).drop(postings_col)


def build_difference_cover(period: int) -> list[int]:
    """Greedily build a difference cover modulo `period`, with about 1.4 * sqrt(period) residues."""
    cover, missing = [0], set(range(1, period))
    while missing:
        gains = [
            missing
            & {
                sign * (residue - chosen) % period
                for chosen in cover
                for sign in (1, -1)
            }
            for residue in range(period)
        ]
        best_gain = max(gains, key=len)
        cover.append(gains.index(best_gain))
        missing -= best_gain
    return sorted(cover)


def _pack_occurrences(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray | None = None,
    routes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Encode each run of occurrences with the same bucket as one `_PACKED` row."""
    bounds = _find_run_bounds(buckets)
    columns = {
        "bucket": buckets[bounds[:-1]].astype(np.int64),
        "postings": encode_postings(doc_ids, positions, bounds),
    }
    null_column = pa.nulls(len(bounds) - 1, pa.binary())
    for name, values in (("keys", keys), ("routes", routes)):
        columns[name] = (
            null_column
            if values is None
            else from_bytes_and_offsets(values.tobytes(), bounds * values.itemsize)
        )
    return pa.record_batch(columns)


def _argsort_distinct(*columns: np.ndarray) -> np.ndarray:
    """Return one index per distinct row, in sort order. Duplicate rows come from duplicate documents."""
    order = np.lexsort(columns[::-1])
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
    return order[is_first]


def _deduplicate_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return one index per distinct occurrence, in input order. A cheaper hash check first rules out duplicates."""
    hashes = np.sort(
        splitmix64(splitmix64(doc_ids.astype(np.uint64)) + positions.astype(np.uint64))
        + keys
    )
    return (
        np.arange(len(keys))
        if np.diff(hashes).all()
        else np.sort(_argsort_distinct(keys, doc_ids, positions))
    )


def _find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _min_max_doc_by_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each occurrence, the minimum and maximum document id that share its key."""
    order = keys.argsort()
    keys = keys[order]
    same_as_prev = np.zeros(len(keys) + 1, bool)
    same_as_prev[1:-1] = keys[1:] == keys[:-1]
    duplicate_indices = np.flatnonzero(same_as_prev[:-1] | same_as_prev[1:])
    members = order[duplicate_indices]
    is_group_start = ~same_as_prev[duplicate_indices]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = is_group_start.cumsum() - 1
    min_doc_ids = doc_ids.copy()
    max_doc_ids = doc_ids.copy()
    min_doc_ids[members] = np.minimum.reduceat(doc_ids[members], group_starts)[
        group_ids
    ]
    max_doc_ids[members] = np.maximum.reduceat(doc_ids[members], group_starts)[
        group_ids
    ]
    return min_doc_ids, max_doc_ids


def _remove_words(words: TokenizedTexts, is_removed: np.ndarray) -> pa.StructArray:
    """Delete each run of flagged words and return the texts with their total and removed word counts."""
    first_words, last_words = words.runs(is_removed)
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    remaining_data = b"".join(
        words.data[lo:hi] for lo, hi in zip([0, *ends], [*starts, len(words.data)])
    )
    offset_shifts = np.append(0, (ends - starts).cumsum())[
        ends.searchsorted(words.text_offsets, "right")
    ]
    return to_struct_array(
        text=from_bytes_and_offsets(
            remaining_data, words.text_offsets - offset_shifts
        ).cast(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(words.owners()[is_removed], minlength=len(words.counts)),
    )
