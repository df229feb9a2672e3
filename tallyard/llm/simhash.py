"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Covering LSH (Pagh, 2016) assigns each bit position a non-zero binary vector of length r + 1. Each
non-zero vector v of that length defines a mask that selects the bits whose vector has an odd dot
product with v. Any r bits span at most r dimensions, so some v is orthogonal to all of them and its
mask excludes them all. Any two fingerprints within Hamming distance r therefore collide under at least
one mask, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyard.llm.batches import apply_text_udf
from tallyard.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from tallyard.llm.words import TokenizedTexts
from tallyard.operators.joins import join_lookup, salted_join
from tallyard.operators.ordering import top_n_per_group
from tallyard.runtime import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42
_BYTE_TO_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 1.0
)
_PAIRS_PER_BATCH = 10**6


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash fingerprint: each bit is set if it is set in over half of the XXH64 shingle hashes.

    Shingles are n-grams of `shingle_words` words, ASCII-lowercased and joined by a single space. A
    shorter text forms one shingle. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        (joined, separators), remaining = words.spaced(), words.remaining()
        word_idx = np.flatnonzero(
            (remaining >= shingle_words) | (words.positions() == 0)
        )
        starts = separators[word_idx] + 1
        ends = separators[word_idx + np.minimum(remaining[word_idx], shingle_words)]
        hashes = [
            xxh64_intdigest(joined[start:end], HASH_SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.array(
            _majority_bits(
                np.array(hashes, "<u8"), words.owners()[word_idx], len(texts)
            )
        )

    return apply_text_udf(compute_fingerprints, "long", text)


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * n_texts).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts
    have fingerprint 0 and are matched like any other. The output has one row per input row, including
    duplicates. `component_id` is null only if every id in the group is null. Texts are never truncated,
    other columns are ignored, and empty input returns an empty result. `max_bucket` affects the
    execution plan but not the result.
    """
    groups = _assign_group_leaders(docs, shingle_words, max_distance, max_bucket)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 1024,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per group from `find_near_duplicate_groups`.

    All columns are preserved. Ties on id are broken by content hash, and null ids sort last.
    """

    def build_row_key(doc_id: Column, text_hash: Column) -> Column:
        return concat_ws(":", doc_id, text_hash).alias("identity")

    groups = _assign_group_leaders(docs, shingle_words, max_distance, max_bucket)
    leaders = groups.filter("doc_id <=> leader.doc_id AND version = leader.version")
    leaders = leaders.select(build_row_key(col("doc_id"), col("version")))
    rows = docs.select(
        build_row_key(col("doc_id"), xxhash64("text")), struct("*").alias("row")
    )
    deduplicated = top_n_per_group(
        rows, ["identity"], [xxhash64(to_json(col("row").dropFields("text")))]
    )
    return deduplicated.join(leaders, "identity", "left_semi").select("row.*")


def _assign_group_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, with a `leader` struct identifying its group's first row."""
    fingerprints = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = stage(fingerprints)
    # Partial aggregation collapses duplicates before the shuffle, and the search sees each fingerprint once.
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "version")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    roots = connected_components(
        build_hamming_edges(distinct.select("fingerprint"), max_distance, max_bucket)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    leaders = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    with_leaders = salted_join(with_roots.drop("leader"), leaders, ["root"]).drop(
        "root"
    )
    return salted_join(fingerprints, with_leaders, ["fingerprint"])


def build_covering_masks(max_distance: int, parent_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any `max_distance` bits outside `parent_mask` are excluded by some mask.

    Each mask includes the bits of `parent_mask` and about half of the remaining bits.
    """
    # Unit vectors come first, so every mask adds at least one bit as long as more than r bits are free.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not parent_mask >> bit & 1]
    masks = {
        parent_mask
        | sum(
            1 << bit
            for bit, bit_vec in zip(free_bits, cycle(vectors))
            if (bit_vec & v).bit_count() % 2
        )
        for v in vectors
    }
    return sorted(
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within `max_distance` bits.

    Buckets larger than `max_bucket` are split instead of compared pairwise. Their members already match
    on the masked bits, so covering LSH is reapplied to the remaining bits, halving them each round.
    """
    # A bucket with r or fewer free bits cannot be split.
    max_bucket = max(max_bucket, 2**max_distance)

    @arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        masks = masks.dictionary_encode()
        refined = [
            build_covering_masks(max_distance, mask)
            for mask in masks.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(masks.indices)

    bucket_keys, finalized_dfs = ["mask", "shown"], []
    members, masks = fingerprints, lit(build_covering_masks(max_distance)).cast(
        "array<long>"
    )
    while True:
        entries = members.select("fingerprint", explode(masks).alias("mask"))
        entries = entries.withColumn(
            "shown", col("fingerprint").bitwiseAND(col("mask"))
        )
        entries = entries.distinct() if finalized_dfs else entries
        oversized_buckets = stage(
            entries.groupBy(*bucket_keys).count().filter(col("count") > max_bucket)
        )
        if oversized_buckets.isEmpty():
            break
        with_counts = join_lookup(entries, oversized_buckets, bucket_keys)
        finalized_dfs.append(with_counts.filter(isnull("count")).drop("count"))
        members, masks = stage(with_counts.filter(isnotnull("count"))), refine_masks(
            "mask"
        )

    def compare_within_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_close_pairs(batch["members"], max_distance)

    entries = reduce(DataFrame.unionByName, finalized_dfs, entries).repartition(
        *bucket_keys
    )
    buckets = entries.groupBy(*bucket_keys).agg(
        collect_list("fingerprint").alias("members")
    )
    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(compare_within_buckets, EDGE_SCHEMA)
    )


def _find_close_pairs(
    buckets: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield star edges for pairs within `max_distance` bits, comparing bucket members at offsets 1, 2 and so on."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    idx = np.arange(len(members))
    bits = members.view(np.uint64)
    n_following = sizes.cumsum().repeat(sizes) - idx - 1
    pairs = []
    n_pairs = 0
    max_offset = sizes.max(initial=0) - 1
    for offset in range(1, max_offset + 1):
        idx = idx[n_following[idx] >= offset]
        match_idx = idx[
            np.bitwise_count(bits[idx] ^ bits[idx + offset]) <= max_distance
        ]
        pairs.append([members[match_idx], members[match_idx + offset]])
        n_pairs += len(match_idx)
        if n_pairs > _PAIRS_PER_BATCH or offset == max_offset:
            yield to_star_edges(*np.hstack(pairs))
            pairs, n_pairs = [], 0
