"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyard.llm import jobs
from tallyard.llm.components import connected_components
from tallyard.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, records, collect_rows, table


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints, radius=4):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance `radius`."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in itertools.combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_groups([fingerprint for _, fingerprint in fingerprints])
    for doc_id, fingerprint in fingerprints:
        yield doc_id, fingerprint, min(
            (
                i
                for i, other in fingerprints
                if other in groups[fingerprint] and i is not None
            ),
            default=None,
        )


@pytest.mark.parametrize("radius", [0, 1, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    differences = np.array(
        [
            sum(1 << b for b in bits)
            for bits in itertools.combinations(range(64), radius)
        ],
        "u8",
    )
    masks = np.array(build_covering_masks(radius)).view("u8")
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("max_bucket", [1024, 16])
def test_edge_connectivity_matches_brute_force_including_oversized_buckets(
    spark, max_bucket
):
    rng, fingerprints = random.Random(1), set()
    for centre, size in [(rng.getrandbits(63), 6) for _ in range(20)] + [(-77, 150)]:
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(2, 4)))
            for _ in range(size)
        }
    edges = build_hamming_edges(
        table(spark, "fingerprint long", zip(fingerprints)), 4, max_bucket
    )
    expected = [
        (fingerprint, min(group))
        for fingerprint, group in reference_groups(fingerprints).items()
        if fingerprint != min(group)
    ]
    assert 20 < len(expected) < len(fingerprints) - 40
    assert_same_rows(connected_components(edges), expected)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((1000, n) for n in range(500, 1000)),
        (7, 7),
        (-5, 2000),
        (2000, -5),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 500) for n in range(501, 1001)),
        (2000, -5),
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges).repartition(4)),
        expected,
    )


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO",
        "É",
        long_text,
        long_text.upper(),
        f"{long_text} more",
        *[generate_text(1, 50)] * 30,
    ]
    return [
        *enumerate(texts),
        (3, "x"),
        (None, long_text),
        (None, "only without an id"),
        (8, "an id with two texts"),
    ]


def test_groups_match_reference_on_edge_case_rows(spark, odd_rows):
    expected = [
        (i, int(np.uint64(fingerprint).view("i8")), min_doc_id)
        for i, fingerprint, min_doc_id in reference_components(odd_rows)
    ]
    assert_same_rows(find_near_duplicate_groups(documents(spark, odd_rows)), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, odd_rows):
    docs = documents(spark, odd_rows)
    canonical_rows = {
        row
        for row, (i, _, min_doc_id) in zip(odd_rows, reference_components(odd_rows))
        if i == min_doc_id
    }
    assert_same_rows(
        drop_near_duplicates(docs), collect_rows(documents(spark, canonical_rows))
    )


def test_empty_input_returns_empty_result(spark):
    assert not drop_near_duplicates(documents(spark, [])).collect()


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(data_dir, "documents")]
    expected = [
        (i, f"{fingerprint:016x}", min_doc_id)
        for i, fingerprint, min_doc_id in reference_components(rows)
    ]
    assert_same_rows(jobs.near_duplicates(spark, data_dir), expected)
