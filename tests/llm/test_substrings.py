"""Test substring deduplication against a brute-force reference that compares all windows."""

import random
from hashlib import sha256

import pytest

from tallyard.llm import jobs, substrings
from tallyard.llm.substrings import build_difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    preserves_input_columns,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    records,
    collect_rows,
    settings,
)


def brute_force_deduplicate(rows, window_size):
    """Yield each row's ID, original word count and the words left after deduplication."""
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window_size]), doc_id)
    for doc_id, words in docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        removed_indices = {
            i + j
            for i in starts
            if first_doc_ids[tuple(words[i : i + window_size])] < doc_id
            for j in range(window_size)
        }
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize("period", [1, 2, 7, 13, 25, 100])
def test_difference_cover_is_complete_and_small(period):
    cover = build_difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1 + 1.5 * period**0.5


@pytest.mark.parametrize("length, period", [(13, None), (6, 6), (5, 1)])
def test_matches_brute_force_at_every_alignment_and_on_edge_cases(
    spark, length, period
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for case in range(2 * 49):
        passage = generate_text(case, length - case // 49)
        texts += [
            f"{generate_text(-1000 - case, case % 7)} {passage}",
            f"{generate_text(2000 + case, case // 7)}\n{passage}\tend",
        ]
    texts += [
        generate_text(seed, rng.randrange(80), vocabulary=2) for seed in range(60)
    ] + [generate_text(7, 30)] * 100
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [
        rows[20],
        rows[-1],
        (None, texts[-1]),
        (rows[-2][0], generate_text(999, 40)),
        (2**63 - 1, texts[-1]),
    ]

    result = remove_repeated_passages(documents(spark, rows), length, period)
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], r["text"].encode().split())
        for r in collect_rows(result)
    ]
    expected = [
        (doc_id, n, n - len(remaining), remaining)
        for doc_id, n, remaining in brute_force_deduplicate(rows, length)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("fan_out, n_relays", [(100, 0), (16, 1), (4, 2)])
def test_intermediate_shuffles_change_plan_but_not_result(
    spark, monkeypatch, fan_out, n_relays
):
    texts = [
        f"{generate_text(seed, seed % 40)} {generate_text(-1, 20 * (seed % 3))} {generate_text(seed, 30, 2)}"
        for seed in range(400)
    ]
    rows = [*enumerate([*texts, None, *texts[::7]]), (3, texts[5])]
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", sum(map(len, texts)) // 40)
    monkeypatch.setattr(substrings, "_TEXT_BYTES_PER_DEAL", 1000)
    monkeypatch.setattr(substrings, "MAX_FAN_OUT", fan_out)

    result = remove_repeated_passages(documents(spark, rows))
    assert get_executed_plan(result).count("deal_again") == 4 * n_relays
    actual = [
        (row["doc_id"], row["n_words"], row["text"].encode().split())
        for row in collect_rows(result)
    ]
    assert sorted(actual) == sorted(brute_force_deduplicate(rows, 13))


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    # Joining each duplicate to the matches of all duplicates would produce ten billion matches.
    rows = [(1, generate_text(1, 40)), *[(2, f"{generate_text(1, 40)} end")] * 20_000]
    counts = (
        remove_repeated_passages(documents(spark, rows))
        .groupBy("doc_id", "n_removed")
        .count()
    )
    assert_same_rows(counts, [(1, 0, 1), (2, 40, 20_000)])


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, "x\n\na  b c\ty z\n")]), min_words=3
    )
    assert collect_by_doc_id(result)[2]["text"] == "x\n\n\ty z\n"
    assert preserves_input_columns(result, "n_words")


def test_empty_input_returns_empty_result(spark):
    assert not remove_repeated_passages(documents(spark, [])).collect()


def test_job_hashes_deduplicated_sample_corpus_and_shuffles_texts_once(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(data_dir, "documents")]
    expected = [
        (i, n, n - len(remaining), sha256(b" ".join(remaining)).hexdigest())
        for i, n, remaining in brute_force_deduplicate(rows, 13)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = jobs.repeated_passages(spark, data_dir)
        assert_same_rows(result, expected)
    assert "ReusedExchange" in get_executed_plan(result)
