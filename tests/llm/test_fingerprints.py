"""Test the algebraic properties of multiset fingerprints."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from tallyard.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    sum_fingerprints,
    update_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, table


def generate_paragraphs(seeds):
    return "\n".join(generate_text(seed, 20) for seed in seeds)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    seeds = list(range(9000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\na\n",
        "a\nb\na",
        "ab",
        "a\nb ",
        generate_paragraphs(seeds),
        generate_paragraphs(seeds[1:]),
    ]
    texts.append(generate_paragraphs(random.Random(0).sample(seeds, len(seeds))))
    rows_by_id = collect_by_doc_id(
        documents(spark, enumerate(texts)).withColumn(
            "fingerprint", fingerprint("text")
        )
    )
    pairs = {
        (rows_by_id[i]["fingerprint"], *sorted(filter(None, (t or "").split("\n"))))
        for i, t in enumerate(texts)
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1:] for pair in pairs})
        == len(texts) - 3
    )
    assert rows_by_id[0]["fingerprint"] == EMPTY_FINGERPRINT


def test_incremental_update_matches_full_recompute(spark):
    changes = [
        (
            generate_paragraphs(range(50)),
            generate_paragraphs([70, 3]),
            generate_paragraphs(range(10, 50)),
            generate_paragraphs([*range(10), 3, 70]),
        ),
        ("a\n" * 40_000, None, "a\n" * 39_999, "a"),
        (None, "a", None, "a"),
        ("a", "", "a", None),
    ]
    df = table(
        spark, "before string, inserted string, deleted string, after string", changes
    )
    update_matches = update_fingerprint(
        fingerprint("before"), "inserted", "deleted"
    ) == fingerprint("after")
    null_update_matches = update_fingerprint(
        lit(None).cast("binary"), "after", lit(None)
    ) == fingerprint("after")
    assert df.select(update_matches, null_update_matches).collect() == [
        (True, True)
    ] * len(changes)


def test_summed_deltas_match_final_fingerprint_per_group(spark):
    changes = [
        *[("hot", "a", None)] * 70_000,
        ("edited", generate_paragraphs(range(5)), None),
        ("edited", generate_paragraphs([7]), generate_paragraphs([0, 1])),
        ("edited", None, generate_paragraphs([2])),
        (None, "b", "b"),
    ]
    final_texts = [
        ("hot", "a\n" * 70_000),
        ("edited", generate_paragraphs([7, 4, 3])),
        (None, None),
    ]
    df = table(
        spark, "source string, inserted string, deleted string", changes
    ).repartition(3)
    df = df.withColumn(
        "fingerprint",
        update_fingerprint(lit(None).cast("binary"), "inserted", "deleted"),
    )
    expected = table(spark, "source string, text string", final_texts).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert_same_rows(
        sum_fingerprints(df, ["source"]), collect_rows(expected.drop("text"))
    )
    assert not sum_fingerprints(df.limit(0), ["source"]).collect()


def test_similarity_estimates_text_overlap(spark):
    pairs = [
        (
            n_shared / 20,
            generate_paragraphs(range(start, start + 20)),
            generate_paragraphs(range(start + 20 - n_shared, start + 40 - n_shared)),
        )
        for n_shared in (0, 5, 15, 20)
        for start in range(0, 2000, 100)
    ]
    df = table(
        spark,
        "share double, a string, b string",
        [*pairs, (1, None, ""), (0, None, "a")],
    )
    scores = np.array(
        df.select(
            "share", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    )
    assert (scores[scores[:, 0] == 1, 1] == 1).all() and scores.min() == 0
    expected_struct = struct(
        fingerprint("a"),
        fingerprint("b"),
        fingerprint_similarity(fingerprint("a"), fingerprint("b")),
    )
    assert (
        df.select(compare_texts("a", "b")).collect()
        == df.select(expected_struct).collect()
    )
    for overlap in (0, 0.25, 0.75):
        assert scores[scores[:, 0] == overlap, 1].mean() == pytest.approx(
            overlap, abs=0.06
        )


def test_empty_input_returns_empty_result(spark):
    assert (
        not documents(spark, [])
        .select(fingerprint_similarity(fingerprint("text"), fingerprint("text")))
        .collect()
    )
