"""Test the Bloom filter over word windows."""

from pyspark.sql.functions import col

from tallyard.llm import window_filter
from tallyard.llm.words import NON_SPACE_BYTE_CLASSES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import table

WINDOWS = [generate_text(seed, 2 + seed % 9) for seed in range(300)] + ["w" * 100]
CONTAMINATED_DOCS = {
    i: f"{generate_text(-i, i % 3)}\n{window.replace('b', 'B')}"
    for i, window in enumerate(WINDOWS)
}
CLEAN_DOCS = dict(
    enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(1000 + seed, 30) for seed in range(100))],
        len(WINDOWS),
    )
)


def get_candidate_doc_ids(spark, windows) -> set[int]:
    is_candidate = window_filter.may_contain_any_window(
        col("text"), table(spark, "window string", zip(windows)), NON_SPACE_BYTE_CLASSES
    )
    return set(
        collect_by_doc_id(
            documents(spark, (CONTAMINATED_DOCS | CLEAN_DOCS).items()).filter(
                is_candidate
            )
        )
    )


def test_keeps_only_texts_containing_a_window(spark):
    assert get_candidate_doc_ids(spark, WINDOWS) == set(CONTAMINATED_DOCS)
    assert not get_candidate_doc_ids(spark, [])


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(window_filter, "MAX_CELLS", 16)
    assert get_candidate_doc_ids(spark, WINDOWS) > set(CONTAMINATED_DOCS)
