"""Test vocabularies, per-word t-tests and concordances against pure Python implementations."""

import re
import string
from collections import Counter
from statistics import fmean

import pytest

from tallyard.operators import concordance
from tallyard.plans.housing import sql as housing_sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    records,
    run_sql,
    t_test,
    table,
)


def split_words(text, extra_delimiters=""):
    delimiters = string.punctuation.replace("'", "") + "\t\n" + extra_delimiters
    normalized = (
        (text or "").lower().translate(dict.fromkeys(map(ord, delimiters), " "))
    )
    return [word for word in normalized.split(" ") if word]


@pytest.fixture(scope="module")
def described(rough_dir):
    texts = {
        (r["mls_num"], r["date_scraped"]): r["description"]
        for r in records(rough_dir, "listings")
    }
    listings_by_key = {
        (r["mls_num"], r["date_scraped"]): r
        for r in run_sql(rough_dir, housing_sql.LISTING_CLEAN)
    }
    word_counts = {
        key: Counter(split_words(texts[key], string.digits)) for key in listings_by_key
    }
    return [
        (key, row["sold_price"], word_counts[key])
        for key, row in listings_by_key.items()
    ]


@pytest.fixture(scope="module")
def effects(described):
    rows = []
    for word, n_docs in Counter(
        word for *_, counts in described for word in counts
    ).items():
        if 50 < n_docs < len(described) and word not in ("and", "or", "of", "to"):
            prices_with, prices_without = (
                [p for _, p, counts in described if (word in counts) == present]
                for present in (True, False)
            )
            n_occurrences = sum(counts[word] for *_, counts in described)
            rows.append(
                (
                    word,
                    n_occurrences,
                    n_docs,
                    fmean(prices_with) - fmean(prices_without),
                    *t_test(prices_with, prices_without),
                )
            )
    rows.sort(key=lambda row: row[-1])
    scaled_p_values = [row[-1] * len(rows) / rank for rank, row in enumerate(rows, 1)]
    return [(*row, min(scaled_p_values[i:])) for i, row in enumerate(rows)]


def test_snippets_match_keywords_literally_and_use_original_offsets(spark):
    df = table(spark, "t string", zip(["İİ🙂 A.B axb aaa"]))
    result = concordance.extract_keyword_snippets(
        df, "t", ["aa", "", "a.b"], width=1, spacing=1, separator="|"
    )
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(result.drop("t"), [(3, 3, " aa|aaa| A.")])


def test_snippets_cover_entire_large_text_with_many_matches(spark):
    result = concordance.extract_keyword_snippets(
        table(spark, "t string", [("rent " * 400_000,)]), "t", ["rent"]
    )
    assert_same_rows(result.select("n_hits", "n_snippets"), [(400_000, 80_000)])


def test_sentences_are_ordered_by_keyword_and_deduplicated(spark):
    df = table(spark, "t string", zip(["One cat. Two dogs, a cat. Red", "none", None]))
    result = concordance.extract_keyword_sentences(
        df, "t", ["DOGS", "", "cat"], (1, 2), "|"
    ).drop("t")
    wide_context = "One cat. Two dogs, a cat. Red|One cat. Two dogs, a cat."
    assert_same_rows(
        result, [(1, 2, " Two dogs, a cat.|One cat."), (2, 2, wide_context)]
    )
