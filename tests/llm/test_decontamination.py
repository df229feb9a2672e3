"""Test automaton-based decontamination against a brute-force n-gram search."""

import random
import re
from hashlib import sha256

import pytest

from tallyard.llm import jobs
from tallyard.llm.decontamination import drop_contaminated, find_contamination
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
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, ngram_size):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[i : i + ngram_size], set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        matches = [
            (i, n)
            for n in sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        ids = {
            str(item)
            for i, n in matches
            for item in ngram_index[words[i : i + n]]
            if item is not None
        }
        yield doc_id, len(words), len(
            {i + j for i, n in matches for j in range(n)}
        ), sorted(ids)


@pytest.mark.parametrize("max_automaton_bytes", [10**6, 250])
def test_matches_brute_force_with_single_or_multiple_automata(
    spark, max_automaton_bytes
):
    rng = random.Random(0)
    items = [
        (i, generate_text(i, rng.randrange(3, 14), vocabulary=4)) for i in range(12)
    ]
    items += [
        items[0],
        (1, "Again, AGAIN!"),
        (None, "x"),
        (20, None),
        (21, " ... "),
        (22, "tail head"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(100 + seed, rng.randrange(60), 4) for seed in range(60)),
        *["head tail"] * 9,
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[10].upper())]
    result = find_contamination(
        documents(spark, rows),
        table(spark, ITEMS_SCHEMA, items),
        5,
        max_automaton_bytes=max_automaton_bytes,
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(rows, items, 5),
    )
    assert preserves_input_columns(result, "n_words", "item_ids")


def test_question_and_answer_spans_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    items = table(
        spark,
        "item_id string, question string, answer string",
        [("q", "Où est le pont?", "à Zürich")],
    )
    text = "😀 été: Où -- EST\nle   pont?? Non, «non»; à Zürich."
    rows_by_id = collect_by_doc_id(
        find_contamination(
            documents(spark, [(0, "é"), (1, text)]), items, 3, ("question", "answer")
        )
    )
    assert [
        text[span["start"] : span["end"]] for span in rows_by_id[1]["hit_spans"]
    ] == ["Où -- EST\nle   pont", "à Zürich"]


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    items = table(spark, ITEMS_SCHEMA, [(1, "b")])
    assert_same_rows(drop_contaminated(docs, items.limit(0)), collect_rows(docs))
    assert_same_rows(
        drop_contaminated(docs, items), collect_rows(docs.filter("doc_id = 2"))
    )
    assert not drop_contaminated(documents(spark, []), items).collect()


def test_job_scans_sample_corpus_once(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(data_dir, "documents")]
    items = [(item["item_id"], item["text"]) for item in records(data_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n, n_hit, ids in brute_force_contamination(rows, items, 10)
    ]
    result = jobs.benchmark_overlap(spark, data_dir)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1 and any(
        row[-1] for row in expected
    )
    assert_same_rows(result, expected)
