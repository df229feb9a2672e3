"""Test the pipeline end to end on a corpus with known bad records. The email address is synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyard.llm.tables import SCHEMAS
from tallyard.runtime import stage
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import collect_rows, table

BENCHMARK_QUESTION = generate_text(99, 25)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 1500) for doc_id in range(1, 6)} | {
    6: generate_text(6, 30_000)
}
DIRTY_DOCS = {
    10: None,
    11: "",
    12: "12345 ... 678",
    20: CLEAN_DOCS[1],
    21: f"{CLEAN_DOCS[2]} more",
    30: f"{generate_text(30, 50)} {BENCHMARK_QUESTION}! {generate_text(31, 50)}",
    40: f"{generate_text(40, 50)}: jo [at] example.org",
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(texts):
        rows = [
            (i, text, "la" if i != 3 else None, None, text and len(text) or 0)
            for i, text in texts
        ]
        table(spark, SCHEMAS["documents"], rows).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_QUESTION)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    corpus_dir = corpus(
        [
            *CLEAN_DOCS.items(),
            *DIRTY_DOCS.items(),
            (4, CLEAN_DOCS[4]),
            (None, generate_text(7, 50)),
        ]
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )
    columns = docs.columns
    expected_ids = {*CLEAN_DOCS, *DIRTY_DOCS, None}
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20, 21}, {30}, set()]
    ):
        docs, expected_ids = (
            stage(transform(spark, docs, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            docs.columns == columns
            and {row["doc_id"] for row in collect_rows(docs)} == expected_ids
        )

    rows = collect_rows(docs)
    assert len(rows) == len(expected_ids) and all(
        row["n_chars"] == len(row["text"]) for row in rows
    )
    assert {row["doc_id"]: row["text"] for row in rows} == CLEAN_DOCS | {
        40: f"{generate_text(40, 50)}: <EMAIL>",
        None: generate_text(7, 50),
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    } == expected_ids


def test_empty_corpus_produces_no_sequences(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus([]))
    assert "sequence_id" in packed.columns and not packed.collect()
