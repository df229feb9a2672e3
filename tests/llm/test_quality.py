"""Test the quality model against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import jobs
from tallyard.llm.quality import (
    EMBEDDING_DIM,
    QualityModel,
    fit_temperature,
    learn_word_vectors,
    pool,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    preserves_input_columns,
    generate_text,
)
from tests.support import records, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    predictions = collect_by_doc_id(jobs.document_quality(spark, data_dir))
    assert len(predictions) == len(records(data_dir, "documents"))
    held_out = [
        predictions[row["doc_id"]] | row
        for row in records(data_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) <= 0.02


def test_similar_contexts_produce_similar_vectors_regardless_of_partitioning(spark):
    texts = [
        f"{generate_text(i, 1)} {word} {generate_text(-i, 1)}"
        for i in range(1, 30)
        for word in ("cat", "dog")
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *texts,
                *(
                    f"{generate_text(i, 30)} sky {generate_text(-i, 1)}"
                    for i in range(50, 90)
                ),
            ]
        ),
    )
    vectors = learn_word_vectors(docs)
    cat, dog, sky = pool(pa.array(["cat", "dog", "sky"]), vectors)[:, :EMBEDDING_DIM]
    assert cat @ dog > 0.95 and abs(cat @ sky) < 0.5
    assert (learn_word_vectors(docs.coalesce(1)) == vectors).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_texts_and_labels(spark):
    rows = [
        (100 + i, generate_text(i, 30) if i % 2 else f"{generate_text(i, 1)} !!! " * 30)
        for i in range(60)
    ]
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *rows, rows[0], (None, "no id")]
    )
    labels = [(100 + i, i % 2) for i in range(50)] + [
        (100, 1),
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    result = score_quality(
        docs,
        QualityModel.fit(
            docs, table(spark, LABELS_SCHEMA, labels), max_examples=40, steps=200
        ),
    )
    scores = {
        doc_id: row["quality_score"]
        for doc_id, row in collect_by_doc_id(result).items()
    }
    assert all(0 <= score <= 1 for score in scores.values()) and scores[
        0
    ] == pytest.approx(scores[1])
    assert [round(scores[100 + i]) for i in range(50, 60)] == [0, 1] * 5
    assert preserves_input_columns(result)


def test_empty_tables(spark):
    untrained_model = QualityModel.fit(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_by_doc_id(
            score_quality(documents(spark, [(1, "text")]), untrained_model)
        )[1]["quality_score"]
        == 0.5
    )
    assert not score_quality(documents(spark, []), untrained_model).collect()
