"""Test the language identification network on held-out documents."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyard.llm import jobs, language
from tallyard.llm.language import (
    LanguageNetwork,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    preserves_input_columns,
    generate_text,
)
from tests.support import assert_same_rows, records, collect_rows, table

# Used to create a second synthetic language with a different alphabet.
TO_CYRILLIC = str.maketrans("bcfghéjklm", "абвгдежзик")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(generate_text(i, 40), "la") for i in range(40)] + [
        (generate_text(i, 40).translate(TO_CYRILLIC), "cy") for i in range(8)
    ]
    return table(
        spark,
        "text string, lang string",
        [*rows, *rows[:3], (None, "xx"), ("123", "yy"), ("abc", None)],
    )


@pytest.fixture(scope="module")
def network(labelled):
    return LanguageNetwork.fit(
        labelled.withColumn("share", lit("theirs")), max_examples=30, steps=40
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = collect_by_doc_id(jobs.document_languages(spark, data_dir))
    docs = records(data_dir, "documents")
    is_correct = [
        predictions[d["doc_id"]]["lang_pred"] == d["lang"]
        for d in docs
        if predictions[d["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(docs) and 0.2 < len(is_correct) / len(docs) < 0.3
    assert np.mean(is_correct) >= 0.98


def test_fit_skips_invalid_rows_and_is_independent_of_partitioning(labelled, network):
    assert network.languages == ("cy", "la")
    assert (
        LanguageNetwork.fit(labelled.repartition(5), max_examples=30, steps=40).filters
        == network.filters
    ).all()


def test_handles_edge_case_texts_and_late_language_switch(spark, network):
    mixed_text = (
        generate_text(100, 2000)
        + generate_text(101, 6000).translate(TO_CYRILLIC).upper()
    )
    result = identify_languages(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "12 + 3 = ¾ €", mixed_text])),
        network,
    )
    predictions = collect_by_doc_id(result)
    assert [
        i
        for i in sorted(predictions)
        if (predictions[i]["lang_pred"], predictions[i]["lang_score"]) == ("und", 0)
    ] == [0, 1, 2, 8]
    assert all(0 <= row["lang_score"] <= 1 for row in predictions.values())
    assert predictions[9]["lang_pred"] == "cy" and preserves_input_columns(result)


def test_filter_keeps_high_confidence_rows_unchanged(spark, network):
    confident_rows = [(1, generate_text(200, 30))] * 2 + [
        (None, generate_text(201, 30))
    ]
    mixed_text = generate_text(202, 400) + generate_text(203, 200).translate(
        TO_CYRILLIC
    )
    docs = documents(spark, [*confident_rows, (2, mixed_text), (3, None), (4, "...")])
    assert_same_rows(
        filter_by_language_score(docs, network, min_score=0.9),
        collect_rows(documents(spark, confident_rows)),
    )


def test_untrained_network_drops_only_texts_without_letters(spark, labelled):
    untrained_network = LanguageNetwork.fit(
        labelled.selectExpr("text", "CAST(NULL AS string) AS lang")
    )
    filtered_df = filter_by_language_score(
        documents(
            spark, [(1, "é"), (2, None), (3, "1 ... 2"), (4, generate_text(4, 9))]
        ),
        untrained_network,
    )
    assert set(collect_by_doc_id(filtered_df)) == {1, 4} and preserves_input_columns(
        filtered_df
    )


def test_empty_tables(spark, labelled, network):
    untrained_network = LanguageNetwork.fit(labelled.limit(0))
    assert (
        collect_by_doc_id(
            identify_languages(documents(spark, [(1, "text")]), untrained_network)
        )[1]["lang_pred"]
        == "und"
    )
    assert not identify_languages(documents(spark, []), network).collect()


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.2, weight.shape) for weight in astuple(network)[1:]]
    windows = rng.integers(256, size=(3, language.WINDOW_BYTES), dtype=np.uint8)
    targets = np.array([0, 1, 1])

    def compute_loss(params):
        candidate = LanguageNetwork(network.languages, *params)
        return -np.log(
            candidate._classify(candidate._convolve(windows)[1].max(axis=0))[1][
                range(3), targets
            ]
        ).sum()

    gradients = LanguageNetwork(network.languages, *weights)._gradients(
        windows, targets, taps=1
    )
    for weight_index, gradient in enumerate(gradients):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weight + step if i == weight_index else weight
            for i, weight in enumerate(weights)
        ]
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
