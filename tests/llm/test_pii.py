"""Test detection and masking of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import jobs
from tallyard.llm.deobfuscation import PII_PREFILTER_PATTERN, RewrittenText
from tallyard.llm.pii import PII_KINDS, find_pii, mask_pii, masked, personal_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    preserves_input_columns,
)
from tests.support import assert_same_rows, records, collect_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(candidate):
    digits = extract_digits(candidate)[::-1]
    return (
        sum([*digits[::2], *extract_digits(str([2 * n for n in digits[1::2]]))]) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(candidate),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def concatenated_text_strategy(*parts):
    return st.lists(st.sampled_from(parts), max_size=30).map("".join)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    concatenated_text_strategy(
        "a",
        "b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "1.2",
        "300",
        "0000",
        "4111 1111",
        "11111111",
        "é",
    )
)
def test_plain_spans_match_reference_detectors(text):
    assert [span[:3] for span in personal_spans(text) if span.plain] == reference_spans(
        text
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    concatenated_text_strategy(
        "jo",
        "a.b",
        "org",
        ".",
        " . ",
        " at ",
        " dot ",
        "[at]",
        "(.)",
        "_at_",
        "one",
        "Fünf ",
        "plus ",
        "，",
        " ",
    )
)
def test_prefilter_has_no_false_negatives(text):
    assert (
        not personal_spans(text)
        or pc.match_substring_regex(text, PII_PREFILTER_PATTERN).as_py()
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    concatenated_text_strategy(
        "jo",
        "a.b",
        "org",
        " at ",
        " -at- ",
        " arroba ",
        " punto ",
        "(punkt)",
        "(plus)",
        "triple oh ",
        "%40",
    )
)
def test_prefilter_matches_spelled_out_and_escaped_forms(text):
    assert (
        not personal_spans(text)
        or pc.match_substring_regex(text, PII_PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)mail{.}example(dot)org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo @ example . org"),
        ("email", "jо＠ехаm​рlе．оrg"),
        ("email", "jo -at- example -dot- org"),
        ("email", "jo@ example.org"),
        ("email", "j o @ e x a m p l e . o r g"),
        ("email", "&#106;o&#x40;example&period;org"),
        ("email", "jo%40example.org"),
        ("email", "jo point doe arobase example point org"),
        ("email", "jo arroba example.org"),
        ("email", "jörg (at) example (punkt) org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four " + "one, " * 6 + "one 1111 1111"),
        ("card", "4111–1111–1111–111­1"),
        ("card", "4111.1111.1111.1111"),
        ("card", "4111 - 1111 - 1111 - 1111"),
        ("card", "4lll 1111 1111 111I"),
        ("phone", "+1 555 555 O1OO"),
        ("phone", "(plus) 1 555 555 0100"),
        ("phone", "plus one triple five triple 5 oh one double oh"),
        ("phone", "plus one five five five five five five zero one zero zero"),
        ("phone", "+49 (30) fünf fünf fünf-null eins 00"),
    ],
)
def test_obfuscated_pii_spans_map_to_source_offsets(kind, disguised):
    text = f"😀 ﬁne‍ text: {disguised}; more"
    assert [
        (span.kind, text[span.start : span.end]) for span in personal_spans(text)
    ] == [(kind, disguised)]
    assert pc.match_substring_regex(disguised, PII_PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Visit us at example.org, or meet at noon. One of two dot patterns was at fault.",
        "Version 1.2.3 of 300.1.1.1 has 4111 1111 1111 1112 parts, plus one or two.",
        "Привет, как дела? Un deux trois, uno dos tres.",
        "Oh, a double two is a point in case. Follow us @example.org for 20%40 off &#38; a b c d e f g.",
        "The (plus) sign, lo and behold, in 1990/1991/1992/1997 and 4111.1111.1111.1112.",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert masked(text) == text


def test_masks_adjacent_and_overlapping_matches():
    assert (
        masked("4111111111111111 4111111111111111, +1 (555) 555-0100 192.0.2.170")
        == "<CARD> <CARD>, <PHONE> <IP>"
    )
    assert (
        masked("look at jo.7@example.org or x192.0.2.1y@example.org")
        == "look at <EMAIL> or <EMAIL>"
    )
    assert masked("au +1 (555) 555-0100 un jour") == "au <PHONE> un jour"


@pytest.mark.parametrize(
    "unit",
    "a|1|1 |1.|a@|+1 |one |a at |a.|а|a dot |a at a dot |é|l|l1|a |a point |a-".split(
        "|"
    ),
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    personal_spans(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_rewritten_text_maps_spans_to_source_offsets():
    rewritten = RewrittenText("ab--cdXe", [(2, 4, ""), (4, 5, "123"), (6, 7, "")])
    assert rewritten.text == "ab123de"
    spans = {(0, 2): (0, 2), (3, 4): (4, 5), (1, 7): (1, 8), (6, 7): (7, 8)}
    assert {span: rewritten.source_span(*span) for span in spans} == spans


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "é jo[at]example.org"),
        (None, "é jo[at]example.org"),
    ]
    result = find_pii(documents(spark, rows))
    spans = {
        doc_id: row["pii_spans"]
        for doc_id, row in collect_by_doc_id(result).items()
        if row["pii_spans"] != []
    }
    assert spans == {None: [{"kind": "email", "start": 2, "end": 19, "plain": False}]}
    assert preserves_input_columns(result)
    expected = documents(spark, [*rows[:-2], *[(None, "é <EMAIL>")] * 2])
    assert_same_rows(mask_pii(documents(spark, rows)), collect_rows(expected))
    assert not mask_pii(documents(spark, [])).collect()


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    rows_by_id = collect_by_doc_id(jobs.personal_data(spark, data_dir))
    for doc in records(data_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
