"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the raw text and again on the deobfuscated text. Spans from the second pass are mapped
back to offsets in the source text. No shuffle is required, and all patterns run in time linear in the
text length.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyard.llm.batches import apply_text_udf
from tallyard.llm.deobfuscation import PII_PREFILTER_PATTERN, DeobfuscatedText

PII_KINDS = ("email", "ip", "card", "phone")

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "plain": pa.bool_()}
)
_NON_DIGITS_RE = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A PII match over code points `[start, end)`. `plain` is true if it matched without deobfuscation."""

    kind: str
    start: int
    end: int
    plain: bool


class Detector:
    """Finds the leftmost non-overlapping matches of a pattern and drops those that fail validation."""

    def __init__(
        self, kind: str, pattern: str, is_valid: Callable[[str], bool], run: str = ""
    ):
        self.kind = kind
        self._is_valid = is_valid
        self._here = re.compile(pattern)
        # If the pattern starts with a repeated character class (`run`), the lookbehind avoids
        # retrying it at every position of a long run, which would take quadratic time.
        self._further = re.compile(f"(?<!{run}){pattern}") if run else self._here

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        pos = 0
        while match := self._here.match(text, pos) or self._further.search(text, pos):
            pos = match.end()
            if self._is_valid(match[0]):
                yield match.span()


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _NON_DIGITS_RE.sub("", found)
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


def _is_phone_number(found: str) -> bool:
    return 8 <= len(_NON_DIGITS_RE.sub("", found)) <= 15


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_ACCENTED_LOCAL_PART_CHAR = "[A-Za-zÀ-ÖØ-öø-ÿ0-9._%+-]"
_DOMAIN_PATTERN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PLAIN_DETECTORS = (
    Detector(
        "email", f"{_LOCAL_PART_CHAR}++@{_DOMAIN_PATTERN}", bool, run=_LOCAL_PART_CHAR
    ),
    Detector("ip", r"[0-9]++(?:\.[0-9]++){3}", _is_ip_address, run="[0-9]"),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)
# A deobfuscated email address must end in two letters. The last two detectors match a number that is
# followed by a space and another number.
DEOBFUSCATED_DETECTORS = (
    Detector(
        "email",
        f"{_ACCENTED_LOCAL_PART_CHAR}++@{_DOMAIN_PATTERN}",
        lambda found: found[-2:].isalpha(),
        run=_ACCENTED_LOCAL_PART_CHAR,
    ),
    *PLAIN_DETECTORS[1:],
    Detector(
        "card",
        r"\b[3-6][0-9]{3}([ ./_-]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        _is_card_number,
    ),
    Detector("card", r"[0-9](?:-?[0-9])++", _is_card_number),
    Detector(
        "phone", r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?= [0-9])", _is_phone_number
    ),
)


def personal_spans(text: str) -> list[Span]:
    """Return the PII spans in the raw text plus any added by deobfuscation, sorted by kind and start offset."""
    spans_by_kind = {
        detector.kind: list(detector.spans(text)) for detector in PLAIN_DETECTORS
    }
    results = [
        Span(kind, *span, True) for kind in PII_KINDS for span in spans_by_kind[kind]
    ]
    deobfuscated = DeobfuscatedText(text)
    for detector in DEOBFUSCATED_DETECTORS:
        known_spans = spans_by_kind[detector.kind]
        source_spans = (
            deobfuscated.source_span(*span)
            for span in detector.spans(deobfuscated.text)
        )
        new_spans = [
            span for span in source_spans if not _is_contained(span, known_spans)
        ]
        results += [Span(detector.kind, *span, False) for span in new_spans]
        spans_by_kind[detector.kind] = sorted(known_spans + new_spans)
    return sorted(results, key=lambda span: (PII_KINDS.index(span.kind), span))


def _is_contained(span: tuple[int, int], sorted_spans: list[tuple[int, int]]) -> bool:
    idx = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return idx > 0 and span[1] <= sorted_spans[idx - 1][1]


def masked(text: str) -> str:
    """Replace each PII span with a placeholder for its kind, such as `<EMAIL>`. Overlapping spans are merged."""
    parts, pos = [], 0
    for span in sorted(personal_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= pos:
            parts += text[pos : span.start], f"<{span.kind.upper()}>"
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a `pii_spans` column with every `Span` in `text`, ordered by `PII_KINDS` and then by start offset.

    Null or empty text yields no spans. Spans of different kinds may overlap. Each row is scanned in full
    and independently, regardless of its id or length. An existing `pii_spans` column is overwritten; all
    other columns are preserved.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_pii_candidates(texts, personal_spans, []), pa.list_(_SPAN_TYPE)
        )

    result_type = "array<struct<kind string, start long, end long, plain boolean>>"
    return docs.withColumn(
        "pii_spans", apply_text_udf(detect_spans, result_type, "text")
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Mask PII in the `text` column using `masked`. Nulls and texts without PII are unchanged."""

    def mask_texts(texts: pa.Array, is_null: pa.Array) -> pa.Array:
        masked_texts = pa.array(_map_pii_candidates(texts, masked, None), texts.type)
        return pc.if_else(is_null, None, pc.coalesce(masked_texts, texts))

    return docs.withColumn(
        "text", apply_text_udf(mask_texts, "string", "text", docs["text"].isNull())
    )


def _map_pii_candidates(
    texts: pa.Array, func: Callable[[str], object], default: object
) -> list:
    """Apply `func` to each text that passes the vectorised PII prefilter and return `default` for the rest."""
    results = [default] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)):
        results[row] = func(texts[row].as_py())
    return results
