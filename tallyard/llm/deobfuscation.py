"""Transducers that deobfuscate text while tracking each character's offset in the source."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

# Maps Cyrillic and Greek letters and some punctuation to the ASCII characters they resemble.
HOMOGLYPHS = dict(
    zip(
        "авсԁеһіјкморԛѕуԝхАВСЕНІЈКМОРЅТУХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—―−·•。｡",
        "abcdehijkmopqsywxABCEHIJKMOPSTYX" "aikvopuABEZHIKMNOPTYX" "-------....",
        strict=True,
    )
)
# Letters that resemble digits within a number.
DIGIT_HOMOGLYPHS = str.maketrans("OolI", "0011")
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_NAMES_PATTERN = "|".join(_DIGIT_BY_NAME)
# Words for the at sign and the dot in the non-English languages above.
_FOREIGN_AT_PATTERN = "arobase|arroba"
_FOREIGN_DOT_PATTERN = "punkt|point|punto"

_NUMBER_PATTERN = rf"(?:{_DIGIT_NAMES_PATTERN}|[0-9]++)\b"
_NUMBER_SEQUENCE_RE = re.compile(
    rf"\b(?:plus +)?{_NUMBER_PATTERN}(?:(?: dot |[ ().,-]{{1,3}}){_NUMBER_PATTERN}){{2,}}+",
    re.IGNORECASE,
)
_SPELLED_DIGIT_RE = re.compile(
    rf"\b(?:plus +|({_DIGIT_NAMES_PATTERN})\b(?:,? ?-?(?=(?:{_DIGIT_NAMES_PATTERN}|[0-9])\b))?)",
    re.IGNORECASE,
)
_REPEATED_DIGIT_RE = re.compile(
    rf"\b(?:double|(triple))(?= ({_DIGIT_NAMES_PATTERN}|[0-9])\b)", re.IGNORECASE
)
_HOMOGLYPH_NUMBER_RE = re.compile(r"\b(?=[OolI]*+[0-9])[0-9]*+[OolI][0-9OolI]*+\b")
_ESCAPE_RE = re.compile(
    r"&(?:#[0-9]{2,5}|#[xX][0-9A-Fa-f]{2,4}|commat|period|plus);|%(?:40|2[BbEe])"
)
_BRACKETED_SEPARATOR_RE = re.compile(
    rf" ?[\[({{<] ?(?:(at|@|{_FOREIGN_AT_PATTERN})|dot|\.|{_FOREIGN_DOT_PATTERN}) ?[\])}}>] ?|_(?:(at)|dot)_| -(?:(at)|dot)- ",
    re.IGNORECASE,
)
_BRACKETED_PLUS_RE = re.compile(r"[\[({<] ?(?:plus|\+) ?[\])}>] ?", re.IGNORECASE)
_SPACED_CHARS_RE = re.compile(r"(?<!\S)\w(?: [\w.@+-](?!\w)){5,}+")
_SPELLED_EMAIL_RE = re.compile(
    rf"(?<![\w.-])[\w.-]++(?: (?:{_FOREIGN_AT_PATTERN}|{_FOREIGN_DOT_PATTERN}) [\w.-]++)++",
    re.IGNORECASE,
)
_SPELLED_SEPARATOR_RE = re.compile(
    rf" (?:({_FOREIGN_AT_PATTERN})|{_FOREIGN_DOT_PATTERN}) ", re.IGNORECASE
)
_SPACED_SEPARATOR_RE = re.compile(
    r"(?<=\w)(?: (?:dot|\.) | ?(@) )(?=\w)", re.IGNORECASE
)
_BARE_AT_RE = re.compile(
    r"(?<![\w.%+@-])([\w.%+-]++)( at )(?=([a-z0-9-]++(?:(?:\.| dot )[a-z0-9-]++)++)(?!@))",
    re.IGNORECASE,
)
_LOCAL_PART_HINT_RE = re.compile(r"[a-z][._+]?[0-9]|[a-z0-9][._+][a-z]", re.IGNORECASE)
# Accented Latin letters are not treated as obfuscation.
_UNUSUAL_CHAR_RE = re.compile(r"[^\x00-\x7F\xC0-\xFF]")

# Matches any text that contains a digit or an at sign, or in which a transducer could produce one.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|{_UNUSUAL_CHAR_RE.pattern}|(?i:dot|[\[({{<_-] ?at| at [a-z-]+\W*\.\W*?[\])}}>]| at [a-z-]+\.[a-z-]"
    rf"|{_FOREIGN_AT_PATTERN}|[\[({{<] ?(?:{_FOREIGN_DOT_PATTERN})|(?:double|triple) (?:{_DIGIT_NAMES_PATTERN})"
    rf"|(?:{_DIGIT_NAMES_PATTERN})\W+(?:{_DIGIT_NAMES_PATTERN})\W+(?:{_DIGIT_NAMES_PATTERN}))"
)

Edit = tuple[int, int, str]


class RewrittenText:
    """Text with ordered, disjoint `(start, end, replacement)` edits applied, and an offset map to the source."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        # For each edit, record the replacement's start and end in the output and the source span it replaced.
        self._starts = [0]
        self._edits = [(0, 0, 0)]
        parts = []
        source_pos = 0
        output_length = 0
        for start, end, replacement in edits:
            parts += source[source_pos:start], replacement
            self._starts.append(output_length + start - source_pos)
            source_pos = end
            output_length = self._starts[-1] + len(replacement)
            self._edits.append((output_length, start, end))
        self.text = "".join([*parts, source[source_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span `text[start:end]` back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        edit_end, source_start, source_end = self._edits[
            bisect_right(self._starts, offset) - 1
        ]
        if offset < edit_end:
            return source_start, source_end
        return source_end + offset - edit_end, source_end + offset - edit_end + 1


def escaped_characters(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as `&#64;`, and URL-encoded `@`, `+` and `.`."""
    return (
        (*match.span(), html.unescape(unquote(match[0])))
        for match in _ESCAPE_RE.finditer(text)
    )


def plain_characters(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width or styled forms and Unicode digits to ASCII; drop invisible characters."""
    for match in _UNUSUAL_CHAR_RE.finditer(text):
        character = match[0]
        normalized = HOMOGLYPHS.get(character) or str(
            unicodedata.decimal(character, "")
        )
        normalized = normalized or unicodedata.normalize("NFKC", character)
        if unicodedata.category(character) == "Cf":
            yield *match.span(), ""
        elif normalized.isascii():
            yield *match.span(), normalized


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace `[at]`, `(dot)`, `[.]`, `_at_` and similar forms with `@` or `.`."""
    return (
        (*match.span(), "@" if match.lastindex else ".")
        for match in _BRACKETED_SEPARATOR_RE.finditer(text)
    )


def bracketed_plus(text: str) -> Iterator[Edit]:
    """Replace `(plus)` and `[+]` with the word `plus`, which `spelled_digits` converts if a number follows."""
    return ((*match.span(), "plus ") for match in _BRACKETED_PLUS_RE.finditer(text))


def spread_out_addresses(text: str) -> Iterator[Edit]:
    """The spaces in `j o @ e x a m p l e . o r g`."""
    for match in _SPACED_CHARS_RE.finditer(text):
        if "@" in match[0]:
            yield from (
                (offset, offset + 1, "")
                for offset in range(match.start() + 1, match.end(), 2)
            )


def dictated_signs(text: str) -> Iterator[Edit]:
    """Replace the spelled-out separators in addresses such as `jo arroba example punto org`.

    Without a spelled-out at sign, `point` and `punto` are treated as ordinary words.
    """
    for candidate in _SPELLED_EMAIL_RE.finditer(text):
        separators = list(_SPELLED_SEPARATOR_RE.finditer(text, *candidate.span()))
        if any(separator[1] for separator in separators):
            yield from (
                (*separator.span(), "@" if separator[1] else ".")
                for separator in separators
            )


def lettered_digits(text: str) -> Iterator[Edit]:
    """Replace letters that resemble digits in numbers such as `O1OO` and `4lll`."""
    return (
        (*match.span(), match[0].translate(DIGIT_HOMOGLYPHS))
        for match in _HOMOGLYPH_NUMBER_RE.finditer(text)
    )


def repeated_digits(text: str) -> Iterator[Edit]:
    """Expand repetitions such as `double five` and `triple 0`."""
    return (
        (*match.span(), f"{match[2]} {match[2]}" if match[1] else match[2])
        for match in _REPEATED_DIGIT_RE.finditer(text)
    )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits and a leading `plus`, but only in a sequence of three or more numbers.

    A single digit name just before or after the numerals is treated as an ordinary word, such as the article `un`.
    """
    for sequence in _NUMBER_SEQUENCE_RE.finditer(text):
        word_matches = list(_SPELLED_DIGIT_RE.finditer(text, *sequence.span()))
        for match in word_matches:
            if not match[1]:
                yield *match.span(), "+"
            elif (
                len(word_matches) > 1
                or sequence.start() < match.start() < match.end() < sequence.end()
            ):
                yield *match.span(), _DIGIT_BY_NAME.get(match[1].lower(), match[1])


def bare_at(text: str) -> Iterator[Edit]:
    """Replace `at` before a domain with `@` if a spelled-out dot or the local part suggests an email address."""
    for match in _BARE_AT_RE.finditer(text):
        prefix = text[max(match.start() - 5, 0) : match.start()]
        if " dot " in f"{prefix}{match[3]}".lower() or _LOCAL_PART_HINT_RE.search(
            match[1]
        ):
            yield *match.span(2), "@"


def spaced_signs(text: str) -> Iterator[Edit]:
    """Normalize the word `dot`, a dot between spaces, and an at sign followed by a space."""
    return (
        (*match.span(), match[1] or ".")
        for match in _SPACED_SEPARATOR_RE.finditer(text)
    )


TRANSDUCERS = (
    escaped_characters,
    plain_characters,
    bracketed_signs,
    bracketed_plus,
    spread_out_addresses,
    dictated_signs,
    lettered_digits,
    repeated_digits,
    spelled_digits,
    bare_at,
    spaced_signs,
)


class DeobfuscatedText:
    """Text with all `TRANSDUCERS` applied in order, each to the output of the previous one."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        for transducer in TRANSDUCERS:
            self._steps.append(RewrittenText(self.text, transducer(self.text)))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span `text[start:end]` back to its span in the source."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end
