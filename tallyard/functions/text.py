"""Text cleaning, tokenization and pattern matching with built-in expressions."""

import json
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
)

from tallyard.functions.numeric import constant_array, to_indicator

# Unicode whitespace, including non-breaking spaces. Spark's `trim` removes only U+0020.
WHITE_SPACE = string.whitespace + "".join(
    c for c in map(chr, range(0x80, 0x3001)) if c.isspace()
)

# Default token delimiters. The apostrophe is excluded so that it does not split words.
WORD_DELIMITERS = " \t\n" + string.punctuation.replace("'", "")


def strip(column: Column | str) -> Column:
    return btrim(column, lit(WHITE_SPACE))


def normalize_whitespace(column: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(column, r"(?U)\s+", " "))


def delete_chars(column: Column | str, characters: str) -> Column:
    return translate(column, characters, "")


def delete_text(column: Column | str, text: str) -> Column:
    return replace(column, lit(text))


def empty_to_null(column: Column | str) -> Column:
    return nullif(column, lit(""))


def constant_string_map(entries: Mapping[str, str | None]) -> Column:
    """Build a `map<string, string>` literal."""
    return from_json(lit(json.dumps(dict(entries))), "map<string, string>")


def title_case(column: Column | str) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""
    words = transform(
        split(column, " "),
        lambda word: concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2)))),
    )
    return array_join(words, " ")


def any_of_pattern(literals: Sequence[str]) -> str:
    """Build a regex that matches any of the given literal strings."""
    return "(?:" + "|".join(map(re.escape, literals)) + ")"


def mention_pattern(
    term: str, not_after: Sequence[str] = (), not_before: Sequence[str] = ()
) -> str:
    """Build a regex that matches `term` unless directly preceded by `not_after` or followed by `not_before`."""
    lookbehind = f"(?<!{any_of_pattern(not_after)})" if not_after else ""
    lookahead = f"(?!{any_of_pattern(not_before)})" if not_before else ""
    # The leading lookahead for the term avoids evaluating the lookbehind at every character.
    return f"(?={re.escape(term)}){lookbehind}{re.escape(term)}{lookahead}"


def tokenize(column: Column | str, delimiters: str = WORD_DELIMITERS) -> Column:
    """Split text on the `delimiters` characters into lowercase tokens, in order. Null input returns null."""
    return array_remove(split(lower(column), f"[{re.escape(delimiters)}]+"), "")


def keyword_flags(
    column: Column | str, patterns: Mapping[str, str]
) -> dict[str, Column]:
    """Return a 0/1 column per named pattern, indicating whether the lowercased text contains a match."""
    text = lower(column)
    return {
        name: to_indicator(text.rlike(pattern)) for name, pattern in patterns.items()
    }


def follows_in_sentence(
    text: Column, cues: Sequence[str], term: str, terminators: str
) -> Column:
    """Check whether `term` occurs at least one character after any of `cues` in the same sentence.

    Only the first cue in each sentence is tried, since later ones leave less text to match the term
    in. This keeps the search linear in the length of the text.
    """
    sentence_char = f"[^{re.escape(terminators)}]"
    pattern = f"(?<!{sentence_char})(?>{sentence_char}*?{any_of_pattern(cues)}){sentence_char}+?{re.escape(term)}"
    return text.contains(term) & text.rlike(pattern)


def sum_matched_numbers(text: Column, pattern: str) -> Column:
    """Sum the numbers captured by group 1 of all matches, ignoring commas. Return null if there are none."""
    numbers = array_compact(
        transform(
            regexp_extract_all(text, lit(pattern), 1),
            lambda match: delete_text(match, ",").try_cast("double"),
        )
    )
    null_double = lit(None).cast("double")
    return aggregate(numbers, null_double, lambda acc, x: coalesce(acc + x, x))


def parse_comma_list(column: Column | str) -> Column:
    """Split a comma-separated list into trimmed, lowercased, non-empty entries."""
    return array_remove(transform(split(lower(column), ","), lambda e: strip(e)), "")


def count_distinct_entries(
    entries: Column, synonyms: Mapping[str, str], ignore: Sequence[str]
) -> Column:
    """Count distinct array entries after mapping synonyms, excluding `ignore`. Null input returns null."""
    lookup = constant_string_map(synonyms)
    normalized = transform(entries, lambda entry: coalesce(lookup[entry], entry))
    return array_size(array_except(normalized, constant_array(ignore, "string")))


def case_insensitive_pattern(text: str) -> str:
    """Build a regex that matches the literal `text` case-insensitively.

    Matching against the original string keeps offsets correct where lowercasing would change its length.
    """
    case_variants = ({c, c.lower(), c.upper()} for c in text)
    return "".join(
        f"[{''.join(re.escape(c) for c in sorted(cs) if len(c) == 1)}]"
        for cs in case_variants
    )
