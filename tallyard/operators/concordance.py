"""Keyword-in-context (KWIC) extraction from a text column.

Keywords match literally, ignoring case and word boundaries; empty keywords are skipped. Matches are
processed one keyword at a time, left to right. Only matching rows are returned, and neither operator shuffles.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyard.functions.text import case_insensitive_pattern

_SNIPPETS_TYPE = pa.struct(
    {"n_hits": pa.int32(), "n_snippets": pa.int32(), "snippets": pa.string()}
)


def _keyword_patterns(keywords: Sequence[str]) -> list[str]:
    if isinstance(keywords, str) or not any(keywords):
        raise ValueError("give a list with at least one non-empty key")
    return [case_insensitive_pattern(keyword) for keyword in keywords if keyword]


def has_keyword(text_col: str, keywords: Sequence[str]) -> Column:
    return col(text_col).rlike("|".join(_keyword_patterns(keywords)))


def extract_keyword_snippets(
    df: DataFrame,
    text_col: str,
    keywords: Sequence[str],
    width: int = 50,
    spacing: int = 25,
    separator: str = "...",
) -> DataFrame:
    """Add `snippets`, with `width` characters on each side of the start of every accepted match.

    A match is accepted if it starts at least `spacing` characters from every previously accepted match
    of any keyword. `n_hits` counts all matches and `n_snippets` counts the accepted ones.

    Rows are filtered natively in Spark. Accepting matches is sequential, and a fold over built-in
    functions takes quadratic time on long texts, so that step runs in a Python UDF.
    """
    start_patterns = [
        re.compile(f"(?={pattern})") for pattern in _keyword_patterns(keywords)
    ]
    exclusion_mask = b"\1" * (2 * spacing - 1)

    def extract_snippets(text: str) -> tuple[int, int, str]:
        offsets = [
            match.start() for regex in start_patterns for match in regex.finditer(text)
        ]
        # One flag per character, shifted so that the exclusion range around offset i begins at index i + 1.
        excluded = bytearray(len(text) + 2 * spacing)
        snippets = []
        for offset in offsets:
            if not excluded[offset + spacing]:
                excluded[offset + 1 : offset + 1 + len(exclusion_mask)] = exclusion_mask
                snippets.append(text[max(offset - width, 0) : offset + width + 1])
        return len(offsets), len(snippets), separator.join(snippets)

    @arrow_udf(from_arrow_type(_SNIPPETS_TYPE))
    def snippets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_snippets, texts.fill_null("").to_pylist()), _SNIPPETS_TYPE
        )

    matched_df = df.where(has_keyword(text_col, keywords)).withColumn(
        "_found", snippets_udf(text_col)
    )
    return matched_df.select(*df.columns, "_found.*")


def extract_keyword_sentences(
    df: DataFrame,
    text_col: str,
    keywords: Sequence[str],
    reaches: Sequence[int] = (1,),
    separator: str = "|~*~|",
) -> DataFrame:
    """Add `excerpts`, with one excerpt per matching sentence and `reach` - 1 sentences of context on each side.

    Returns one row per text and `reach`, with the count in `n_excerpts`. Sentences are split on periods only.
    """
    if min(reaches) < 1:
        raise ValueError("a reach must be at least 1")
    sentences = col("_sentences")
    reach = col("reach")
    sentence_indices = sequence(lit(0), size(sentences) - 1)

    def find_matching_indices(pattern: str) -> Column:
        return F.filter(sentence_indices, lambda i: sentences[i].rlike(pattern))

    def build_excerpt(match_index: Column) -> Column:
        context_indices = sequence(match_index - reach + 1, match_index + reach - 1)
        return array_join(transform(context_indices, lambda i: get(sentences, i)), "")

    return (
        df.where(has_keyword(text_col, keywords))
        .withColumn("_sentences", split(text_col, r"(?<=\.)"))
        .withColumn(
            "_hits",
            array_distinct(
                concat(*map(find_matching_indices, _keyword_patterns(keywords)))
            ),
        )
        .withColumn("reach", explode(lit(list(reaches))))
        .select(
            *df.columns,
            "reach",
            size("_hits").alias("n_excerpts"),
            array_join(transform("_hits", build_excerpt), separator).alias("excerpts"),
        )
    )
