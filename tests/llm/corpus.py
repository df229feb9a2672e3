"""Synthetic documents and helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import collect_rows, table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "n_words version places anchors bucket row identity fingerprint mask root leader item_ids rank draw "
    "share host template key link kind place length a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é",
    "𝒳   😀\x00",
    "w" * 70_000,
    "again " * 20_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words. Texts from different seeds rarely share an n-gram."""
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary)).translate(_DIGITS_TO_LETTERS)
        for _ in range(n_words)
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "bcfghéjklm")


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame that also has all `CONFLICTING_COLUMNS`."""
    docs = table(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in collect_rows(df)}


def preserves_input_columns(result: DataFrame, *overwritten_columns: str) -> bool:
    row = collect_rows(result.limit(1))[0]
    has_unique_columns = len(set(result.columns)) == len(result.columns)
    return has_unique_columns and all(
        row[name] == "theirs"
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
