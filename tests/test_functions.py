"""Test column functions on edge-case inputs."""

from datetime import date

from pyspark.sql.functions import col, lit

from tallyard.functions import numeric, parsing, text
from tests.support import INF, NAN, assert_same_rows, table


def assert_column_cases(spark, cases, *columns, schema="x string"):
    """Check `columns` against `cases`, each an input followed by the expected value of each column."""
    result_columns = {f"result_{index}": column for index, column in enumerate(columns)}
    assert_same_rows(table(spark, schema, cases).withColumns(result_columns), cases)


def test_parse_amount_and_count(spark):
    cases = [
        ("$4,123.50", 4123.5, 4123),
        (" 2.0 ", 2.0, 2),
        ("-3", -3.0, None),
        ("9" * 12, 1e12 - 1, None),
    ]
    cases += [
        (invalid, None, None)
        for invalid in ("1e3", "NaN", ".5", "5.", "1 2", "2\n", "٣", "", None)
    ]
    assert_column_cases(
        spark, cases, parsing.parse_amount("x", signed=True), parsing.parse_count("x")
    )


def test_split_plus(spark):
    cases = [
        ("3+1", 3, 1),
        ("3 + 1", 3, 1),
        ("3", 3, 0),
        ("3+", 3, None),
        (None, None, 0),
    ]
    assert_column_cases(spark, cases, *parsing.split_plus("x"))


def test_parse_dimensions(spark):
    cases = [
        ("25 x 120 feet", 25.0, 120.0, "feet"),
        ("10x0.0metres", 32.8084, None, "metres"),
        ("0 x 0", None, None, "feet"),
        ("1 X 2", None, None, None),
        ("1 x 2\n", None, None, None),
    ]
    assert_column_cases(spark, cases, *parsing.parse_dimensions("x"))


def test_parse_date(spark):
    cases = [
        (date_str, date(2020, 3, 4))
        for date_str in ("3/4/2020", " Mar 04, 2020\n", "2020-3-04")
    ]
    cases += [
        (invalid, None)
        for invalid in (
            "2/30/2020",
            "3/4/20",
            "March 4, 2020",
            "2020",
            "1/1/0000",
            None,
        )
    ]
    assert_column_cases(spark, cases, parsing.parse_date("x"))


def test_split_code(spark):
    cases = [
        ("AB/C 2. 31012", "AB/C 2.", "31012"),
        ("9981", None, "9981"),
        ("GUEST", "GUEST", ""),
    ]
    assert_column_cases(
        spark,
        [*cases, ("HB4x1", "HB", "4"), (None, None, None)],
        *parsing.split_code("x"),
    )


def test_split_and_bin_cabin_numbers(spark):
    letter, number = parsing.split_letter_number("x")
    cases = [
        ("C85", "C", 85, 3),
        ("C40", "C", 40, 2),
        ("C23 C25", "C", None, 0),
        ("_1", None, None, 0),
    ]
    assert_column_cases(
        spark, cases, letter, number, numeric.bin_by_thresholds(number, (40, 80, 200))
    )


def test_fixed_width_bins_are_right_closed(spark):
    cases = [
        (0.0, None),
        (20.0, 0),
        (21.0, 1),
        (60.0, 2),
        (74.0, None),
        (NAN, None),
        (INF, None),
    ]
    assert_column_cases(
        spark, cases, numeric.fixed_width_bin(col("x"), 20, lit(74)), schema="x double"
    )


def test_tokenize_preserves_apostrophes_and_non_ascii_characters(spark):
    cases = [("Don't [walk-in]\\É2\t森—x\r", ["don't", "walk", "in", "é2", "森—x\r"])]
    assert_column_cases(spark, [*cases, ("", []), (None, None)], text.tokenize("x"))


def test_follows_in_sentence_handles_very_long_sentences(spark):
    long_text = "pool. " + "walk " * 200_000
    pool_follows_walk = text.follows_in_sentence(col("x"), ["walk"], "pool", ".")
    assert_column_cases(
        spark, [(long_text, False), (long_text + "pool", True)], pool_follows_walk
    )
