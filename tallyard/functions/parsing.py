"""Parse typed values from scraped text. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rint,
    split,
    substring,
    substring_index,
    timestamp_micros,
    when,
)

from tallyard.functions.numeric import as_column, zero_to_null
from tallyard.functions.text import delete_chars, delete_text, empty_to_null, strip

DECIMAL_PATTERN = r"\d+(?:\.\d+)?"
FEET_PER_METRE = 3.28084
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Unix epoch seconds at the start of years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def _extract_full_match(column: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group if `pattern` matches the entire text, or else return an empty string."""
    return regexp_extract(column, rf"\A{pattern}\z", group)


def parse_amount(column: Column | str, signed: bool = False) -> Column:
    """Parse a number such as `$4,123.50`, ignoring `$`, `,` and surrounding spaces."""
    cleaned = delete_text(delete_text(column, "$"), ",")
    sign = "-?" if signed else ""
    return when(
        cleaned.rlike(rf"\A *{sign}{DECIMAL_PATTERN} *\z"), cleaned.try_cast("double")
    )


def parse_count(column: Column | str) -> Column:
    """Parse an amount and truncate it to an integer: `2.0` becomes 2."""
    return parse_amount(column).try_cast("int")


def split_plus(column: Column | str) -> tuple[Column, Column]:
    """Split `3+1` into (3, 1). The second count defaults to 0 if there is no plus sign."""
    parts = split(column, r"\+")
    extra = when(array_size(parts) > 1, parse_count(get(parts, 1))).otherwise(0)
    return parse_count(get(parts, 0)), extra


def split_percentages(column: Column | str) -> tuple[Column, Column]:
    """Split `60% / 40%` into (0.6, 0.4). Both are null if either is not numeric."""
    parts = split(delete_text(column, "%"), "/", 2)
    first, second = (
        parse_amount(strip(get(parts, i)), signed=True) / 100 for i in (0, 1)
    )
    return when(second.isNotNull(), first), when(first.isNotNull(), second)


def parse_dimensions(column: Column | str) -> tuple[Column, Column, Column]:
    """Parse `25 x 120 feet` into (frontage, depth, unit).

    The unit defaults to feet. Metres are converted to feet, and zeros become null.
    """
    pattern = rf" *({DECIMAL_PATTERN}) *x *({DECIMAL_PATTERN}) *+(feet|metres|acres)? *"
    frontage, depth, unit = (
        _extract_full_match(column, pattern, group) for group in (1, 2, 3)
    )
    scale = when(unit == "metres", FEET_PER_METRE).otherwise(1.0)
    return (
        zero_to_null(frontage.try_cast("double")) * scale,
        zero_to_null(depth.try_cast("double")) * scale,
        when(frontage != "", coalesce(empty_to_null(unit), lit("feet"))),
    )


def parse_room_area(column: Column) -> Column:
    """Compute the area from a room size such as `10 × 12.5 ft`."""
    size = regexp_replace(column, r"(?U)ft|\s", "")
    pattern = f"({DECIMAL_PATTERN})×({DECIMAL_PATTERN})"
    return _extract_full_match(size, pattern, 1).try_cast(
        "double"
    ) * _extract_full_match(size, pattern, 2).try_cast("double")


def parse_iso_date(column: Column | str) -> Column:
    return _extract_full_match(column, r"(?!0000)(\d{4}-\d\d?-\d\d?)").try_cast("date")


def parse_date(column: Column | str) -> Column:
    """Parse a date formatted as `3/14/2020`, `Mar 14, 2020` or `2020-03-14`."""
    text = strip(column)
    month = array_position(lit(list(MONTHS)), lower(substring(text, 1, 3))).cast(
        "string"
    )
    iso_replacement = concat(lit("$2-"), month, lit("-$1"))
    text = regexp_replace(
        text, lit(r"\A[A-Za-z]{3} (\d\d?), (\d{4})\z"), iso_replacement
    )
    return parse_iso_date(
        regexp_replace(text, r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2")
    )


def parse_epoch(column: Column | str) -> Column:
    """Convert Unix epoch seconds to a timestamp. NaN and values outside years 1 to 9999 become null."""
    seconds = as_column(column)
    in_range = (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND)
    return when(in_range, timestamp_micros(rint(seconds * 1e6).cast("long")))


def split_code(column: Column | str) -> tuple[Column, Column]:
    """Split a code such as `AB/C 2. 31012` or `HB417` into (prefix, digits).

    The prefix is everything up to the last space, or the leading letters if there is no space. An
    empty prefix becomes null, while the digits may be an empty string.
    """
    pattern = r"(?s)\A(.* |[A-Za-z]*)(\d*)"
    prefix, digits = (regexp_extract(column, pattern, group) for group in (1, 2))
    return empty_to_null(strip(prefix)), digits


def split_letter_number(column: Column | str) -> tuple[Column, Column]:
    """Split `C85` into (`C`, 85). The number is null if the remainder is not all digits, as in `C23 C25`."""
    letter_pattern = r"[\p{L}\p{N}]"
    return (
        empty_to_null(regexp_extract(column, rf"\A({letter_pattern})", 1)),
        _extract_full_match(column, rf"{letter_pattern}(\d+)").try_cast("int"),
    )


def extract_title(column: Column | str) -> Column:
    """Extract the honorific from `Surname, Mrs. Given`: the last word that follows `, ` and ends in a period."""
    return empty_to_null(regexp_extract(column, r"(?sU)\A.*, (\w+\.)", 1))


def extract_address_field(column: Column | str, position: int) -> Column:
    """Return the trimmed field at 1-based `position` of a comma-separated address, or null if empty."""
    return empty_to_null(strip(get(split(column, ","), position - 1)))


def extract_place_name(column: Column | str) -> Column:
    """Return the address up to its first comma, with parentheses removed."""
    return delete_chars(substring_index(column, ",", 1), "()")
