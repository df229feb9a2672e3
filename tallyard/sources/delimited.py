"""Readers and writers for CSV and TSV files with a header row."""

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, every
from pyspark.sql.types import StructType

from tallyard.functions.numeric import quoted
from tallyard.runtime import run_concurrently
from tallyard.sources.folders import is_write_complete, list_folder
from tallyard.sources.stored import StoredTable

SEPARATORS = {"csv": ",", "tsv": "\t"}

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NUMBER_PATTERNS = {
    "long": r"\A *[+-]?\d{1,18} *\z",
    "double": r"\A *(NaN|[+-]?(Inf(inity)?|(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?)) *\z",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a delimited file or directory, treating empty fields as null.

    An explicit `schema` is validated against the header. Otherwise types are inferred, which costs
    an extra scan. Large files are split across tasks unless fields contain line breaks, in which case
    each file is read by a single task. If `multiline` is None, a parallel scan detects which applies.
    """
    if multiline is None:
        multiline = not _has_single_line_records(spark, path, sep)
    reader = spark.read.options(**_CSV_OPTIONS, sep=sep, enforceSchema=False)
    # Without schema inference, Spark reads only the header and types every column as string.
    df = reader.schema(schema or reader.csv(path).schema).csv(path, multiLine=multiline)
    return df if schema else _with_inferred_types(df)


def _has_single_line_records(spark: SparkSession, path: str, sep: str) -> bool:
    """Return whether the input can safely be read without multiline mode.

    No line may end inside a quoted field or contain only whitespace, which a line-based read would skip.
    """
    sep, line = re.escape(sep), col("value")
    field_pattern = rf'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^{sep}]*+)'
    is_incomplete = line.contains('"') & ~line.rlike(
        rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"
    )
    return (
        spark.read.text(path)
        .filter(is_incomplete | line.rlike(r"\A[\x00-\x20]+\z"))
        .isEmpty()
    )


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to long or double if it has non-null values and all of them match that type.

    Spark's built-in schema inference would also parse codes such as `12D` or `5F` as numbers.
    """
    columns = [col(quoted(name)) for name in df.columns]
    patterns = list(_NUMBER_PATTERNS.values())
    match_flags = df.agg(
        *[array(*[every(c.rlike(p)) for p in patterns]) for c in columns]
    ).first()
    dtypes = [
        next(itertools.compress(_NUMBER_PATTERNS, flags), "string")
        for flags in match_flags
    ]
    return df.select([column.cast(dtype) for column, dtype in zip(columns, dtypes)])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write `df` to the new directory `path`, in the CSV dialect that `read_delimited` expects."""
    df.write.options(**_CSV_OPTIONS, sep=sep, emptyValue="").csv(path)


def write_predictions(
    df: DataFrame, key_col: str, prediction_col: str, path: str, header: Sequence[str]
) -> str:
    """Write keys and integer predictions as CSV, using the two column names in `header`.

    Each call writes to a new numbered directory under `path` and returns it, so earlier output is preserved.
    """
    output_dir = StoredTable(df.sparkSession, path).next_folder("replace")
    write_delimited(
        df.select(key_col, col(prediction_col).cast("int")).toDF(*header), output_dir
    )
    return output_dir


def read_directory(
    spark: SparkSession,
    path: str,
    extensions: Sequence[str],
    formats: Sequence[str],
    multiline: bool | None = None,
) -> dict[str, DataFrame]:
    """Read each file in `path` into a DataFrame, keyed by the file name up to its first dot.

    `extensions` and `formats` are paired: ("csv", "txt") with ("csv", "tsv") reads `.txt` files as
    tab-separated. Other files and subdirectories are ignored, except that a completed Spark output
    directory is treated as one file. `multiline` is passed to `read_delimited`.
    """
    if len(extensions) != len(formats):
        raise ValueError("give exactly one format per extension")
    if unknown_formats := sorted(set(formats) - set(SEPARATORS)):
        raise ValueError(
            f"unknown formats {unknown_formats}; choose from {sorted(SEPARATORS)}"
        )
    separators = {
        f".{ext.lstrip('.')}": SEPARATORS[fmt] for ext, fmt in zip(extensions, formats)
    }

    files = {}
    for name, is_dir in list_folder(spark, path).items():
        extension = max(
            (ext for ext in separators if name.endswith(ext)), key=len, default=None
        )
        is_hidden = name.startswith((".", "_"))
        if (
            not extension
            or is_hidden
            or (is_dir and not is_write_complete(spark, f"{path}/{name}"))
        ):
            continue
        table_name = name.split(".")[0]
        if table_name in files:
            raise ValueError(
                f"{files[table_name][0]} and {name} would both be the table '{table_name}'"
            )
        files[table_name] = name, separators[extension]

    def load_table(table_name: str) -> DataFrame:
        name, sep = files[table_name]
        glob_escaped_name = re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
        return read_delimited(
            spark, f"{path}/{glob_escaped_name}", sep, multiline=multiline
        )

    return dict(zip(files, run_concurrently(spark, load_table, files)))
