"""Helpers for running vectorized text processing on executors in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyard.functions.numeric import as_column

# Vectorized code uses tens of bytes of memory per byte of text, so slices are far smaller than Spark's batches.
SLICE_BYTES = 2**20


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str = "text",
    n_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `n_bytes` of text each. Longer texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[text_col]).to_numpy().astype(np.int64)
        slice_ids = (lengths.cumsum() - lengths) // n_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF. Null texts are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in slice_batches([batch], "0")]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in filters on its result.
    return apply_in_slices.asNondeterministic()(text_or_empty(text), *extra_cols)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
