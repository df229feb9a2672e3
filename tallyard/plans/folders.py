"""Data profiling for a directory of delimited files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType

from tallyard.operators.joins import union_tables
from tallyard.operators.summaries import null_profile
from tallyard.runtime import create_literal_df
from tallyard.sources.delimited import read_directory

_SCHEMA = "table_name string, column_name string, position int, kind string, n_rows long, n_nulls long"


def describe_folder(
    spark: SparkSession, folder: str, extensions: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Return the inferred kind, row count and null count of every column that `read_directory` loads."""
    profiles = [create_literal_df(spark, [], _SCHEMA)]
    for table_name, df in read_directory(spark, folder, extensions, formats).items():
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        kind = when(col("column_name").isin(numeric_cols), "number").otherwise("text")
        profile = null_profile(df).withColumnRenamed("n_missing", "n_nulls")
        profiles.append(
            profile.withColumns({"table_name": lit(table_name), "kind": kind})
        )
    return union_tables(*profiles)
