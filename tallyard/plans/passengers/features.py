"""Feature engineering for the passenger dataset.

The train and test sets are combined intentionally: a family's ticket may appear in both, and no
feature depends on the label.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    position,
    substring,
    try_add,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tallyard.functions.numeric import to_indicator, nan_to_null, bin_by_thresholds
from tallyard.functions.parsing import extract_title, split_code, split_letter_number
from tallyard.operators.joins import union_tables, with_group_stats
from tallyard.operators.quantiles import column_cuts, quantile_bin
from tallyard.operators.repair import ValueMaps, impute_group_median
from tallyard.runtime import stage, work_folder
from tallyard.sources.delimited import read_delimited
from tallyard.sources.stored import write_tables
from tallyard.sources.tables import SCHEMAS, read_table

# Deck letters, ordinal-encoded by their 1-based position in this string.
DECKS = "ABCDEFGT"
# Exclusive upper bounds on the cabin number for ship areas 1, 2 and 3.
SHIP_AREA_LIMITS = (40, 80, 200)
# Leading digits of a ticket number that are frequent enough to get their own category.
COMMON_FIRST_DIGITS = (1, 2, 3)
QUINTILES = 5

TEXT_FIELDS = (
    "raw_prefix",
    "ticket_prefix",
    "ticket_number",
    "ticket_len",
    "ticket_first",
    "deck_letter",
    "cabin_deck",
    "cabin_number",
    "ship_area",
    "title",
    "maiden_name",
)
FEATURE_COLUMNS = (
    "passenger_id",
    "source_file",
    "survived",
    "pclass",
    "sex",
    "age",
    "embarked",
    "fare",
    "boarded_with_children",
    *TEXT_FIELDS,
    "adjusted_age",
    "age_bin",
    "fare_bin",
    "family_size",
    "is_alone",
    "no_fare",
    "age_fare",
    "fare_class_diff",
)


def _replace_nan_with_null(passengers_df: DataFrame) -> DataFrame:
    return passengers_df.withColumns(
        {"age": nan_to_null("age"), "fare": nan_to_null("fare")}
    )


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace_nan_with_null(read_table(spark, data_dir, "passengers"))


def union_passengers(
    spark: SparkSession,
    train: DataFrame | str,
    test: DataFrame | str,
    multiline: bool | None = None,
) -> DataFrame:
    """Union the train and test inputs, tagging each row with its `source_file`.

    Each input is a DataFrame or a path to CSV files. The test input has no `survived` column.
    `multiline` is passed through to `read_delimited`.
    """
    schema = StructType.fromDDL(SCHEMAS["passengers"])

    def load_split(
        source: DataFrame | str, split_name: str, missing_cols: set[str]
    ) -> DataFrame:
        if isinstance(source, str):
            csv_schema = StructType(
                [field for field in schema if field.name not in missing_cols]
            )
            source = read_delimited(
                spark, source, schema=csv_schema, multiline=multiline
            )
        if "source_file" in source.columns:
            return source
        return source.withColumn("source_file", lit(split_name))

    combined_df = union_tables(
        load_split(train, "train", {"source_file"}),
        load_split(test, "test", {"source_file", "survived"}),
    )
    return _replace_nan_with_null(combined_df.select(*schema.names))


def with_ticket_groups(passengers_df: DataFrame) -> DataFrame:
    """Convert `fare` to a per-person fare, and add `group_size` and `boarded_with_children`.

    The raw fare covers the whole ticket. If passengers on one ticket have conflicting fares, the
    fare from the row with the lowest `passenger_id` is used.
    """
    ticket_stats_df = with_group_stats(
        passengers_df,
        ["ticket"],
        group_size=count("*"),
        ticket_fare=min_by("fare", "passenger_id"),
        most_parch=F.max("parch"),
    )
    is_shared = col("group_size") > 1
    return ticket_stats_df.withColumns(
        {
            "group_size": coalesce("group_size", lit(1)),
            "fare": when(is_shared, expr("ticket_fare / group_size")).otherwise(
                col("fare")
            ),
            "boarded_with_children": to_indicator(is_shared & (col("most_parch") > 1)),
        }
    ).drop("ticket_fare", "most_parch")


def parsed_fields() -> dict[str, Column]:
    """Return expressions for the ticket, cabin, name and family features that need no lookup."""
    prefix, ticket_number = split_code("ticket")
    first_digit = substring(ticket_number, 1, 1).try_cast("int")
    deck, cabin_number = split_letter_number("cabin")
    return {
        "raw_prefix": prefix,
        "ticket_number": ticket_number,
        "ticket_len": length(ticket_number),
        "first_digit": first_digit,
        "ticket_first": when(
            first_digit.isin(*COMMON_FIRST_DIGITS), first_digit
        ).otherwise(0),
        "deck_letter": deck,
        "cabin_deck": coalesce(position(deck, lit(DECKS)), lit(0)),
        "cabin_number": cabin_number,
        "ship_area": bin_by_thresholds(cabin_number, SHIP_AREA_LIMITS),
        "maiden_name": to_indicator(col("full_name").contains("(")),
        "family_size": try_add("sibsp", "parch"),
    }


def with_text_fields(passengers_df: DataFrame, value_maps: ValueMaps) -> DataFrame:
    """Add the `parsed_fields` columns, plus `ticket_prefix` and `title` normalized by `value_maps`."""
    fields = parsed_fields()
    fields |= {
        "ticket_prefix": fields["raw_prefix"],
        "title": extract_title("full_name"),
    }
    recoded_df = value_maps.recode(
        value_maps.recode(passengers_df.withColumns(fields), "ticket_prefix"), "title"
    )
    return recoded_df.fillna({"title": "Other"})


def with_age_fare_bins(passengers_df: DataFrame) -> DataFrame:
    """Add `adjusted_age` (age imputed with the median per title) and quintile bins of it and `fare`."""
    imputed_df = impute_group_median(passengers_df, "age", ["title"], "adjusted_age")
    cut_points = column_cuts(imputed_df, ["adjusted_age", "fare"], QUINTILES)
    return imputed_df.withColumns(
        {
            "age_bin": quantile_bin("adjusted_age", cut_points["adjusted_age"]),
            "fare_bin": quantile_bin("fare", cut_points["fare"]),
        }
    )


def engineer_features(
    spark: SparkSession,
    train: DataFrame | str,
    test: DataFrame | str,
    value_maps: ValueMaps,
    output_dir: str,
) -> DataFrame:
    """Write the `train` and `test` feature tables under `output_dir` and return their union."""
    combined_df = with_text_fields(
        with_ticket_groups(union_passengers(spark, train, test)), value_maps
    )
    combined_df = with_age_fare_bins(
        stage(combined_df.drop("full_name", "ticket", "cabin"))
    )
    features_df = (
        with_group_stats(combined_df, ["source_file", "pclass"], class_fare=avg("fare"))
        .withColumns(
            {
                "is_alone": to_indicator(col("family_size") == 0),
                "no_fare": to_indicator(col("fare") == 0),
                "age_fare": try_divide("fare", "age"),
                "fare_class_diff": expr("fare - class_fare"),
            }
        )
        .select(*FEATURE_COLUMNS)
    )
    tables = {
        "train": features_df.filter("source_file = 'train'"),
        "test": features_df.filter("source_file != 'train'").drop("survived"),
    }
    return union_tables(*write_tables(output_dir, tables).values())


def read_parsed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all passengers with per-person fares and parsed text fields."""
    value_maps = ValueMaps(read_table(spark, data_dir, "value_maps"))
    return with_text_fields(
        with_ticket_groups(read_passengers(spark, data_dir)), value_maps
    )


def shared_ticket_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-person fares and flag ticket groups that travel with children."""
    ticket_groups_df = with_ticket_groups(read_passengers(spark, data_dir))
    return ticket_groups_df.select(
        "passenger_id", "ticket", "group_size", "fare", "boarded_with_children"
    )


def passenger_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tickets, cabins and names into prefix, number, deck, ship area and title."""
    value_maps = ValueMaps(read_table(spark, data_dir, "value_maps"))
    parsed_df = with_text_fields(read_passengers(spark, data_dir), value_maps)
    return parsed_df.select("passenger_id", *TEXT_FIELDS)


def passenger_age_fare_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages by title, then bin age and per-person fare into quintiles."""
    parsed_df = read_parsed_passengers(spark, data_dir).select(
        "passenger_id", "title", "age", "fare"
    )
    binned_df = with_age_fare_bins(stage(parsed_df))
    return binned_df.select(
        "passenger_id", "title", "adjusted_age", "age_bin", "fare", "fare_bin"
    )


def passenger_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all passenger features, write them as `train` and `test` tables, and return the union."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return engineer_features(
        spark,
        passengers_df.filter("source_file = 'train'"),
        passengers_df.filter("source_file != 'train'").drop("survived"),
        ValueMaps(read_table(spark, data_dir, "value_maps")),
        output_dir or work_folder(spark, "passenger-features"),
    )
