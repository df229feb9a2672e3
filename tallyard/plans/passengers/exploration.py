"""Exploratory analysis of the training set: survival rates, tests, correlations and densities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    substring,
)

from tallyard.functions.numeric import (
    fixed_width_bin,
    to_indicator,
    is_finite,
    zero_to_null,
)
from tallyard.functions.text import empty_to_null
from tallyard.ml.metrics import confusion_matrices
from tallyard.operators.distributions import density
from tallyard.operators.joins import (
    find_duplicate_key_rows,
    split_by_keys,
    union_tables,
)
from tallyard.operators.ordering import with_row_number
from tallyard.operators.statistics import correlation_matrix, missingness_effect
from tallyard.operators.summaries import (
    MAX_LEVELS,
    crosstab,
    one_hot_columns,
    group_summary,
    null_profile,
    rate_with_interval,
)
from tallyard.plans.passengers.features import parsed_fields, read_passengers
from tallyard.runtime import materialize, work_folder
from tallyard.sources.stored import write_tables

FEATURE_GROUPINGS = (
    ("maiden_name",),
    ("deck_letter",),
    ("sex",),
    ("raw_prefix",),
    ("ticket_len",),
    ("first_digit",),
    ("ticket_len", "pclass"),
    ("ticket_len", "first_digit"),
    ("pclass", "first_digit"),
)
RATE_PAIRS = (
    ("deck", "sex"),
    ("deck", "pclass"),
    ("has_cabin", "sex"),
    ("sex", "pclass"),
    ("age_group", "pclass"),
    ("age_group", "sex"),
    ("embarked", "pclass"),
)
TICKET_PAIRS = (
    ("ticket_len", "embarked"),
    ("ticket_len", "pclass"),
    ("first_digit", "pclass"),
)
NUMERIC_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")
AGE_GROUP_YEARS = 20
CHILD_AGE_LIMIT = 13
COMMON_TICKET_LENGTHS = (4, 5, 6, 7)
MIN_DENSITY = 1e-12


def _read_train_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_passengers(spark, data_dir).filter("source_file = 'train'")


def passenger_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute survival rate and mean fare by name, cabin, sex and ticket features and feature pairs.

    Also writes three tables: `missing_counts`, `no_fare` (passengers with a zero fare) and
    `class_counts` (class cross-tabulated against embarkation port and against `has_cabin`).
    """
    train_df = _read_train_passengers(spark, data_dir)
    cabin_flag_df = train_df.withColumn("has_cabin", to_indicator(isnotnull("cabin")))
    write_tables(
        output_dir or work_folder(spark, "passenger-exploration"),
        {
            "missing_counts": null_profile(train_df),
            "no_fare": train_df.filter("fare = 0"),
            "class_counts": crosstab(
                cabin_flag_df, [("pclass", "embarked"), ("pclass", "has_cabin")]
            ),
        },
    )
    aggregations = {
        "n_labelled": count("survived"),
        "survival_rate": avg("survived"),
        "n_fares": count("fare"),
        "mean_fare": avg("fare"),
    }
    summary_df = group_summary(
        train_df.withColumns(parsed_fields()), FEATURE_GROUPINGS, **aggregations
    )
    return summary_df.select(
        "breakdown", array_join("values", ",").alias("level"), *aggregations
    )


def survival_missingness_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the survival rate differs for passengers with a missing age, fare or cabin."""
    train_df = _read_train_passengers(spark, data_dir).withColumn(
        "fare", zero_to_null("fare")
    )
    results_df = missingness_effect(train_df, ["age", "fare", "cabin"], "survived")
    return results_df.withColumnsRenamed(
        {"mean_present": "rate_present", "mean_missing": "rate_missing"}
    )


def passenger_correlations(
    spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Compute pairwise correlations of survival, numeric columns and one-hot class and port."""
    train_df = _read_train_passengers(spark, data_dir)
    numeric_cols = {name: col(name) for name in NUMERIC_COLUMNS}
    return correlation_matrix(
        train_df,
        numeric_cols | one_hot_columns(train_df, ["pclass", "embarked"], max_levels),
    )


def survival_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates with 95% confidence intervals by feature pair, for bar charts."""
    labelled_df = _read_train_passengers(spark, data_dir).filter("survived is not null")
    max_age = lit(labelled_df.agg(F.max("age")).first()[0])
    features_df = labelled_df.withColumns(
        {
            "deck": empty_to_null(substring("cabin", 1, 1)),
            "has_cabin": to_indicator(isnotnull("cabin")),
            "age_group": fixed_width_bin(col("age"), AGE_GROUP_YEARS, max_age),
        }
    )
    return rate_with_interval(features_df, RATE_PAIRS, "survived").selectExpr(
        "breakdown",
        "values[0] as x_value",
        "values[1] as hue_value",
        "n as n_passengers",
        "rate as survival_rate",
        "low as rate_low",
        "high as rate_high",
    )


def ticket_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ticket number length against port and class, and first digit against class."""
    parsed_df = _read_train_passengers(spark, data_dir).withColumns(parsed_fields())
    return crosstab(parsed_df, TICKET_PAIRS).withColumnRenamed("n", "n_passengers")


def ticket_prefix_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw ticket prefixes by passenger count and by survival rate."""
    parsed_df = _read_train_passengers(spark, data_dir).withColumns(parsed_fields())
    ranked_df = (
        parsed_df.filter("raw_prefix is not null")
        .groupBy("raw_prefix")
        .agg(count("*").alias("n_passengers"), avg("survived").alias("survival_rate"))
    )
    for rank_col, metric_col in {
        "count_position": "n_passengers",
        "rate_position": "survival_rate",
    }.items():
        sort_keys = [isnull(metric_col), -col(metric_col), "raw_prefix"]
        ranked_df = with_row_number(materialize(ranked_df), rank_col, sort_keys)
        ranked_df = ranked_df.withColumn(rank_col, col(rank_col).cast("int"))
    return ranked_df


def shared_ticket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers on shared tickets, flagging tickets that appear in both train and test.

    Passengers on the same ticket tend to have the same outcome, so the overlap indicates how much
    leakage there is between the two sets.
    """
    passengers_df = read_passengers(spark, data_dir).select(
        "passenger_id", "source_file", "ticket"
    )
    shared_df = find_duplicate_key_rows(passengers_df, ["ticket"]).select(
        *passengers_df.columns
    )
    tickets_df = passengers_df.groupBy("ticket").agg(
        expr("min(source_file) < max(source_file) as both")
    )
    both_files_df, single_file_df = split_by_keys(
        shared_df, tickets_df.filter(col("both")), ["ticket"]
    )
    return union_tables(
        both_files_df.withColumn("in_both_files", lit(True)),
        single_file_df.withColumn("in_both_files", lit(False)),
    )


def fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of log fare by survival and by class, excluding zero fares."""
    fares_df = _read_train_passengers(spark, data_dir).select(
        "survived", "pclass", log("fare").alias("log")
    )
    unpivoted_df = fares_df.unpivot("log", ["survived", "pclass"], "breakdown", "level")
    return density(unpivoted_df, "log", ["breakdown", "level"]).withColumnRenamed(
        "x", "log_fare"
    )


def ticket_length_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log fare density and survival rate by class for each common ticket number length.

    `point_no` is the point's index on the density curve in `fare` rows, and the passenger class in
    `survival` rows.
    """
    train_df = _read_train_passengers(spark, data_dir).withColumns(parsed_fields())
    train_df = train_df.filter(col("ticket_len").isin(*COMMON_TICKET_LENGTHS))
    train_df = materialize(
        train_df.select("ticket_len", "pclass", "survived", log("fare").alias("log"))
    )

    counts_df = (
        train_df.filter(is_finite("log"))
        .groupBy("ticket_len")
        .agg(count("*").alias("n_passengers"))
    )
    density_df = density(train_df, "log", ["ticket_len"]).join(counts_df, "ticket_len")
    density_df = density_df.selectExpr(
        "'fare' as measure",
        "ticket_len",
        "point_no",
        "n_passengers",
        "x as log_fare",
        f"if(density < {MIN_DENSITY}, 0, density) as density",
    )
    rates_df = rate_with_interval(
        train_df, [("ticket_len", "pclass")], "survived"
    ).selectExpr(
        "'survival' as measure",
        "int(values[0]) as ticket_len",
        "int(values[1]) as point_no",
        "n as n_passengers",
        "rate as survival_rate",
        "low as rate_low",
        "high as rate_high",
    )
    return union_tables(density_df, rates_df)


def survival_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for three rule-based baselines that a model should outperform."""
    is_female = col("sex") == "female"
    baselines = {
        "female": to_indicator(is_female),
        "first_class": to_indicator(col("pclass") == 1),
        "female_or_child": to_indicator(is_female | (col("age") < CHILD_AGE_LIMIT)),
    }
    labelled_df = _read_train_passengers(spark, data_dir).filter("survived in (0, 1)")
    return confusion_matrices(labelled_df, "survived", baselines).withColumnRenamed(
        "n", "n_passengers"
    )
