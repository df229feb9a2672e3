"""Exploratory analysis of cleaned listings: missing values, price distributions and list price error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lower

from tallyard.functions.numeric import clip_lower
from tallyard.ml.metrics import regression_report, residual_profile
from tallyard.operators.distributions import (
    box_stats,
    density,
    pair_histogram,
    pair_histograms,
)
from tallyard.operators.joins import join_lookup
from tallyard.operators.quantiles import group_medians
from tallyard.operators.repair import impute_group_median
from tallyard.operators.statistics import (
    correlation_matrix,
    missingness_effect,
    trend_lines,
)
from tallyard.operators.summaries import column_profile, null_profile, value_counts
from tallyard.plans.housing import cleaning
from tallyard.plans.housing.cleaning import (
    CLEAN_NUMERIC_COLUMNS,
    LISTING_KEY,
    read_clean_listings,
)
from tallyard.plans.housing.features import (
    MODEL_NUMBERS,
    ROOM_INPUTS,
    ROOM_TEXTS,
    read_featured_listings,
    read_locations,
    with_room_features,
)
from tallyard.runtime import materialize, stage, work_folder
from tallyard.sources.stored import write_tables
from tallyard.sources.tables import read_table

SPARSE_COLUMNS = ("sqft_range", "taxes", "subway_dist")
TREND_PREDICTORS = tuple(name for name in CLEAN_NUMERIC_COLUMNS if name != "beds_other")
# Lots of at least this many square feet would compress all others into one histogram bin.
LARGE_LOT_THRESHOLD = 15_000


def listing_exploration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test whether sale prices differ for homes with a missing floor area, taxes or subway distance.

    If so, the values are not missing completely at random and should be imputed from similar homes.
    Also writes `missing_counts`, `log_price_densities` for the missing and present groups of each
    test, `trend_lines` and `price_by_garage`.
    """
    distances = read_locations(spark, data_dir).select("mls_num", "subway_dist")
    listings = stage(
        join_lookup(read_clean_listings(spark, data_dir), distances, ["mls_num"])
    )

    missingness_df = listings.unpivot(
        "sold_price", list(SPARSE_COLUMNS), "column_name", "cell"
    ).selectExpr(
        "column_name",
        "if(cell is null, 'missing', 'present') side",
        "ln(sold_price) log_price",
    )
    densities = density(missingness_df, "log_price", ["column_name", "side"])
    write_tables(
        output or work_folder(spark, "listing-exploration"),
        {
            "missing_counts": null_profile(listings),
            "log_price_densities": densities.withColumnRenamed("x", "log_price"),
            "trend_lines": trend_lines(
                listings,
                ["list_price", *CLEAN_NUMERIC_COLUMNS, "subway_dist"],
                "sold_price",
            ),
            "price_by_garage": box_stats(listings, "sold_price", ["garage_spaces"]),
        },
    )
    return missingness_effect(listings, SPARSE_COLUMNS, "sold_price")


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cleaned column: null and distinct counts, plus mean, median and max if numeric."""
    return column_profile(cleaning.listing_clean(spark, data_dir))


def listing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categorical, basement and exterior values, as a basis for lookup tables and flags."""
    columns = [*cleaning.CLEAN_CATEGORICAL_COLUMNS, "basement_details", "exterior_type"]
    counts = value_counts(read_clean_listings(spark, data_dir, columns), columns)
    return counts.withColumnRenamed("n", "n_listings")


def floor_area_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the listed, summed and estimated floor areas to validate the estimate."""
    listings = read_clean_listings(
        spark, data_dir, [*ROOM_INPUTS, *ROOM_TEXTS, "sqft_range"]
    ).drop(*LISTING_KEY)
    listings = with_room_features(
        cleaning.nullify_floor_area_outliers(materialize(listings))
    )
    return correlation_matrix(listings, ["sqft_range", "sqft_calc", "sqft_estimated"])


def station_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, taxes and walking distances by district and nearest subway station.

    Missing taxes are first imputed with the district median.
    """
    value_maps = cleaning.read_value_maps(spark, data_dir)
    listings = cleaning.clean_listings(
        read_table(spark, data_dir, "listings"), value_maps, ["sold_price", "taxes"]
    )
    geocoded_df = stage(
        join_lookup(
            listings, read_locations(spark, data_dir), ["mls_num"], "inner"
        ).drop(*LISTING_KEY)
    )
    station_listings = cleaning.with_repaired_districts(geocoded_df, value_maps).filter(
        "subway_name is not null"
    )

    group_cols = ["district", "subway_name"]
    station_listings = stage(
        station_listings.select(*group_cols, "subway_dist", "sold_price", "taxes")
    )
    summary = (
        impute_group_median(station_listings, "taxes", ["district"], "filled_taxes")
        .groupBy(group_cols)
        .agg(
            count("*").alias("n_listings"),
            (count("filled_taxes") - count("taxes")).alias("n_imputed"),
            avg("subway_dist").alias("mean_dist"),
            avg("sold_price").alias("mean_price"),
            avg("filled_taxes").alias("mean_taxes"),
        )
    )
    return summary.join(
        group_medians(station_listings, "sold_price", group_cols, "median_price"),
        group_cols,
    ).select(
        *group_cols,
        "n_listings",
        "n_imputed",
        "mean_dist",
        "mean_price",
        "median_price",
        "mean_taxes",
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale price quartiles, whiskers and outliers by number of garage spaces."""
    listings = read_clean_listings(spark, data_dir, ["sold_price", "garage_spaces"])
    return box_stats(listings, "sold_price", ["garage_spaces"]).withColumnRenamed(
        "n", "n_listings"
    )


def price_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate least-squares regression of sale price on each numeric predictor."""
    listings = read_clean_listings(spark, data_dir, ["sold_price", *TREND_PREDICTORS])
    return trend_lines(listings, TREND_PREDICTORS, "sold_price").withColumnRenamed(
        "n", "n_listings"
    )


def price_lot_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of sale price against lot size for each home type."""
    listings = read_clean_listings(
        spark,
        data_dir,
        ["sold_price", "home_type", "lot_size"],
        cleaning.parse_lot_columns(),
    )
    filtered_df = listings.filter(col("lot_size") < LARGE_LOT_THRESHOLD).fillna(
        {"home_type": "None"}
    )
    counts = pair_histogram(filtered_df, "sold_price", "lot_size", ["home_type"])
    return counts.toDF("home_type", "price_bin", "lot_bin", "n_listings")


def listing_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 joint histogram for each pair of numeric features."""
    counts = pair_histograms(
        read_featured_listings(spark, data_dir), [*MODEL_NUMBERS, "days_since_outbreak"]
    )
    return counts.withColumnRenamed("n", "n_listings")


def rental_exploration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the fully cleaned rental listings with beds per unit, taxes per unit and taxes per bed.

    Also writes the joint histograms `price_by_taxes_per_unit` and `price_by_taxes`.
    """
    rentals = read_featured_listings(spark, data_dir).filter(
        "desc_rental_property = 1 and not rental_beds_per_unit <=> 0"
    )
    beds_per_unit = clip_lower(col("rental_beds_per_unit"), 1)
    rentals = rentals.select(
        *LISTING_KEY,
        "sold_price",
        "district",
        lower("description").alias("description"),
        *[
            col(name).cast("double")
            for name in ("beds", "beds_other", "baths", "taxes")
        ],
        "sqft_estimated",
        "mean_room_size",
        col("rental_taxes_per_unit").alias("taxes_per_unit"),
        col("rental_taxes_per_bed").alias("taxes_per_bed"),
        beds_per_unit.alias("beds_per_unit"),
        (col("taxes") * beds_per_unit).alias("unit_bed_taxes"),
    )
    rentals = stage(rentals)
    histograms = {
        f"price_by_{name}": pair_histogram(rentals, "sold_price", name).toDF(
            "price_bin", f"{name}_bin", "n_listings"
        )
        for name in ("taxes_per_unit", "taxes")
    }
    write_tables(output or work_folder(spark, "rental-exploration"), histograms)
    return rentals


def _read_list_and_sold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_clean_listings(
        spark, data_dir, ["city", "sold_price", "list_price"]
    )
    return materialize(listings.filter("list_price is not null").drop(*LISTING_KEY))


def price_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the list price and a global mean baseline as predictors of sale price in each city."""
    prices = _read_list_and_sold_prices(spark, data_dir)
    prices = prices.withColumn("mean", prices.agg(avg("sold_price")).scalar())
    predictions = prices.unpivot(
        ["city", "sold_price"], ["list_price", "mean"], "predictor", "guess"
    )
    report = regression_report(
        predictions, "sold_price", "guess", ["city", "predictor"]
    )
    return report.withColumnRenamed("n", "n_listings")


def price_residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize list price residuals by sale price decile to show overpricing and underpricing."""
    profile = residual_profile(
        _read_list_and_sold_prices(spark, data_dir), "sold_price", "list_price"
    )
    return profile.withColumnsRenamed(
        {
            "bin": "price_bin",
            "n": "n_listings",
            "min_actual": "min_price",
            "max_actual": "max_price",
        }
    )
