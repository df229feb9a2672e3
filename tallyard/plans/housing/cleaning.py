"""Parse and clean raw listings and area demographics into typed columns.

A listing is one scrape of a home, identified by `LISTING_KEY`. Transformations named `with_...` add
or replace columns and preserve all others, so they can be chained.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    try_divide,
    when,
)

from tallyard.functions.numeric import to_indicator, zero_to_null, null_where
from tallyard.functions.parsing import (
    parse_amount,
    parse_count,
    parse_date,
    parse_dimensions,
    parse_iso_date,
    split_percentages,
    split_plus,
)
from tallyard.functions.text import delete_text, strip
from tallyard.operators.joins import left_join_distinct, join_lookup
from tallyard.operators.repair import (
    ValueMaps,
    validate_patches,
    compute_upper_outlier_limit,
    apply_patches,
    overwrite_if_known,
    repair_by_group_mode,
)
from tallyard.plans.housing.intake import PLACE_FIELDS, listing_places
from tallyard.runtime import materialize, stage, work_folder
from tallyard.sources.stored import write_tables
from tallyard.sources.tables import read_table

LISTING_KEY = ("mls_num", "date_scraped")
CLEAN_NUMERIC_COLUMNS = (
    "beds",
    "beds_other",
    "baths",
    "parking",
    "garage_spaces",
    "taxes",
    "sqft_range",
    "age",
    "n_rooms",
    "sqft_calc",
)
CLEAN_CATEGORICAL_COLUMNS = ("home_type", "levels", "heat_type", "heating_fuel")
CLEAN_FLAG_COLUMNS = ("fireplace", "central_vac")
CLEAN_COLUMNS = (
    *LISTING_KEY,
    "city",
    "list_price",
    "sold_price",
    *CLEAN_NUMERIC_COLUMNS,
    *CLEAN_CATEGORICAL_COLUMNS,
    *CLEAN_FLAG_COLUMNS,
)
CORRECTABLE_COLUMNS = (
    "beds",
    "beds_other",
    "baths",
    "garage_spaces",
    "taxes",
    "lot_size",
)
AREA_AMOUNT_COLUMNS = (
    "median_age",
    "median_income",
    "pop_density",
    "total_owners",
    "total_renters",
    "total_pop",
)
AREA_NUMERIC_COLUMNS = (
    *AREA_AMOUNT_COLUMNS,
    "owner_percentage",
    "renter_percentage",
    "region_area",
)

# Sales at or above this price are outliers, and taxes outside this exclusive range are data entry errors.
PRICE_CEILING = 6_500_000
VALID_TAX_RANGE = (100, 100_000)
# Sold homes stay listed for six months, so a missing sale date is imputed as the midpoint of that period.
TYPICAL_DAYS_LISTED = 91
OUTBREAK_DATE = datetime.date(2020, 1, 25)


def read_value_maps(spark: SparkSession, data_dir: str) -> ValueMaps:
    return ValueMaps(read_table(spark, data_dir, "value_maps"))


def read_listing_columns(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    """Compute `columns` for each raw listing, before deduplicating to avoid shuffling long strings."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return (
        read_table(spark, data_dir, "listings")
        .select(*LISTING_KEY, *aliased_cols)
        .distinct()
    )


def _nullify_invalid_taxes(taxes: Column) -> Column:
    return when((taxes > VALID_TAX_RANGE[0]) & (taxes < VALID_TAX_RANGE[1]), taxes)


def parse_listing_fields(raw_df: DataFrame, value_maps: ValueMaps) -> DataFrame:
    """Parse each row's scraped strings into numbers, recoded categories and flags."""
    label_cols = ("sqft_range", "age")
    error_to_null = {
        c: nullif(c, lit("Error"))
        for c in (*label_cols, *CLEAN_CATEGORICAL_COLUMNS, "garage_spaces")
    }
    beds, beds_other = split_plus("beds")
    parsed_df = raw_df.withColumns(error_to_null).withColumns(
        {
            "list_price": parse_amount("list_price"),
            "sold_price": parse_amount("sold_price"),
            "beds": beds,
            "beds_other": beds_other,
            "baths": parse_count("baths"),
            "parking": when(col("parking") == "no", 0).otherwise(
                parse_count("parking")
            ),
            "garage_spaces": parse_count(coalesce("garage_spaces", lit("0"))),
            "taxes": _nullify_invalid_taxes(parse_amount("taxes")),
            "n_rooms": zero_to_null("n_rooms"),
            "sqft_calc": zero_to_null("sqft_calc"),
            **{name: to_indicator(col(name) == "Yes") for name in CLEAN_FLAG_COLUMNS},
        }
    )
    for column in label_cols:
        parsed_df = value_maps.label_to_number(parsed_df, column)
    for column in CLEAN_CATEGORICAL_COLUMNS:
        parsed_df = value_maps.recode(parsed_df, column)
    return parsed_df


def clean_listings(
    raw_df: DataFrame,
    value_maps: ValueMaps,
    columns: Sequence[str] = CLEAN_COLUMNS,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `LISTING_KEY` and `columns` for each listing with a valid sale price.

    Rows that share a `LISTING_KEY` are assumed to be exact duplicates. `columns` may include parsed
    columns and any `derived_cols` computed from them. Deduplication runs last to avoid shuffling
    outliers and strings that are only needed as inputs.
    """
    valid_df = parse_listing_fields(raw_df, value_maps).filter(
        col("sold_price") < PRICE_CEILING
    )
    return (
        valid_df.withColumns(dict(derived_cols or {}))
        .select(*dict.fromkeys([*LISTING_KEY, *columns]))
        .distinct()
    )


def read_clean_listings(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CLEAN_COLUMNS,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    return clean_listings(
        read_table(spark, data_dir, "listings"),
        read_value_maps(spark, data_dir),
        columns,
        derived_cols,
    )


def parse_lot_columns() -> dict[str, Column]:
    """Parse the raw `lot_size` into frontage, depth, unit and area. The area replaces `lot_size`."""
    frontage, depth, unit = parse_dimensions("lot_size")
    return {
        "lot_front": frontage,
        "lot_depth": depth,
        "lot_unit": unit,
        "lot_size": frontage * depth,
    }


def parse_area_values(raw_df: DataFrame) -> DataFrame:
    """Parse the scraped sale date and area demographics into a date and `AREA_NUMERIC_COLUMNS`."""
    owner_pct, renter_pct = split_percentages("owner_renter_divide")
    parsed_df = raw_df.withColumns(
        {
            "sold_date": parse_date(delete_text("sold_date", "SOLD")),
            **{
                name: parse_amount(strip(name), signed=True)
                for name in AREA_AMOUNT_COLUMNS
            },
            "owner_percentage": owner_pct,
            "renter_percentage": renter_pct,
        }
    )
    return parsed_df.withColumn("region_area", try_divide("total_pop", "pop_density"))


def with_sale_dates(listings: DataFrame) -> DataFrame:
    """Impute a missing `sold_date`, flag it with `is_estimated`, and add `days_since_outbreak`."""
    estimated_date = date_sub(parse_iso_date("date_scraped"), TYPICAL_DAYS_LISTED)
    sold_date = coalesce("sold_date", estimated_date)
    return listings.withColumns(
        {
            "sold_date": sold_date,
            "is_estimated": isnull("sold_date"),
            "days_since_outbreak": datediff(sold_date, lit(OUTBREAK_DATE)),
        }
    )


def with_corrections(listings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply manual corrections to `CORRECTABLE_COLUMNS`, then nullify taxes outside `VALID_TAX_RANGE`."""
    patches = corrections.withColumn("mls_num", trim("mls_num"))
    patched_df = apply_patches(
        listings, patches, "mls_num", CORRECTABLE_COLUMNS, "correction_id"
    )
    return patched_df.withColumn("taxes", _nullify_invalid_taxes(col("taxes")))


def nullify_floor_area_outliers(listings: DataFrame) -> DataFrame:
    """Set `sqft_calc` to null where it exceeds `upper_limit`, and flag those rows with `is_outlier`."""
    upper_limit = lit(compute_upper_outlier_limit(listings, "sqft_calc")).cast("double")
    is_outlier = coalesce(col("sqft_calc") > upper_limit, lit(False))
    valid_sqft = null_where("sqft_calc", is_outlier)
    return listings.withColumns(
        {"sqft_calc": valid_sqft, "is_outlier": is_outlier, "upper_limit": upper_limit}
    )


def with_geocoded_fields(listings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Left join the geocoded `PLACE_FIELDS`, which are null for listings with no geocoder match."""
    return join_lookup(
        listings, listing_places(geocodes).select("mls_num", *PLACE_FIELDS), ["mls_num"]
    )


def with_repaired_districts(listings: DataFrame, value_maps: ValueMaps) -> DataFrame:
    """Repair `district`, keep the original as `raw_district`, and drop listings with no resolved district.

    The geocoder can put values in the wrong field or return boroughs, which are too coarse to use as
    districts. The repair depends only on `PLACE_FIELDS`, so it runs on the distinct places, weighted
    by listing count.
    """
    listings = listings.withColumn("place", struct(*PLACE_FIELDS))
    places = materialize(
        listings.groupBy("place").count().select("place", "place.*", "count")
    )

    def flag_vague_districts(df: DataFrame) -> DataFrame:
        return value_maps.with_entry(
            df.drop("vague"), "vague", "district", "district_vague"
        )

    places = value_maps.recode(places, "district", "district_alias")
    for field in ("neighborhood", "area"):
        known_districts = flag_vague_districts(places).filter("vague is null")
        places = overwrite_if_known(places, field, "district", known_districts)
    places = value_maps.recode(
        places, "district", "neighborhood_district", key="neighborhood"
    )
    places = flag_vague_districts(places).withColumn(
        "district", coalesce("vague.value", "district")
    )
    places = repair_by_group_mode(
        materialize(flag_vague_districts(places)),
        "district",
        "neighborhood",
        isnotnull("vague"),
        "count",
    )

    district_lookup = places.filter("district is not null").select("place", "district")
    renamed_df = listings.withColumnRenamed("district", "raw_district")
    return join_lookup(renamed_df, district_lookup, ["place"], "inner").drop("place")


def listing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated listings without price outliers, parsed into numbers, categories and flags."""
    return read_clean_listings(spark, data_dir)


def lot_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's lot frontage, depth, unit and area, with metres converted to feet."""
    return read_listing_columns(spark, data_dir, parse_lot_columns())


def demographics_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the demographics records and parse their sale dates, amounts and percentages."""
    parsed_df = parse_area_values(
        read_table(spark, data_dir, "demographics").distinct()
    )
    return parsed_df.select("mls_num", "sold_date", *AREA_NUMERIC_COLUMNS)


def listing_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's sale date per distinct demographics record, imputed where missing."""
    listings = read_clean_listings(spark, data_dir, LISTING_KEY)
    joined_df = left_join_distinct(
        listings, read_table(spark, data_dir, "demographics"), ["mls_num"]
    )
    sale_dates = with_sale_dates(parse_area_values(joined_df))
    return sale_dates.select(
        *LISTING_KEY, "sold_date", "is_estimated", "days_since_outbreak"
    )


def listing_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return `CORRECTABLE_COLUMNS` after manual corrections, and write rejected ones to `set_aside`."""
    corrections = read_table(spark, data_dir, "corrections")
    rejected_df = validate_patches(corrections, CORRECTABLE_COLUMNS).filter(
        "reason is not null"
    )
    write_tables(
        output or work_folder(spark, "corrections"), {"set_aside": rejected_df}
    )
    listings = read_clean_listings(
        spark, data_dir, CORRECTABLE_COLUMNS, parse_lot_columns()
    )
    return with_corrections(materialize(listings), corrections)


def floor_area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's summed floor area, nullifying outliers caused by mistyped room sizes."""
    return nullify_floor_area_outliers(
        materialize(read_clean_listings(spark, data_dir, ["sqft_calc"]))
    )


def district_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with a resolved district, along with the original geocoded value."""
    value_maps = read_value_maps(spark, data_dir)
    listings = clean_listings(
        read_table(spark, data_dir, "listings"), value_maps, LISTING_KEY
    )
    repaired_df = with_repaired_districts(
        stage(with_geocoded_fields(listings, read_table(spark, data_dir, "geocodes"))),
        value_maps,
    )
    return repaired_df.select(*LISTING_KEY, "neighborhood", "raw_district", "district")
