"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# Fields from the first three detail tables of a listing page, in page order.
LISTING_DETAILS = (
    "mls_num",
    "home_type",
    "levels",
    "sqft_range",
    "taxes",
    "laundry_level",
    "central_vac",
    "fireplace",
    "acreage",
    "lot_size",
    "exterior_type",
    "garage",
    "age",
    "basement_details",
    "driveway",
    "garage_spaces",
    "heat_type",
    "ac_type",
    "heating_fuel",
)
LISTING_FIELDS = (
    "address",
    "list_price",
    "sold_price",
    "beds",
    "baths",
    "parking",
    "description",
)
LISTING_ROOMS = ("sqft_calc", "n_rooms", "room_floors", "room_names")
LISTING_COLUMNS = (
    *LISTING_FIELDS,
    *LISTING_DETAILS,
    "extras",
    *LISTING_ROOMS,
    "city",
    "date_scraped",
    "url",
)

SCHEMAS = {
    "crawl_pages": """page_id long, url string, page_kind string, city string, is_start boolean,
        fetched_at timestamp_ntz, html string""",
    "listings": ", ".join(
        f"{name} {'int' if name in ('sqft_calc', 'n_rooms') else 'string'}"
        for name in LISTING_COLUMNS
    ),
    "demographics": """mls_num string, sold_date string, median_age string, median_income string,
        owner_renter_divide string, pop_density string, total_owners string, hh_size string,
        college_educated string, total_renters string, total_pop string""",
    "geocodes": "mls_num string, place string, latitude double, longitude double",
    "stations": "station_id long, place string, latitude double, longitude double",
    "corrections": """correction_id long, mls_num string, target_column string, fix_kind string,
        new_value double""",
    "description_fixes": "fix_id long, mls_num string, target_column string, fix_kind string, new_value double",
    "value_maps": "map_name string, raw_value string, mapped_value string",
    "passengers": """passenger_id long, source_file string, survived int, pclass int,
        full_name string, sex string, age double, sibsp int, parch int, ticket string, fare double,
        cabin string, embarked string""",
    "feed_posts": """post_id string, channel string, listing string, feed_rank int,
        fetched_at timestamp_ntz, created_utc double, title string, selftext string,
        link_flair_text string""",
    "busy_times": "person_id long, start_min long, end_min long",
    "meeting_requests": """request_id long, host_id long, host_from long, host_to long,
        guest_id long, guest_from long, guest_to long""",
    "weighted_sample": "obs_id long, val double, wgt double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
