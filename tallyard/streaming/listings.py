"""Streaming ingestion and price prediction for listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyard.ml.training import ModelSet, repartition_for_training
from tallyard.operators.ordering import top_n_per_group
from tallyard.operators.repair import ValueMaps
from tallyard.plans.housing.cleaning import (
    LISTING_KEY,
    clean_listings,
    parse_listing_fields,
)
from tallyard.plans.housing.extraction import extract_listings
from tallyard.plans.housing.models import price_learners
from tallyard.plans.housing.preparation import PRICE, with_split
from tallyard.runtime import materialize
from tallyard.sources.merging import MergedTable, append_new, known_keys
from tallyard.sources.stored import StoredTable
from tallyard.sources.tables import LISTING_COLUMNS
from tallyard.streaming.batches import drain

SCORING_FAMILIES = ("huber", "forest")


def _get_latest_records(records: DataFrame) -> DataFrame:
    newest_first = [
        desc_nulls_last(name) for name in ("date_scraped", "fetched_at", "page_id")
    ]
    return top_n_per_group(records, ["mls_num"], newest_first)


def ingest_listing_pages(
    crawl: DataFrame, seed_df: DataFrame, output: str
) -> DataFrame:
    """Upsert a stream of crawled pages into `<output>/listings`, keeping the latest record per `mls_num`.

    A new table is seeded with the raw listings in `seed_df`, which get a null `page_id` and are superseded
    by a page from the same day. Invalid listing pages are quarantined in `<output>/set_aside` with a reason.
    """
    stored_table = StoredTable(crawl.sparkSession, f"{output}/listings")
    quarantine_table = StoredTable(crawl.sparkSession, f"{output}/set_aside")
    merged_table = MergedTable(stored_table, _get_latest_records)
    if not stored_table.exists():
        null_page_exprs = [
            "bigint(null) as page_id",
            "cast(null as timestamp_ntz) as fetched_at",
        ]
        merged_table.upsert(seed_df.selectExpr(*LISTING_COLUMNS, *null_page_exprs))

    def ingest_batch(batch_df: DataFrame) -> None:
        reject_reason = coalesce("reason", when(isnull("mls_num"), "no listing number"))
        record_cols = [*LISTING_COLUMNS, "page_id", "fetched_at"]
        parsed_df = materialize(
            extract_listings(batch_df).select(
                *record_cols, reject_reason.alias("reason")
            )
        )
        no_html_df = batch_df.filter("page_kind = 'listing' and html is null")
        invalid_df = parsed_df.filter("reason is not null").select("page_id", "reason")
        append_new(
            quarantine_table,
            invalid_df.union(no_html_df.selectExpr("page_id", "'no content'")),
            ["page_id"],
        )
        merged_table.upsert(parsed_df.filter("reason is null").select(record_cols))

    drain(crawl, ingest_batch, f"{output}/listings_progress")
    return merged_table.read().select(*LISTING_COLUMNS, "page_id")


def fit_price_models(history_df: DataFrame, value_maps: ValueMaps, output: str) -> None:
    """Fit and save the price models on the training split of the raw listings, unless already saved."""
    spark = history_df.sparkSession
    if ModelSet.is_saved(spark, f"{output}/models"):
        return
    listings_df = with_split(
        clean_listings(history_df, value_maps, [PRICE.target, *PRICE.roles.columns()])
    )
    train_df = repartition_for_training(
        listings_df.filter("split = 'train'"), PRICE.row_id
    )
    StoredTable(spark, f"{output}/training_keys").replace(
        train_df.select(*LISTING_KEY).orderBy("date_scraped", "mls_num")
    )
    ModelSet.fit(PRICE, train_df, price_learners(*SCORING_FAMILIES)).save(
        spark, f"{output}/models"
    )


def score_listings(
    listings: DataFrame, value_maps: ValueMaps, output: str
) -> DataFrame:
    """Predict prices for a stream of raw listings with the models `fit_price_models` saved under `output`.

    Each listing is appended to `<output>/predictions` exactly once, regardless of its recorded price.
    """
    spark = listings.sparkSession
    models = ModelSet.load(spark, f"{output}/models")
    train_keys_df = StoredTable(spark, f"{output}/training_keys").read()
    predictions_table = StoredTable(spark, f"{output}/predictions")

    def score_batch(batch_df: DataFrame) -> None:
        parsed_df = parse_listing_fields(batch_df, value_maps).select(
            *LISTING_KEY, "sold_price", *PRICE.roles.columns()
        )
        parsed_df = materialize(parsed_df.distinct())
        in_train_df = known_keys(
            train_keys_df, parsed_df, LISTING_KEY, "date_scraped"
        ).withColumn("trained", lit(True))
        scored_df = models.predict(
            parsed_df.join(in_train_df, list(LISTING_KEY), "left")
        ).select(
            *LISTING_KEY,
            "sold_price",
            isnotnull("trained").alias("was_trained_on"),
            *[f"pred_{name}" for name in models.models],
        )
        append_new(predictions_table, scored_df, LISTING_KEY, cluster_by="date_scraped")

    drain(listings, score_batch, f"{output}/predictions_progress")
    return predictions_table.read()
