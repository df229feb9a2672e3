"""Shared helpers for crawl jobs: HTML parsing and deduplication of repeated fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from tallyard.functions.html import Page, parse_html
from tallyard.operators.ordering import top_n_per_group
from tallyard.runtime import repartition_small_scan
from tallyard.sources.tables import read_table

# Selectors for the rows that `parse_pages` returns.
PAGE = Page()

ELEMENT_COLUMNS = (
    "node_id",
    "parent_id",
    "last_descendant_id",
    "tag",
    "attrs",
    "nth_child",
    "nth_of_type",
)


def read_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "crawl_pages"))


def parse_pages(crawl: DataFrame, page_kind: str) -> DataFrame:
    """Filter to fetches of `page_kind` with non-null `html` and parse it for the `PAGE` selectors."""
    fetches = crawl.filter((col("page_kind") == page_kind) & col("html").isNotNull())
    return _with_parsed_html(fetches)


def _with_parsed_html(crawl: DataFrame) -> DataFrame:
    return (
        crawl.withColumn("page", parse_html("html"))
        .select("*", "page.*")
        .drop("html", "page")
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL. Call this after extraction to avoid shuffling HTML."""
    return top_n_per_group(fetches, ["url"], [desc("fetched_at"), desc("page_id")])


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page into one row per HTML element, so data can be extracted with plain queries."""
    pages = _with_parsed_html(read_crawl(spark, data_dir))
    return pages.select(
        "page_id", "texts", explode("elements").alias("element")
    ).select(
        "page_id",
        *[f"element.{name}" for name in ELEMENT_COLUMNS],
        PAGE.first_text(col("element")).alias("first_text"),
    )
