"""Extract raw records from crawled housing pages: search results, listings and area pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    flatten,
    format_string,
    get,
    lit,
    rint,
    size,
    transform,
    when,
)

from tallyard.functions.html import get_attribute, has_tag_and_class
from tallyard.functions.numeric import null_where
from tallyard.functions.parsing import parse_room_area
from tallyard.functions.text import delete_chars, delete_text, empty_to_null, strip
from tallyard.operators.chains import follow_chains
from tallyard.plans.crawl.pages import PAGE, get_latest_fetches, parse_pages, read_crawl
from tallyard.runtime import stage
from tallyard.sources.tables import LISTING_DETAILS, LISTING_FIELDS, LISTING_ROOMS

# CSS classes for the next-page link, and for the sale date and demographics on an area page.
NEXT_PAGE_CLASS = "icon-arrow-right-open"
SOLD_DATE_CLASS = "rng-listing-details-main-information-market-estimate"
AREA_MARKERS = {
    "median_age": "rni-median-age",
    "median_income": "rni-estimated-median-income",
    "owner_renter_divide": "rni-estimated-owner-renter-divide",
    "pop_density": "rni-estimated-population-density",
    "total_owners": "rni-estimated-total-home-owners",
    "hh_size": "rni-estimated-average-household-size",
    "college_educated": "rni-educational-attainment",
    "total_renters": "rni-estimated-total-renters",
    "total_pop": "rni-total-number-of-people",
}
AREA_FIELDS = ("sold_date", *AREA_MARKERS)


def discover_listing_urls(
    crawl_df: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Follow each city's search pagination and return distinct (`city`, listing `url`) pairs."""

    def extract_listing_links(results: Column) -> Column:
        # Skip the last child of the results container, which is an advertisement.
        cards = F.filter(
            PAGE.children(results), lambda _, i: i < size(results["child_ids"]) - 1
        )
        links = transform(cards, lambda card: get(PAGE.descendants(card, "a"), 0))
        return array_compact(transform(links, lambda link: get_attribute(link, "href")))

    links = flatten(
        transform(
            PAGE.all(lambda e: has_tag_and_class(e, "loading-data")),
            extract_listing_links,
        )
    )
    next_page = PAGE.first(
        lambda a: has_tag_and_class(a, "a", NEXT_PAGE_CLASS),
        lambda a: get_attribute(a, "href"),
    )
    pages_df = parse_pages(crawl_df, "results").select(
        "page_id", "url", "fetched_at", links.alias("links"), next_page.alias("next")
    )
    pages_df = stage(
        get_latest_fetches(pages_df).selectExpr("url as node", "next", "links")
    )

    start_pages_df = crawl_df.filter(
        "page_kind = 'results' and is_start and city is not null"
    )
    if cities is not None:
        start_pages_df = start_pages_df.filter(col("city").isin(*cities))
    reachable_df = follow_chains(
        start_pages_df.selectExpr("city as walk", "url as node"), pages_df
    )
    return (
        reachable_df.join(pages_df, "node")
        .selectExpr("walk as city", "explode(links) as url")
        .distinct()
    )


def _nth_span_text(css_class: str, position: int = 1) -> Column:
    """Return the text of the first match for `div.<css_class> > span:nth-of-type(<position>)`."""

    def matches_selector(span: Column) -> Column:
        is_nth_span = has_tag_and_class(span, "span") & (
            span["nth_of_type"] == position
        )
        return is_nth_span & has_tag_and_class(PAGE.parent(span), "div", css_class)

    return PAGE.first(matches_selector, PAGE.text)


def _extract_detail_rows(first_table: int, n_tables: int, tag: str) -> Column:
    """Extract the rows of `n_tables` details tables, starting at `first_table` (1-based).

    Each row is an array holding the text of its `tag` elements.
    """

    def get_rows(table: Column) -> Column:
        return F.filter(
            PAGE.descendants(table, "div"),
            lambda d: has_tag_and_class(PAGE.parent(d), "section"),
        )

    tables = F.slice(
        PAGE.all(lambda e: has_tag_and_class(e, "details-table")), first_table, n_tables
    )
    return transform(
        flatten(transform(tables, get_rows)),
        lambda row: transform(PAGE.descendants(row, tag), PAGE.text),
    )


def rollup_rooms(rooms: Column) -> dict[str, Column]:
    """Aggregate an array of [name, floor, size] rooms into total area, count, floors and names.

    A room with a malformed size contributes no area but is still counted.
    """
    total_area = aggregate(
        rooms,
        lit(0.0),
        lambda acc, room: acc + coalesce(parse_room_area(room[2]), lit(0)),
    )

    def concat_field(index: int) -> Column:
        values = transform(rooms, lambda room: room[index])
        return when(size(rooms) > 0, array_join(values, ", "))

    return {
        # Round off floating-point error first, so that exact ties are rounded half to even.
        "sqft_calc": rint(F.round(total_area, 8)).try_cast("int"),
        "n_rooms": size(rooms),
        "room_floors": concat_field(1),
        "room_names": concat_field(0),
    }


def extract_listings(crawl_df: DataFrame) -> DataFrame:
    """Extract one raw record per listing page fetch that has content, including invalid pages.

    In addition to the listing columns, the result has `page_id`, `fetched_at`, `detail_rows`,
    `is_listing` (false for error pages) and the validation failure `reason`, if any. Detail fields
    are identified by position only, so they are all null if the row count is not the expected one.
    """

    def is_address(span: Column) -> Column:
        return has_tag_and_class(span, "span") & array_contains(
            span["attrs"], "itemprop=streetAddress"
        )

    fields = {
        "address": PAGE.first(is_address, PAGE.text),
        "list_price": delete_chars(_nth_span_text("list-price"), "$,"),
        "sold_price": delete_chars(_nth_span_text("sold-price"), "$,"),
        "beds": delete_text(_nth_span_text("beds-baths", 1), " beds"),
        "baths": delete_text(_nth_span_text("beds-baths", 2), " baths"),
        "parking": delete_text(_nth_span_text("beds-baths", 4), " parking"),
        "description": PAGE.first(
            lambda p: has_tag_and_class(p, "p", "description"), PAGE.text
        ),
        "details": _extract_detail_rows(1, 3, "span"),
        "rooms": _extract_detail_rows(4, 1, "span"),
        "extras": get(flatten(_extract_detail_rows(5, 1, "p")), 0),
    }
    raw_df = (
        parse_pages(crawl_df, "listing").withColumns(fields).drop("elements", "texts")
    )

    # Truncate the room list at the first row with fewer than three fields.
    is_incomplete = array_append(
        transform("rooms", lambda spans: size(spans) < 3), True
    )
    rooms = F.slice("rooms", 1, array_position(is_incomplete, True).cast("int") - 1)

    def extract_detail_value(spans: Column) -> Column:
        return null_where(get(spans, 1), get(spans, 1).isin("", "Error"))

    row_count = size("details")
    expected_count = len(LISTING_DETAILS)
    failure_reason = when(col("address").isNull(), "no street address").when(
        row_count != expected_count,
        format_string(f"%d detail rows, not {expected_count}", row_count),
    )
    validated_df = raw_df.withColumns(
        {
            "is_listing": col("address").isNotNull(),
            "detail_rows": row_count,
            "reason": failure_reason,
            "details": when(
                row_count == expected_count, transform("details", extract_detail_value)
            ),
            "rooms": rooms,
        }
    )
    return validated_df.withColumns(
        {
            **{name: empty_to_null(name) for name in (*LISTING_FIELDS, "extras")},
            **{name: get("details", i) for i, name in enumerate(LISTING_DETAILS)},
            **rollup_rooms(col("rooms")),
            "date_scraped": col("fetched_at").cast("date").cast("string"),
        }
    ).drop("details", "rooms")


def extract_area_values(crawl_df: DataFrame) -> DataFrame:
    """Extract the raw sale date and demographics from each area page fetch.

    Fetches that are missing the sale date or the median age are dropped.
    """

    def extract_metric(css_class: str) -> Column:
        text = PAGE.first(
            lambda icon: has_tag_and_class(icon, "i", css_class)
            & has_tag_and_class(PAGE.next_sibling(icon), "div"),
            lambda icon: PAGE.lead_text(PAGE.next_sibling(icon)),
        )
        return strip(delete_text(text, "\r"))

    values = array(
        _nth_span_text(SOLD_DATE_CLASS), *map(extract_metric, AREA_MARKERS.values())
    )
    pages_df = parse_pages(crawl_df, "area").select(
        "page_id",
        "url",
        transform(values, lambda value: empty_to_null(value)).alias("values"),
    )
    field_cols = [get("values", i).alias(name) for i, name in enumerate(AREA_FIELDS)]
    return pages_df.select("page_id", "url", *field_cols).dropna(
        subset=["sold_date", "median_age"]
    )


def listing_url_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect listing URLs from each city's paginated search results."""
    return discover_listing_urls(read_crawl(spark, data_dir))


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_listings(read_crawl(spark, data_dir)).filter("is_listing")


def listing_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the address, prices, counts and description from each listing page's header."""
    return _read_listing_pages(spark, data_dir).select("page_id", *LISTING_FIELDS)


def listing_page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing page's positional detail fields, detail row count and extras."""
    pages_df = _read_listing_pages(spark, data_dir)
    return pages_df.select("page_id", "detail_rows", *LISTING_DETAILS, "extras")


def listing_room_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listing page's room table into floor area, room count, floors and names."""
    return _read_listing_pages(spark, data_dir).select("page_id", *LISTING_ROOMS)


def area_page_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sale date and nine demographic metrics from each valid area page, as strings."""
    return extract_area_values(read_crawl(spark, data_dir))
