"""Follow the pagination links of crawled reports and extract their HTML tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    get,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from tallyard.functions.html import get_attribute, has_tag_and_class
from tallyard.functions.text import (
    WHITE_SPACE,
    any_of_pattern,
    delete_chars,
    empty_to_null,
    normalize_whitespace,
    strip,
    title_case,
)
from tallyard.operators.chains import follow_chains
from tallyard.operators.joins import join_lookup
from tallyard.plans.crawl.pages import PAGE, get_latest_fetches, parse_pages, read_crawl
from tallyard.runtime import stage, work_folder
from tallyard.sources.stored import StoredTable, write_table_set

# Boilerplate phrases removed from table names because they do not describe the content.
FILLER_PHRASES = ("Table", "Summary Of")
CELL_ORDER = ("table_name", "start_url", "hop", "table_no", "row_no", "col_no")


def extract_report_pages(crawl: DataFrame, with_tables: bool = False) -> DataFrame:
    """Return the latest fetch of each report page, with its `next_href` and optionally its `tables`."""
    next_links = PAGE.all(
        lambda a: has_tag_and_class(a, "a")
        & (get_attribute(PAGE.parent(a), "direction") == "next")
    )
    next_href = get(
        array_compact(transform(next_links, lambda a: get_attribute(a, "href"))), 0
    )
    extracted_cols = [
        next_href.alias("next_href"),
        *([_extract_tables().alias("tables")] if with_tables else []),
    ]
    pages = parse_pages(crawl, "report")
    return stage(
        get_latest_fetches(
            pages.select("page_id", "url", "fetched_at", *extracted_cols)
        )
    )


def _extract_tables() -> Column:
    """Extract the page's tables that have an id, each with its headers and body rows."""

    def get_rows(table: Column, section_tag: str) -> Column:
        sections = PAGE.children(table, section_tag)
        return flatten(
            transform(sections, lambda section: PAGE.children(section, "tr"))
        )

    def extract_cell_text(cell: Column) -> Column:
        header_text = normalize_whitespace(delete_chars(PAGE.text(cell), "\r\n"))
        return when(cell["tag"] == "th", header_text).otherwise(strip(PAGE.text(cell)))

    def extract_cells(row: Column) -> Column:
        return transform(PAGE.children(row, "th", "td"), extract_cell_text)

    def parse_table(table: Column) -> Column:
        header_cells = PAGE.children(get(get_rows(table, "thead"), 0), "th", "td")
        return struct(
            get_attribute(table, "id").alias("table_id"),
            get_attribute(table, "summary").alias("summary"),
            transform(
                header_cells, lambda th: delete_chars(PAGE.text(th), WHITE_SPACE)
            ).alias("head"),
            transform(get_rows(table, "tbody"), extract_cells).alias("rows"),
        )

    tables = PAGE.all(
        lambda element: has_tag_and_class(element, "table")
        & get_attribute(element, "id").isNotNull()
    )
    return transform(tables, parse_table)


def follow_report_links(crawl: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows of `pages` reachable from each report's start page, with `start_url` and `hop`.

    Links resolve against the directory of the report's start URL, not that of the current page. The
    same page can therefore have a different next page in two reports, so nodes are keyed by
    `(folder, url)`.
    """
    base_folder = regexp_extract("url", r"(?s)\A(.*/)?", 1).alias("folder")
    start_pages = crawl.filter("page_kind = 'report' and is_start").select(
        "url", base_folder
    )

    url_segments = split("url", "/")
    ancestor_folders = transform(
        url_segments,
        lambda _, depth: array_join(
            array_append(F.slice(url_segments, 1, depth), ""), "/"
        ),
    )
    candidate_links = pages.select(
        "url", "next_href", explode(ancestor_folders).alias("folder")
    )
    links = join_lookup(
        candidate_links,
        start_pages.select("folder").distinct(),
        ["folder"],
        "left_semi",
    )

    visited_nodes = follow_chains(
        start_pages.selectExpr("url as walk", "struct(folder, url) as node"),
        links.filter("next_href is not null").selectExpr(
            "struct(folder, url) as node",
            "struct(folder, folder || next_href as url) as next",
        ),
    )
    return visited_nodes.selectExpr("walk as start_url", "int(hop)", "node.url").join(
        pages, "url"
    )


def table_name(
    summary: Column | str, filler_phrases: Sequence[str] = FILLER_PHRASES
) -> Column:
    """Title-case a table's summary and remove filler phrases. Return null if the result is empty."""
    pattern = f"(?<![^ ]){any_of_pattern(filler_phrases)}(?![^ ])"
    return empty_to_null(
        normalize_whitespace(
            regexp_replace(title_case(normalize_whitespace(summary)), pattern, "")
        )
    )


def extract_report_cells(crawl: DataFrame) -> DataFrame:
    """Return one row per body cell of every report table. Ragged rows are not padded or truncated."""
    page_key = ["start_url", "hop"]
    tables = follow_report_links(
        crawl, extract_report_pages(crawl, with_tables=True)
    ).select(*page_key, posexplode("tables").alias("index", "table"))
    tables = tables.select(
        *page_key,
        (col("index") + 1).alias("table_no"),
        "table.table_id",
        coalesce(table_name("table.summary"), "table.table_id").alias("table_name"),
        "table.head",
        "table.rows",
    )
    table_cols = [*page_key, "table_no", "table_id", "table_name"]
    return (
        tables.select(*table_cols, "head", posexplode("rows").alias("row", "cells"))
        .select(*table_cols, "head", "row", posexplode("cells").alias("col", "cell"))
        .selectExpr(
            *table_cols,
            "row + 1 row_no",
            "col + 1 col_no",
            "get(head, col) header",
            "cell",
        )
    )


def read_report_tables(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the stored cells of all tables called `name`, distinguished by page and table number."""
    return StoredTable(spark, output).read().filter(col("table_name") == name)


def report_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's pages in pagination order, stopping at a broken link or a cycle."""
    crawl = read_crawl(spark, data_dir)
    return follow_report_links(crawl, extract_report_pages(crawl)).select(
        "start_url", "hop", "url", "page_id"
    )


def report_table_harvest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cells of all report tables to one stored table, overwriting any previous output."""
    cells = extract_report_cells(read_crawl(spark, data_dir))
    return write_table_set(
        cells, output or work_folder(spark, "report-tables"), CELL_ORDER
    )
