"""Test page extraction, pagination and housing ingestion against per-page reference implementations."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.functions.html import decode_attribute, decode_text, parse_batch
from tallyard.plans.crawl import pages, reports
from tallyard.plans.housing import extraction
from tallyard.sources.stored import StoredTable
from tallyard.sources.tables import (
    LISTING_DETAILS,
    LISTING_FIELDS,
    LISTING_ROOMS,
    SCHEMAS,
)
from tests import page_trees
from tests.support import assert_same_rows, get_executed_plan, records, table

# Fragments used to generate synthetic, often malformed HTML.
HTML_FRAGMENTS = (
    "<div>|</div>|<P class='a>b' ID=x>|</p>|<b>|</B >|<br>|</br>|<i/>|<a href=x/>|</a>|<u hidden a=''>"
    '|text| &amp; |1 < 2|<!-- <b> -->|<script>a<b>&lt;</script>|<em t="&quot;"/>'
).split("|")


@pytest.fixture(scope="module")
def crawl(rough_dir):
    return records(rough_dir, "crawl_pages")


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_malformed_html_parsing_matches_standard_parser(html):
    page = parse_batch(["<p>the page before", html]).to_pylist()[1]
    actual = []
    for element in page["elements"]:
        texts = page["texts"][element["text_from"] : element["text_to"]]
        actual.append(
            (*map(element.get, pages.ELEMENT_COLUMNS), "".join(texts[:1]) or None)
        )
    assert actual == page_trees.elements(html)


@pytest.mark.parametrize("tail", ['<a href="x', "<!-- <b>", "</di", "<script><b>"])
def test_parser_handles_truncated_markup(tail):
    elements = parse_batch([f"<p>a{tail}"]).to_pylist()[0]["elements"]
    assert [e["tag"] for e in elements] == ["p"] + ["script"] * ("script" in tail)


@pytest.mark.parametrize(
    "written, meant",
    [
        ("/l?id=1&region=n&section=a&copy=2", "/l?id=1&region=n&section=a&copy=2"),
        ("/l?id=1&amp;copy=2&amp;amp;", "/l?id=1&copy=2&amp;"),
        ("&copy 2020 &copy; &notit; &lt", "© 2020 © &notit; <"),
        ("&#65;&#x42=&#67x", "AB=Cx"),
    ],
)
def test_decodes_character_references_in_attributes(written, meant):
    assert decode_attribute(written) == meant


def test_decodes_character_references_of_any_length():
    assert decode_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_listing_and_report_pagination_follow_links_with_query_strings(spark, tmp_path):
    # Synthetic pages whose query parameters would be decoded as character references in text content.
    base_url = "https://homes.example"
    query = "?p=2&section=a&copy=1"
    results_html = '<loading-data><div><a href="{}/l?id={}&region=n"></a></div><div></div></loading-data>'
    next_link = f'<a class="icon-arrow-right-open" href="{base_url}/s{query}"></a>'
    fetches = [
        (
            f"{base_url}/s",
            "results",
            "bay",
            True,
            results_html.format(base_url, 1) + next_link,
        ),
        (
            f"{base_url}/s{query}",
            "results",
            "bay",
            False,
            results_html.format(base_url, 2),
        ),
        (
            f"{base_url}/r",
            "report",
            None,
            True,
            f'<p direction="next"><a href="r{query}"></a></p>',
        ),
        (f"{base_url}/r{query}", "report", None, False, "<p>The end</p>"),
    ]
    rows = [
        (i, *fetch[:4], datetime(2020, 5, 1), fetch[4])
        for i, fetch in enumerate(fetches)
    ]
    table(spark, SCHEMAS["crawl_pages"], rows).write.parquet(
        f"{tmp_path}/crawl_pages.parquet"
    )

    listing_rows = extraction.listing_url_discovery(spark, str(tmp_path)).collect()
    assert {row[1] for row in listing_rows} == {
        f"{base_url}/l?id=1&region=n",
        f"{base_url}/l?id=2&region=n",
    }
    report_rows = reports.report_page_chain(spark, str(tmp_path)).collect()
    assert {row[2] for row in report_rows} == {f"{base_url}/r", f"{base_url}/r{query}"}


def test_page_elements(spark, rough_dir, crawl):
    expected = [
        (p["page_id"], *row) for p in crawl for row in page_trees.elements(p["html"])
    ]
    assert_same_rows(pages.page_elements(spark, rough_dir), expected)


@pytest.mark.parametrize(
    "job, columns",
    [
        (extraction.listing_page_fields, LISTING_FIELDS),
        (extraction.listing_page_details, ("detail_rows", *LISTING_DETAILS, "extras")),
        (extraction.listing_room_rollup, LISTING_ROOMS),
    ],
)
def test_listing_pages_are_parsed_once_and_match_reference(
    spark, rough_dir, crawl, job, columns
):
    result = job(spark, rough_dir)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert_same_rows(
        result,
        select_columns(
            filter(None, map(page_trees.listing, crawl)), "page_id", *columns
        ),
    )


def test_area_page_values(spark, rough_dir, crawl):
    area_rows = [
        page | values
        for page in crawl
        if (values := page_trees.reference_area_values(page))
    ]
    expected = select_columns(area_rows, "page_id", "url", *extraction.AREA_FIELDS)
    assert_same_rows(extraction.area_page_values(spark, rough_dir), expected)


def test_listing_url_discovery(spark, rough_dir, crawl):
    assert_same_rows(
        extraction.listing_url_discovery(spark, rough_dir),
        page_trees.reference_listing_urls(crawl),
    )


def test_report_page_chain(spark, rough_dir, crawl):
    expected = [
        (start, hop, p["url"], p["page_id"])
        for start, hop, p in page_trees.reference_report_chains(crawl)
    ]
    assert_same_rows(reports.report_page_chain(spark, rough_dir), expected)


def test_report_tables_overwrite_previous_output_and_are_readable_by_name(
    spark, rough_dir, crawl, tmp_path
):
    StoredTable(spark, str(tmp_path)).replace(
        spark.range(3).selectExpr("'old' as table_name")
    )
    expected = [
        (start, hop, *cell)
        for start, hop, page in page_trees.reference_report_chains(crawl)
        for cell in page_trees.reference_report_cells(page["html"])
    ]
    assert_same_rows(
        reports.report_table_harvest(spark, rough_dir, str(tmp_path)), expected
    )
    timetable_cells = [cell for cell in expected if cell[4] == "Timetable"]
    assert timetable_cells
    assert_same_rows(
        reports.read_report_tables(spark, str(tmp_path), "Timetable"), timetable_cells
    )
