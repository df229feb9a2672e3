"""Copy the sample tables, adding nulls, duplicates and edge cases. All added names, texts and malformed markup are synthetic."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

# The non-nullable columns of each table, and the tables that may contain duplicate rows.
NON_NULL_COLUMNS = {
    "crawl_pages": "page_id url page_kind is_start fetched_at html",
    "listings": "address city date_scraped mls_num n_rooms sqft_calc url",
    "demographics": "mls_num",
    "geocodes": "mls_num",
    "stations": "station_id",
    "corrections": "correction_id mls_num target_column fix_kind",
    "description_fixes": "fix_id mls_num target_column fix_kind",
    "value_maps": "map_name raw_value",
    "passengers": "passenger_id source_file",
    "feed_posts": "post_id channel listing feed_rank fetched_at created_utc title",
    "busy_times": "person_id",
    "meeting_requests": "request_id host_id guest_id",
    "weighted_sample": "obs_id",
}
TABLES_WITH_DUPLICATES = (
    "listings",
    "demographics",
    "geocodes",
    "feed_posts",
    "busy_times",
)

MAX_TIMESTAMP = 2**63 - 1
_ADDRESS_HTML = '<SPAN ITEMPROP="streetAddress">1 Test&nbsp;Way</SPAN>'
_REPORT_BASE_URL = "https://reports.example/made-up/"


def _details_html(*rows: str) -> str:
    return f"<details-table><section>{''.join(f'<div>{r}</div>' for r in rows)}</section></details-table>"


def _spans_html(*texts: str) -> str:
    return "".join(f"<span>{text}</span>" for text in texts)


def _make_report_page(
    path: str, next_href: str, body: str = "", is_start: bool = False
) -> dict:
    html = f'<b direction="next"><a name="x"></a><a href="{next_href}">on</a></b>{body}'
    return {
        "page_kind": "report",
        "url": _REPORT_BASE_URL + path,
        "is_start": is_start,
        "html": html,
    }


EDGE_CASE_ROWS = {
    "crawl_pages": [
        {"page_kind": "listing", "html": ""},
        {"page_kind": "listing", "html": '<span itemprop="streetAddress"></span>'},
        {
            "page_kind": "listing",
            "html": f"<!-- {_ADDRESS_HTML} --><style>a<b &amp; {_ADDRESS_HTML}</style>",
        },
        {
            "page_kind": "listing",
            "html": _ADDRESS_HTML
            + _details_html(
                _spans_html("n", "T0000001"),
                _spans_html("only a label"),
                _spans_html("n", "Error"),
            )
            + _details_html(*[_spans_html("n", "")] * 15)
            + _details_html(_spans_html("n", " <b>a</b> &lt; b "))
            + _details_html(
                _spans_html("A", "Main", "2.5 × 1 ft"),
                _spans_html("", " 2nd", "__import__('os')"),
                _spans_html("short", "row"),
                _spans_html("B", "Main", "9 × 9"),
            )
            + "<details-table><section><div></div><div><p>cut off",
        },
        {
            "page_kind": "area",
            "html": '<div class="x\trng-listing-details-main-information-market-estimate">'
            '<span> SOLD </span></div><i class="rni-median-age"></i><p></p><div>1</div>'
            '<i class="rni-median-age"/><div>\r\n 4<!-- c -->2 <b>x</b>y</div>',
        },
        _make_report_page("a.html", "deep/b.html", is_start=True),
        _make_report_page(
            "deep/b.html",
            "c.html",
            "<table id><tbody><tr></tr><tr><td></td></tr></tbody>",
            True,
        ),
        _make_report_page("deep/c.html", "b.html"),
        _make_report_page(
            "c.html",
            "a.html",
            '<table id="t" summary=" summary  OF table timetable "><thead><tr><td>A b</td></tr></thead>'
            "<tbody><tr><th>x\r\ny&nbsp; z</th><td> 1 </td></tr></tbody>"
            "<tbody><tr><td>2</td></tr></tbody></table>",
        ),
    ],
    "listings": [
        {"sold_price": "6500000"},
        {
            "sold_price": " $6,499,999.50 ",
            "beds": "3 + x",
            "baths": "2.9",
            "parking": "No",
        },
        {"sold_price": "1e5"},
        {
            "beds": "Error",
            "garage_spaces": "N/A",
            "home_type": "Error",
            "taxes": "$100",
        },
        {
            "beds": "0",
            "baths": "0",
            "description": "Rented unit.",
            "lot_size": "0.00x12  metres ",
        },
        {"baths": "99999999999", "lot_size": "1 x 2 x 3", "date_scraped": "soon"},
        {
            "room_floors": " , Bsmt,In Betwn,in betwn",
            "basement_details": "Part Fin and UNFIN",
        },
        {"room_floors": "", "room_names": "Master Bedroom, Garden Room", "n_rooms": 1},
        {
            "description": "1,200 sq ft plus 600 Square Feet on a 5000 sq ft lot. Lot 4000 sq.ft, , sq ft"
        },
        {
            "description": "Heated POOL. Pool table! Near. Theatre\nA/C unit, united builder's. nearpool"
        },
        {"description": "Pool. " + "Walk far, " * 3000 + "to a pool and theatre"},
        {"description": "..kitchen..Builder"},
    ],
    "demographics": [
        {
            "sold_date": "SOLD 2/30/2020",
            "owner_renter_divide": "60% / 40% / 0%",
            "pop_density": "0",
        },
        {
            "sold_date": "\tSOLD 2020-3-4\n",
            "owner_renter_divide": "x / 40%",
            "median_age": "-1.5",
        },
        {
            "sold_date": "SOLD 3/4/20",
            "median_income": "$ 1,0",
            "owner_renter_divide": "60/40",
        },
        {"sold_date": "SOLD Foo 4, 2020", "total_pop": "1.", "median_age": "\t42\n"},
    ],
    "geocodes": [
        {"latitude": -44.1, "longitude": 142.4, "place": "1, a, , b"},
        {"latitude": 90.0, "longitude": 180.0, "place": ""},
        {"latitude": 90.5},
        {"longitude": NAN},
    ],
    "stations": [
        {"latitude": NAN},
        {"latitude": 80.0, "longitude": -179.0, "place": None},
    ],
    "corrections": [
        {
            "mls_num": " T0000001 ",
            "target_column": "taxes",
            "fix_kind": "set",
            "new_value": 100.0,
        },
        {
            "mls_num": "T0000001",
            "target_column": "beds",
            "fix_kind": "set",
            "new_value": NAN,
        },
        {"mls_num": "T0000001", "target_column": "baths", "fix_kind": "median"},
        {"mls_num": "T0000001", "target_column": "baths", "fix_kind": "Clear"},
    ],
    "description_fixes": [
        {
            "mls_num": " T0000001 ",
            "target_column": "desc_pool",
            "fix_kind": "set",
            "new_value": 1.0,
        },
        {
            "mls_num": "T0000001",
            "target_column": "desc_pool",
            "fix_kind": "set",
            "new_value": NAN,
        },
        {
            "mls_num": "T0000001",
            "target_column": "desc_pool",
            "fix_kind": "clear",
            "new_value": 0.0,
        },
        {
            "mls_num": "T0000001",
            "target_column": "sqft_merged",
            "fix_kind": "set",
            "new_value": NAN,
        },
        {"mls_num": "T0000001", "target_column": "sqft_merged", "fix_kind": "median"},
    ],
    "passengers": [
        {"ticket": "", "cabin": "", "full_name": "", "age": NAN, "fare": NAN},
        {
            "ticket": "",
            "cabin": "-1",
            "full_name": 'Ü, Dr. "A", Señor. B\nC',
            "age": 0.0,
        },
        {
            "ticket": " 12 ",
            "cabin": "É99999999999",
            "embarked": "a.b",
            "survived": None,
        },
        {
            "ticket": "ab12c",
            "cabin": "T200",
            "full_name": "A, the Countess. B",
            "survived": 2,
        },
        {"embarked": "h", "sex": "Female"},
        {"source_file": "test", "survived": 1, "embarked": "unseen", "sex": "unknown"},
    ],
    "feed_posts": [
        {"created_utc": NAN, "selftext": "", "link_flair_text": "ASSHOLE"},
        {
            "created_utc": 1e18,
            "selftext": " \ta  b ",
            "title": 'É "q" \\',
            "feed_rank": 1,
        },
        {"created_utc": 1.5, "selftext": "RENT" + "rent 🙂 sister" * 400 + "wedding"},
        {"selftext": "the and " * 900 + "a", "link_flair_text": "Everyone Sucks"},
        {"selftext": "", "title": "...", "link_flair_text": "asshole"},
    ],
    "busy_times": [
        {"person_id": -1, "start_min": -(10**15), "end_min": 10},
        {"person_id": -1, "start_min": 10, "end_min": 20},
        {"person_id": -1, "start_min": 30, "end_min": 10**15},
        {"person_id": -3, "start_min": 50, "end_min": MAX_TIMESTAMP},
    ],
    "meeting_requests": [
        dict(
            host_id=-1,
            host_from=0,
            host_to=10**16,
            guest_id=-2,
            guest_from=25,
            guest_to=10**17,
        ),
        dict(
            host_id=-1,
            host_from=20,
            host_to=30,
            guest_id=-1,
            guest_from=30,
            guest_to=40,
        ),
        dict(
            host_id=-3,
            host_from=0,
            host_to=99,
            guest_id=-1,
            guest_from=0,
            guest_to=MAX_TIMESTAMP,
        ),
    ],
    "weighted_sample": [
        {"val": INF},
        {"val": -0.0, "wgt": 1e-9},
        {"wgt": INF},
        {"wgt": NAN},
    ],
}


def _make_unique_key(table_name: str, index: int) -> dict:
    """Return key values that distinguish an added row from its template row."""
    if table_name == "feed_posts":
        fetch_fields = {
            "channel": "VerdictPorch",
            "fetched_at": datetime.datetime(2021, 1, 1, 0, 0, 0, index),
        }
        return {"post_id": f"t{index}", "listing": "top", **fetch_fields}
    if table_name in ("listings", "demographics", "geocodes"):
        return {"mls_num": f"T{index:07d}"}
    key = {NON_NULL_COLUMNS[table_name].split()[0]: 10**9 + index}
    return key | {"url": f"made-up/{index}"} if table_name == "crawl_pages" else key


def write_edge_case_tables(source_dir: str, output_dir) -> None:
    rng = random.Random(5)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = list({repr(row): row for row in source_table.to_pylist()}.values())
        edge_case_rows = [
            rows[0] | _make_unique_key(table_name, i) | overrides
            for i, overrides in enumerate(EDGE_CASE_ROWS.get(table_name, []))
        ]
        for row in rows:
            for column in row:
                if column not in non_null_columns.split() and rng.random() < 0.02:
                    row[column] = None
        rows += edge_case_rows
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20) + rows[:1] * (len(rows) // 2)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{output_dir}/{table_name}.parquet",
        )
