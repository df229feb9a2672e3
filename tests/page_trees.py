"""Reference implementations of the page jobs, parsing one page at a time with the standard library."""

import re
from decimal import Decimal
from html.parser import HTMLParser

from tallyard.functions.html import VOID_TAGS
from tallyard.plans.housing.extraction import AREA_MARKERS, SOLD_DATE_CLASS
from tallyard.sources.tables import LISTING_COLUMNS, LISTING_DETAILS


class Node:
    def __init__(self, tag=None, attrs=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attrs = [(name, value or "") for name, value in attrs]

    def get(self, name):
        return next((value for key, value in self.attrs if key == name), None)

    def has(self, tag, css_class):
        return self.tag == tag and css_class in (self.get("class") or "").split()

    def children(self, *tags):
        return [
            c
            for c in self.content
            if isinstance(c, Node) and (not tags or c.tag in tags)
        ]

    def find(self, *tags):
        descendants = [
            node for child in self.children() for node in [child, *child.find()]
        ]
        return [node for node in descendants if not tags or node.tag in tags]

    def text(self):
        return "".join(c.text() if isinstance(c, Node) else c for c in self.content)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node()

    def handle_startendtag(self, tag, attrs):
        self.current.content.append(Node(tag, attrs, self.current))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = self.current.content[-1]

    def handle_endtag(self, tag):
        node = self.current
        node.content.append("")
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current

    def handle_data(self, data):
        content = self.current.content
        if content and isinstance(content[-1], str) and content[-1]:
            data = content.pop() + data
        content.append(data)

    def handle_comment(self, data):
        self.current.content.append("")


def parse(html) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def elements(html) -> list[tuple]:
    nodes = parse(html).find()
    node_ids = {node: node_id for node_id, node in enumerate(nodes, 1)}
    return [
        (
            node_ids[node],
            node_ids.get(node.parent),
            node_ids[node] + len(node.find()),
            node.tag,
            [f"{name}={value}" for name, value in node.attrs],
            node.parent.children().index(node) + 1,
            node.parent.children(node.tag).index(node) + 1,
            next((c or None for c in node.content[:1] if isinstance(c, str)), None),
        )
        for node in nodes
    ]


def _first_text(nodes, *substrings_to_remove):
    text = nodes[0].text() if nodes else ""
    for substring in substrings_to_remove:
        text = text.replace(substring, "")
    return text or None


def _find_nth_spans(root, css_class, index=0):
    divs = [div for div in root.find("div") if div.has("div", css_class)]
    return [span for div in divs for span in div.children("span")[index : index + 1]]


def listing(page: dict) -> dict | None:
    root = parse(page["html"])
    address_spans = [
        span for span in root.find("span") if span.get("itemprop") == "streetAddress"
    ]
    if page["page_kind"] != "listing" or not address_spans:
        return None
    tables = [
        [row for section in table.find("section") for row in section.children("div")]
        for table in root.find("details-table")
    ] + [[]] * 5
    rows = tables[0] + tables[1] + tables[2]
    values = (
        [_first_text(row.find("span")[1:]) for row in rows]
        if len(rows) == 19
        else [None] * 19
    )

    rooms, area = [], Decimal(0)
    for row in tables[3]:
        if len(row.find("span")) < 3:
            break
        rooms.append([span.text() for span in row.find("span")])
        if size_match := re.fullmatch(
            r"([\d.]+)×([\d.]+)", re.sub(r"ft|\s", "", rooms[-1][2])
        ):
            area += Decimal(size_match[1]) * Decimal(size_match[2])
    return page | {
        "address": _first_text(address_spans),
        "list_price": _first_text(_find_nth_spans(root, "list-price"), "$", ","),
        "sold_price": _first_text(_find_nth_spans(root, "sold-price"), "$", ","),
        "beds": _first_text(_find_nth_spans(root, "beds-baths", 0), " beds"),
        "baths": _first_text(_find_nth_spans(root, "beds-baths", 1), " baths"),
        "parking": _first_text(_find_nth_spans(root, "beds-baths", 3), " parking"),
        "description": _first_text(
            [p for p in root.find() if p.has("p", "description")]
        ),
        "detail_rows": len(rows),
        **{
            name: None if v == "Error" else v
            for name, v in zip(LISTING_DETAILS, values)
        },
        "extras": _first_text([p for row in tables[4] for p in row.find("p")]),
        "sqft_calc": round(area),
        "n_rooms": len(rooms),
        "room_floors": ", ".join(room[1] for room in rooms) if rooms else None,
        "room_names": ", ".join(room[0] for room in rooms) if rooms else None,
        "date_scraped": page["fetched_at"].date().isoformat(),
    }


def reference_area_values(page: dict) -> dict | None:
    root = parse(page["html"])
    values = {"sold_date": _first_text(_find_nth_spans(root, SOLD_DATE_CLASS))}
    for name, marker in AREA_MARKERS.items():
        values[name] = None
        for div in reversed(root.find("div")):
            siblings = div.parent.children()
            if (index := siblings.index(div)) and siblings[index - 1].has("i", marker):
                leading_text = div.content[
                    : div.content.index(div.children()[0]) if div.children() else None
                ]
                values[name] = "".join(leading_text).replace("\r", "").strip() or None
    is_valid = (
        page["page_kind"] == "area" and values["sold_date"] and values["median_age"]
    )
    return values if is_valid else None


def get_latest_pages(crawl: list[dict], page_kind: str) -> dict[str, dict]:
    sorted_pages = sorted(crawl, key=lambda page: (page["fetched_at"], page["page_id"]))
    return {
        p["url"]: p
        for p in sorted_pages
        if p["page_kind"] == page_kind and p["html"] is not None
    }


def reference_listing_urls(crawl: list[dict]) -> set[tuple]:
    pages = get_latest_pages(crawl, "results")
    listing_urls = set()
    for start_page in crawl:
        url, visited = start_page["url"], set()
        while (
            start_page["is_start"]
            and start_page["city"]
            and url in pages
            and url not in visited
        ):
            visited.add(url)
            root = parse(pages[url]["html"])
            cards = [
                card
                for container in root.find("loading-data")
                for card in container.children()[:-1]
            ]
            listing_urls |= {
                (start_page["city"], a.get("href"))
                for card in cards
                for a in card.find("a")[:1]
            }
            url = next(
                (
                    a.get("href")
                    for a in root.find()
                    if a.has("a", "icon-arrow-right-open")
                ),
                None,
            )
    return listing_urls


def reference_listings(crawl: list[dict]) -> list[dict]:
    pages = get_latest_pages(crawl, "listing")
    listings = [
        listing(pages[url] | {"city": city})
        for city, url in reference_listing_urls(crawl)
        if url in pages
    ]
    return [
        {c: row[c] for c in LISTING_COLUMNS}
        for row in listings
        if row and row["detail_rows"] == 19
    ]


def reference_report_chains(crawl: list[dict]) -> list[tuple]:
    pages = get_latest_pages(crawl, "report")
    chains = []
    for start_url in {
        p["url"] for p in crawl if p["page_kind"] == "report" and p["is_start"]
    }:
        url, visited = start_url, []
        while url in pages and url not in visited:
            chains.append((start_url, len(visited), pages[url]))
            visited.append(url)
            links = [
                a
                for a in parse(pages[url]["html"]).find("a")
                if a.get("href") is not None
            ]
            next_hrefs = [
                a.get("href") for a in links if a.parent.get("direction") == "next"
            ]
            url = (
                start_url[: start_url.rfind("/") + 1] + next_hrefs[0]
                if next_hrefs
                else None
            )
    return chains


def reference_report_cells(html: str) -> list[tuple]:
    cells = []
    tables = [
        table for table in parse(html).find("table") if table.get("id") is not None
    ]
    for table_no, table in enumerate(tables, 1):
        name = " ".join(
            word.capitalize() for word in (table.get("summary") or "").split()
        )
        name = " ".join(
            re.sub(r"\b(Table|Summary Of)\b", "", name).split()
        ) or table.get("id")
        header_rows, body_rows = (
            [
                row.children("th", "td")
                for section in table.children(tag)
                for row in section.children("tr")
            ]
            for tag in ("thead", "tbody")
        )
        headers = dict(
            enumerate(
                ("".join(th.text().split()) for th in sum(header_rows[:1], [])), 1
            )
        )
        for row_no, row in enumerate(body_rows, 1):
            for col_no, cell in enumerate(row, 1):
                label = " ".join(re.sub("[\r\n]", "", cell.text()).split())
                text = label if cell.tag == "th" else cell.text().strip()
                position = table_no, table.get("id"), name, row_no, col_no
                cells.append((*position, headers.get(col_no), text))
    return cells
