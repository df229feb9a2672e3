"""Test main text extraction on synthetic sites with known article text."""

import html
import re

import pytest
from pyspark.sql.functions import col, lit

from tallyard.llm import jobs
from tallyard.llm.extraction import extract_main_text
from tallyard.llm.templates import infer_templates
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, records, table

PAGES_SCHEMA = "page_id long, url string, html string"


def article(seed, n_words=40):
    return [
        generate_text(seed, 4),
        *(generate_text(100 * seed + i, n_words) for i in range(1, 3 + seed % 3)),
    ]


def body(lines):
    return f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])


def make_unlabeled_layout_page(seed, lines):
    """Build a page with no markup hints for boilerplate. Its comments may be longer than the article."""
    comments = "".join(
        f'<div class="k"><div class="u">{generate_text(-seed - i, 1)}</div><p>{generate_text(9000 + 10 * seed + i, 70)}</p></div>'
        for i in range(seed % 4)
    )
    return f"""<div><a href="/">Home</a> <a href="/a">{generate_text(-seed, 2)}</a></div>
        <div>{body(lines)}<p>Thanks for reading, and do tell your friends.</p></div>
        <div><h3>About</h3><p>{generate_text(1, 300)}</p><p>{generate_text(7000 + seed, 12)}</p></div>
        <div class="z">{comments}</div>{'<div class="q">We use biscuits.</div>' * (seed % 2)}"""


def declared(seed, lines):
    return f"""<html><head><title>{lines[0]}</title><style>p {{}}</style></head><body><form><div class="has-sidebar">
        <header><h1>Site</h1></header><nav><ul><li>{generate_text(-seed, 3)}<li>Two</ul></nav>
        <main><article><header><h1>{lines[0]}</h1><p>By {generate_text(-seed, 1)}</p></header><div class="post-{seed}">
        <p>{lines[1]}<div class="adSlot">{generate_text(8000 + seed, 9)}</div><script>let p = "<p>";</script>
        {"".join(f"<p>{line}<button>Like</button>" for line in lines[2:])}<p hidden>Unseen</div></article>
        <section id="comments"><article><p>{generate_text(9000 + seed, 200)}</article></section></main>
        <aside>{generate_text(7000 + seed, 30)}</aside><footer>&copy; {seed}</footer></div></form>"""


def make_rotating_ads_page(seed, lines):
    """Build a page with one of three ads inside the article and a much longer, unlabeled reply list."""
    ad = f'<div class="o">{generate_text(50 + seed % 3, 8)}</div>'
    replies = "".join(
        f"<li><b>{generate_text(-seed, 1)}</b> {generate_text(9000 + 10 * seed + i, 60)}"
        for i in range(3)
    )
    return f'<div class="m">{body(lines[:2])}{ad}<p>{"<p>".join(lines[2:])}</div><div class="r"><ol>{replies}</div>'


def make_table_layout_page(seed, lines):
    return f"<table><tr><td><a href=/>Start</a><br>{generate_text(-seed, 5)}<td>{'<br>'.join(lines)}<tr><td>Imprint</table>"


def described(seed, lines):
    """Build a page whose article has topic names in its CSS classes and no `h1`."""
    return f"""<div class="content-with-sidebar"><article class="post category-social tag-{generate_text(seed, 1)}">
        <h2 id="related-work">{lines[0]}</h2><p>{"<p>".join(lines[1:])}</article>
        <div class="sidebar no-print"><p>{generate_text(7000 + seed, 300)}</div></div><footer>Imprint</footer>"""


def make_form_wrapped_page(seed, lines):
    return f"""<title>Site</title><form><div class="story"><h2>{lines[0]}</h2><p>{"<p>".join(lines[1:])}</div>
        <div class="comments"><h2>Replies</h2><p>{generate_text(9000 + seed, 300)}</div></form>"""


SITES = {
    "described": [
        (described(seed, article(seed)), article(seed)) for seed in range(1, 6)
    ],
    "form": [
        (make_form_wrapped_page(seed, article(seed)), article(seed))
        for seed in range(1, 6)
    ],
    "boxes": [
        (
            make_unlabeled_layout_page(
                seed, lines := article(seed, 2 if seed == 5 else 40)
            ),
            lines,
        )
        for seed in range(2, 14)
    ],
    "declared": [
        (declared(seed, article(seed)), article(seed)) for seed in range(1, 7)
    ],
    "offers": [
        (make_rotating_ads_page(seed, article(seed)), article(seed))
        for seed in range(1, 13)
    ],
    "table": [
        (make_table_layout_page(seed, article(seed)), article(seed))
        for seed in range(1, 6)
    ],
    "alone": [(declared(1, article(1)), article(1))],
    "copies": [(declared(seed, article(3)), article(3)) for seed in range(5)],
    "quoting": [
        (declared(s, lines := [*article(s), *["A much used line."] * (s % 3)]), lines)
        for s in range(1, 9)
    ],
    "odd": [
        (None, []),
        ("", []),
        ("<nav>Only a menu</nav>", []),
        ("<form><p>Only a form</form>", []),
        ("just\n text &amp; <b>bo</b>ld&#33; 1 < 2", ["just text & bold! 1 < 2"]),
        (
            f"<article class=has-ads><h1>A</h1><h2><a id=b>B</a></h2></article><aside>{generate_text(1, 50)}",
            ["A", "B"],
        ),
        (
            "<article><h1>This</h1><p>story</article><article><h2>Another</h2><p>one</article>",
            ["This", "story"],
        ),
        (
            "<div class=part1><p>The long first part</div><div class=part2><p>More",
            ["The long first part", "More"],
        ),
        (
            "<p>At <i class=share-price>$4</i><a class='x shareButton'>Tell</a> now<b class=ad>Buy</b>",
            ["At $4 now"],
        ),
        (
            "<pre>x = 1 <span class=code-comment># one</span><button>Copy</button></pre>",
            ["x = 1 # one"],
        ),
        (
            "<ul><li><a href=/>Home</a></ul><article><h2><a href=#a>Books</a></h2><p>Read<ul><li><a href=/b>It</a></ul>"
            "<div><a href=/c>Next</a></div></article>",
            ["Books", "Read", "It"],
        ),
        ("<div>" * 20_000 + "deep</p></span>", ["deep"]),
        ("<p>line " * 20_000 + "<a href=", ["line"] * 20_000),
    ],
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (
            page_id,
            f"{'https' if page_id % 2 else 'HTTP'}://{site}.example:80/{page_id}",
            page,
        )
        for site, cases in SITES.items()
        for page_id, (page, _) in enumerate(cases)
    ]
    return (
        table(spark, PAGES_SCHEMA, rows)
        .repartition(3)
        .withColumns({"host": lit(1), "text": lit(2)})
    )


@pytest.fixture(scope="module")
def extracted(pages):
    return extract_main_text(pages).collect()


@pytest.mark.parametrize("site", SITES)
def test_extracts_only_article_text(extracted, site):
    actual = {
        row.page_id: row.text
        for row in extracted
        if f"//{site}." in row.url and row.host == 1
    }
    assert actual == {
        page_id: "\n".join(lines) for page_id, (_, lines) in enumerate(SITES[site])
    }


def test_unlabeled_layout_requires_template(pages):
    unlabeled_pages = pages.filter(col("url").contains("boxes"))
    template = infer_templates(unlabeled_pages).first().template
    assert (len(template.fixed), len(template.records)) == (4, 3)
    without_template = extract_main_text(
        unlabeled_pages, infer_templates(unlabeled_pages, min_pages=100)
    ).collect()
    assert not any(
        row.text == "\n".join(SITES["boxes"][row.page_id][1])
        for row in without_template
    )


def test_result_is_unchanged_without_broadcast(pages, extracted, no_broadcast):
    assert_same_rows(extract_main_text(pages), extracted)


def test_handles_missing_hosts_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "no url", "<p>b"),
        *[(2, "http://same.example", "<p>c")] * 4,
    ]
    assert_same_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)),
        [(*row, row[2][-1]) for row in rows],
    )
    assert not extract_main_text(table(spark, PAGES_SCHEMA, [])).collect()


def test_job_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in records(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", page["html"].split("<article>")[1].split("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, data_dir), expected)
