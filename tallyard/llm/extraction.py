"""Main text extraction for web pages: remove the host's template text and keep the article's slots."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyard.llm.batches import apply_text_udf, temp_column_name
from tallyard.llm.outlines import (
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    Outline,
    OutlineReader,
    hash_token,
)
from tallyard.llm.templates import infer_templates, host_key
from tallyard.operators.joins import join_lookup

# A slot with a higher link density is treated as a menu.
MAX_LINK_DENSITY = 0.8
# Weight of records, such as comments, when locating the article.
RECORD_WEIGHT = 0.05
# Minimum share of the non-template text that an ancestor of the headline needs to be the article container.
HEADLINE_SHARE = 0.2

_EMPTY_TEMPLATE = {"fixed": (), "records": (), "slots": (), "slot_chars": ()}


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, one per line.

    `pages_df` must have `url` and `html`. If `templates_df` (from `infer_templates`) is omitted, templates
    are inferred from these pages. The template's fixed text is removed. Slots marked up as menus, ads or
    other boilerplate are also removed, since their text can vary between pages too. The article consists
    of the remaining slots in the element that usually contains most of the non-template text.

    A page with no host, or whose host has too few pages, gets an empty template, so none of its text is fixed.
    Null or empty HTML yields empty text. Each input row produces one output row; duplicates count as pages.
    Pages are never truncated. An existing `text` column is replaced, and all other columns pass through.
    """
    host_col = temp_column_name()
    template_col = temp_column_name()
    templates_df = infer_templates(pages_df) if templates_df is None else templates_df
    templates_df = templates_df.select(
        col("host").alias(host_col), col("template").alias(template_col)
    )
    joined_df = join_lookup(
        pages_df.withColumn(host_col, coalesce(host_key("url"), lit(0))),
        templates_df,
        [host_col],
    )

    def extract_batch(htmls: pa.Array, page_templates: pa.Array) -> pa.Array:
        outlines = map(OutlineReader().read, htmls.to_pylist())
        return pa.array(
            map(_extract_page_text, outlines, page_templates.to_pylist()), pa.string()
        )

    return joined_df.withColumn(
        "text", apply_text_udf(extract_batch, "string", "html", col(template_col))
    ).drop(host_col, template_col)


def _extract_page_text(outline: Outline, template: dict | None) -> str:
    template = template or _EMPTY_TEMPLATE
    fixed_hashes = set(template["fixed"])
    blocks = _remove_menus(outline, _remove_boilerplate(outline))
    content_mask = [
        hash_token(block.text, block.element.role) not in fixed_hashes
        for block in blocks
    ]
    if _is_duplicate_article(blocks, content_mask):
        template = _EMPTY_TEMPLATE
    else:
        blocks = [
            block for block, is_content in zip(blocks, content_mask) if is_content
        ]

    article = _find_article_element(outline, blocks, template)
    # An article may span several containers with the same role, but each `article` element is a separate article.
    containers = (
        {article}
        if article.tag == "article"
        else _find_elements_by_role(outline, {article.role})
    )
    article_elements = _collect_subtrees(outline, containers)
    parent_subtree = _collect_subtrees(outline, {article.parent or article})
    # The headline is often just outside the element that contains the paragraphs.
    return "\n".join(
        text
        for element, text, _ in blocks
        if element in article_elements
        or (element.tag == "h1" and element in parent_subtree)
    )


def _is_duplicate_article(blocks: list[Block], content_mask: list[bool]) -> bool:
    """Return whether the host only has duplicates of one article, making it look like template text.

    This is assumed if every block is fixed, or if the page has a headline and all of its headings and
    most of its text are fixed.
    """
    fixed_chars = sum(
        len(block.text)
        for block, is_content in zip(blocks, content_mask)
        if not is_content
    )
    heading_content_mask = [
        is_content
        for block, is_content in zip(blocks, content_mask)
        if block.element.tag in HEADING_TAGS
    ]
    return not any(content_mask) or (
        any(block.element.tag == "h1" for block in blocks)
        and not any(heading_content_mask)
        and 2 * fixed_chars > sum(len(block.text) for block in blocks)
    )


def _find_content_wrappers(outline: Outline) -> set[Element]:
    """Return the elements that wrap the article and so are not boilerplate, regardless of their markup.

    They contain the page's `main`, an `article` with a headline, or a headline and most of the page's text.
    A `form` or `div` that wraps all of the page's text only needs a heading of any level.
    """
    char_counts = _subtree_sums(
        outline, [(block.element, len(block.text)) for block in outline.blocks]
    )
    headline_counts = _subtree_sums(
        outline, [(element, 1) for element in outline.elements if element.tag == "h1"]
    )
    headline_containers = [
        element for element in outline.elements if headline_counts[element]
    ]
    landmarks = [element for element in outline.elements if element.tag == "main"][:1]
    landmarks += [
        element for element in headline_containers if element.tag == "article"
    ][:1]
    landmarks += [
        element
        for element in headline_containers
        if 2 * char_counts[element] > char_counts[outline.elements[0]]
    ]
    heading_counts = _subtree_sums(
        outline,
        [(element, 1) for element in outline.elements if element.tag in HEADING_TAGS],
    )
    visible_chars = sum(
        len(block.text) for block in outline.blocks if block.element.tag != "title"
    )
    landmarks += [
        element
        for element in +heading_counts
        if element.tag in ("form", "div") and char_counts[element] == visible_chars
    ]
    return set(
        +_subtree_sums(
            outline, [(element, 1) for element in landmarks if element.tag != "header"]
        )
    )


def _remove_boilerplate(outline: Outline) -> list[Block]:
    """Drop blocks inside elements marked up as boilerplate, except headings in an article's own header."""
    root = outline.elements[0]
    wrappers = _find_content_wrappers(outline)
    boilerplate_labels = {root: frozenset()}
    in_article = {root: False}
    for element in outline.elements[1:]:
        boilerplate_labels[element] = boilerplate_labels[element.parent] | (
            frozenset() if element in wrappers else element.furniture
        )
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )
    return [
        block
        for block in outline.blocks
        if not boilerplate_labels[block.element]
        or (
            boilerplate_labels[block.element] == {"header"}
            and in_article[block.element]
            and block.element.tag in HEADING_TAGS
        )
    ]


def _remove_menus(outline: Outline, blocks: list[Block]) -> list[Block]:
    """Drop blocks in slots with a high link density, except headlines and slots among an article's paragraphs."""
    excess_link_chars = Counter()
    for element, text, link_chars in blocks:
        excess_link_chars[element.role] += link_chars - MAX_LINK_DENSITY * len(text)
    article_elements = _collect_subtrees(
        outline, {element for element in outline.elements if element.tag == "article"}
    )
    paragraphs = [
        element
        for element, *_ in blocks
        if element.tag == "p" and excess_link_chars[element.role] <= 0
    ]
    body_text_elements = article_elements & {
        paragraph.parent for paragraph in paragraphs
    }
    for element in outline.elements:
        if element.parent in body_text_elements and element.tag in TEXT_TAGS:
            body_text_elements.add(element)
    return [
        block
        for block in blocks
        if excess_link_chars[block.element.role] <= 0
        or block.element.tag == "h1"
        or block.element in body_text_elements
    ]


def _find_article_element(
    outline: Outline, blocks: list[Block], template: dict
) -> Element:
    """Walk up from the headline to a container with enough content, then down while one child has most of it.

    A slot's weight is its text length on this page plus its mean for the host, so short articles are still found.
    """
    mean_slot_chars = dict(zip(template["slots"], template["slot_chars"]))
    record_elements = _collect_subtrees(
        outline, _find_elements_by_role(outline, set(template["records"]))
    )
    weights = [
        (
            element,
            (len(text) - link_chars + mean_slot_chars.pop(element.role, 0))
            * (RECORD_WEIGHT if element in record_elements else 1),
        )
        for element, text, link_chars in blocks
        if element.tag != "h1"
    ]
    weights = _subtree_sums(outline, weights)
    heaviest_child = {}
    paragraph_parents = set()
    for element in outline.elements[1:]:
        if element.tag == "p" and weights[element]:
            paragraph_parents.add(element.parent)
        if (
            element.tag not in TEXT_TAGS
            and weights[element] > weights[heaviest_child.get(element.parent)]
        ):
            heaviest_child[element.parent] = element

    root = outline.elements[0]
    article = next(
        (block.element.parent for block in blocks if block.element.tag == "h1"), root
    )
    while (
        article.tag != "article" and weights[article] < HEADLINE_SHARE * weights[root]
    ):
        article = article.parent
    while (child := heaviest_child.get(article)) and 2 * weights[child] > weights[
        article
    ]:
        # A container with its own paragraphs is the article, even if a nested table or section is longer.
        if article.tag == "article" or (
            article in paragraph_parents and article is not root
        ):
            break
        article = child
    return article


def _subtree_sums(
    outline: Outline, element_values: list[tuple[Element, float]]
) -> Counter:
    sums = Counter()
    for element, value in element_values:
        sums[element] += value
    for element in reversed(outline.elements[1:]):
        sums[element.parent] += sums[element]
    return sums


def _find_elements_by_role(outline: Outline, roles: set[int]) -> set[Element]:
    return {element for element in outline.elements if element.role in roles}


def _collect_subtrees(outline: Outline, roots: set[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    subtree_elements = set(roots)
    for element in outline.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
