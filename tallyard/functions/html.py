"""Parse stored HTML pages into element arrays and query them with selectors.

Matching end tags to start tags requires a stack, so only that step runs in a Python UDF. It stores
each page's elements in a single array on the page's row, so all selectors use built-in array
functions and need no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from html import unescape
from html.entities import html5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    exists,
    get,
    lit,
    nvl,
    sequence,
    substr,
    transform,
    try_element_at,
    when,
)

from tallyard.functions.arrays import group_into_lists
from tallyard.functions.text import empty_to_null

PARSED_PAGE_SCHEMA = """
    elements array<struct<
        node_id int, parent_id int, last_descendant_id int, tag string, attrs array<string>,
        nth_child int, nth_of_type int, child_ids array<int>, text_from int, text_to int
    >>,
    texts array<string>
"""

# Void elements, which cannot have content according to the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""(<(?:
        /[^>]*+>?
      | script(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)> .*? (?=</script[\s/>]|\Z)
      | style(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)> .*? (?=</style[\s/>]|\Z)
      | [a-z]{_ATTRIBUTES_PATTERN}>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    ))""",
    re.VERBOSE | re.DOTALL | re.ASCII | re.IGNORECASE,
)
_TAG_RE = re.compile(
    rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>(.*)", re.DOTALL | re.ASCII
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REFERENCE_RE = re.compile(r"&#(?:[0-9]+|[xX][0-9a-fA-F]+);?|&([a-zA-Z0-9]+[;=]?)")
# Python raises on integers with thousands of digits, and no valid code point has more than eight.
_LONG_NUMERIC_REFERENCE_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Elements use far more memory in Python than in Arrow, so each batch is parsed in chunks.
_PAGES_PER_BATCH = 128


def decode_text(text: str) -> str:
    """Decode the character references in a text node."""
    return (
        unescape(_LONG_NUMERIC_REFERENCE_RE.sub(r"&#\1", text)) if "&" in text else text
    )


def decode_attribute(value: str) -> str:
    """Decode the character references in an attribute value.

    Unlike in text nodes, a named reference without `;` is not decoded when followed by `=`, a letter
    or a digit. This keeps query strings such as `?id=1&copy=2` intact.
    """
    return _CHAR_REFERENCE_RE.sub(
        lambda m: m[0] if m[1] and m[1] not in html5 else decode_text(m[0]), value
    )


def split_markup(page: str) -> list[str]:
    """Split a page into tokens, with raw text at even indexes and markup at odd indexes."""
    return _MARKUP_RE.split(page)


def read_markup(markup: str) -> tuple[str | None, list[str], str | None, str]:
    """Parse a markup token into (start tag, attributes, end tag, raw script or style text)."""
    if not (match := _TAG_RE.match(markup)):
        return None, [], None, ""
    is_end_tag = match[1]
    tag = match[2].lower()
    raw_attrs = match[3]
    raw_text = match[4]
    if is_end_tag:
        return None, [], tag, ""
    attr_matches = _ATTRIBUTE_RE.findall(raw_attrs)
    attrs = [
        f"{name.lower()}={decode_attribute(double or single or bare)}"
        for name, double, single, bare in attr_matches
    ]
    self_closing = raw_attrs.endswith("/") and not (
        attr_matches and attr_matches[-1][3].endswith("/")
    )
    return tag, attrs, tag if self_closing or tag in VOID_TAGS else None, raw_text


def parse_batch(pages: Sequence[str | None]) -> pa.StructArray:
    """Parse pages into a struct array matching `PARSED_PAGE_SCHEMA`.

    An end tag closes the nearest open element with the same name and every element opened after it.
    Unmatched end tags are ignored. All other elements stay open until the end of the page.
    """
    read_cached = cache(read_markup)
    tags = []
    attrs = []
    opened = []
    closed = []
    texts = []
    page_offsets = [(0, 0)]
    for page_no, page in enumerate(pages, 1):
        tokens = split_markup(page or "")
        stack = [-page_no]
        open_counts = {}
        text_index = len(texts)
        texts += map(decode_text, tokens[::2])
        for start_tag, tag_attrs, end_tag, raw_text in map(read_cached, tokens[1::2]):
            text_index += 1
            if start_tag:
                opened += stack[-1], text_index
                stack.append(len(tags))
                tags.append(start_tag)
                attrs.append(tag_attrs)
                open_counts[start_tag] = open_counts.get(start_tag, 0) + 1
                texts[text_index] = raw_text or texts[text_index]
            while open_counts.get(end_tag):
                element = stack.pop()
                closed += element, len(tags), text_index
                open_counts[tags[element]] -= 1
                if tags[element] == end_tag:
                    break
        for element in stack[1:]:
            closed += element, len(tags), len(texts)
        page_offsets.append((len(tags), len(texts)))

    element_offsets, text_offsets = np.array(page_offsets, np.int32).T.copy()
    elements = _build_element_structs(
        tags, attrs, opened, closed, element_offsets, text_offsets
    )
    lists = [(element_offsets, elements), (text_offsets, pa.array(texts, pa.string()))]
    lists = [pa.ListArray.from_arrays(offsets, values) for offsets, values in lists]
    return pa.StructArray.from_arrays(lists, ["elements", "texts"])


def _build_element_structs(
    tags: list, attrs: list, opened: list, closed: list, element_offsets, text_offsets
) -> pa.StructArray:
    """Build the element structs, converting batch-relative indexes to page-relative ones."""
    parent, text_from = np.array(opened, np.int32).reshape(-1, 2).T
    closed = np.array(closed, np.int32).reshape(-1, 3)
    index, subtree_end, text_to = closed[closed[:, 0].argsort()].T
    element_base, text_base = (
        offsets[:-1].repeat(np.diff(element_offsets))
        for offsets in (element_offsets, text_offsets)
    )
    node_id = index - element_base + 1
    has_parent = parent >= 0
    tags = pa.array(tags, pa.string())
    parent_tag_key = (
        parent.astype(np.int64) * len(tags)
        + tags.dictionary_encode().indices.to_numpy()
    )
    fields = {
        "node_id": node_id,
        "parent_id": pa.array(parent - element_base + 1, mask=~has_parent),
        "last_descendant_id": subtree_end - element_base,
        "tag": tags,
        "attrs": pa.array(attrs, pa.list_(pa.string())),
        "nth_child": _row_number_by_group(parent),
        "nth_of_type": _row_number_by_group(parent_tag_key),
        "child_ids": group_into_lists(
            parent[has_parent], pa.array(node_id[has_parent]), len(tags)
        ),
        "text_from": text_from - text_base,
        "text_to": text_to - text_base,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _row_number_by_group(groups: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based row number within its group."""
    order = groups.argsort(kind="stable")
    row_numbers = np.empty(len(groups), np.int32)
    row_numbers[order] = np.arange(1, len(groups) + 1) - groups[order].searchsorted(
        groups[order]
    )
    return row_numbers


def parse_html(html: Column | str) -> Column:
    """Parse a page into a struct of `elements` (one per start tag) and `texts` (the text between markup).

    An element's `node_id` is its 1-based position in the array, and `attrs` holds `name=value` pairs in
    source order. Its text spans `texts` from index `text_from` (inclusive) to `text_to` (exclusive).
    """

    @arrow_udf(PARSED_PAGE_SCHEMA)
    def parse_pages(pages: pa.Array) -> pa.Array:
        starts = range(0, len(pages) or 1, _PAGES_PER_BATCH)
        chunks = (pages.slice(start, _PAGES_PER_BATCH).to_pylist() for start in starts)
        return pa.concat_arrays([parse_batch(chunk) for chunk in chunks])

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in filters on its result.
    return parse_pages.asNondeterministic()(html)


def get_attribute(element: Column, name: str) -> Column:
    """Return the value of the element's `name` attribute, or null if it is missing."""
    matches = F.filter(element["attrs"], lambda attr: attr.startswith(f"{name}="))
    return substr(get(matches, 0), lit(len(name) + 2))


def has_tag_and_class(
    element: Column, tag: str, css_class: str | None = None
) -> Column:
    """Check whether the element has the given tag and, if specified, `css_class` among its classes."""
    tag_matches = element["tag"] == tag
    if css_class is None:
        return tag_matches
    class_pattern = rf"\Aclass=(?s:.*\s)?{re.escape(css_class)}(?!\S)"
    return tag_matches & exists(
        element["attrs"], lambda a: a.contains(css_class) & a.rlike(class_pattern)
    )


class Page:
    """Selectors over the two `parse_html` fields, given as columns. Arrays are returned in document order."""

    def __init__(self, elements_col: str = "elements", texts_col: str = "texts"):
        self._elements = elements_col
        self._texts = texts_col

    def all(self, predicate: Callable[[Column], Column]) -> Column:
        return F.filter(self._elements, predicate)

    def first(
        self, predicate: Callable[[Column], Column], extract: Callable[[Column], Column]
    ) -> Column:
        """Apply `extract` to the first matching element, or return null if none matches."""
        return get(transform(F.slice(self.all(predicate), 1, 1), extract), 0)

    def element(self, node_id: Column) -> Column:
        return try_element_at(self._elements, node_id)

    def parent(self, element: Column) -> Column:
        return self.element(element["parent_id"])

    def next_sibling(self, element: Column) -> Column:
        candidate = self.element(element["last_descendant_id"] + 1)
        return when(candidate["parent_id"].eqNullSafe(element["parent_id"]), candidate)

    def children(self, element: Column, *tags: str) -> Column:
        """Return the element's children, optionally filtered to `tags`."""
        children = transform(element["child_ids"], self.element)
        return (
            F.filter(children, lambda child: child["tag"].isin(*tags))
            if tags
            else children
        )

    def descendants(self, element: Column, tag: str) -> Column:
        root_id = element["node_id"]
        descendant_ids = F.filter(
            sequence(root_id, element["last_descendant_id"]),
            lambda node_id: (node_id != root_id)
            & (self.element(node_id)["tag"] == tag),
        )
        return transform(descendant_ids, self.element)

    def text(self, element: Column) -> Column:
        """Return all text inside the element."""
        return self._joined(element["text_from"], element["text_to"])

    def lead_text(self, element: Column) -> Column:
        """Return the element's text before its first child."""
        first_child = self.element(get(element["child_ids"], 0))
        return self._joined(
            element["text_from"], nvl(first_child["text_from"], element["text_to"])
        )

    def first_text(self, element: Column) -> Column:
        """Return the text directly after the element's start tag, or null if markup follows immediately."""
        start = element["text_from"]
        return when(start < element["text_to"], empty_to_null(get(self._texts, start)))

    def _joined(self, start: Column, stop: Column) -> Column:
        # Avoid `slice`, which would copy all of the page's texts for every element.
        fragments = transform(
            sequence(start, stop), lambda i: when(i < stop, get(self._texts, i))
        )
        return array_join(fragments, "")
