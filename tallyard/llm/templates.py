"""Per-host page template inference using token equivalence classes.

Based on Arasu and Garcia-Molina (2003). A token is a tag or text block in a specific role, that is, at
a specific DOM path. Tokens generated by the same template fragment occur equally often on every page,
so they share an occurrence vector and form an equivalence class. The frequent, properly nested classes
make up the template, and the positions where their text varies are its slots.

Each occurrence vector is stored as an order-independent hash that tasks can partially aggregate, so a
host's pages never have to be collected in one task, regardless of their number.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract, when, xxhash64
from xxhash import xxh3_64_intdigest

from tallyard.llm.batches import slice_batches, text_or_empty
from tallyard.llm.outlines import HEADING_TAGS, OutlineReader, hash_token
from tallyard.operators.joins import salted_join
from tallyard.runtime import stage

ROOT_TOKEN = 0
TEMPLATE_SCHEMA = "fixed array<long>, records array<long>, slots array<long>, slot_chars array<double>"

_TOKEN_COLUMNS = ("host", "token", "parent", "kind", "vector", "repeats", "chars")
_TEXT, _HEADING, _ELEMENT = range(3)
# If a few frequent variants cover this fraction of a slot's text, treat it as a choice between fixed texts.
_CHOICE_SHARE = 0.95


@dataclass(eq=False)
class _Token:
    """A frequent token of one host. `parent` is the token of its enclosing element."""

    token: int
    parent: int
    kind: int
    support: int
    vector: int
    repeats: int
    chars: int


@dataclass(eq=False)
class _Class:
    """An equivalence class: tokens sharing an occurrence vector, plus the valid classes nested in its slots."""

    tokens: list[_Token] = field(default_factory=list)
    nested: list["_Class"] = field(default_factory=list)


def host_key(url: Column | str) -> Column:
    """Hash the URL's lowercased host, excluding user info and port. Returns null if there is no host."""
    host = regexp_extract(
        lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return when(host != "", xxhash64(host))


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_page_fraction: float = 0.1
) -> DataFrame:
    """Return one row per `host` with enough pages, containing its inferred `template`.

    The template holds the tokens of its `fixed` texts, the roles of its repeated `records` (such as
    comments or teasers), and the roles of its `slots` with their mean character counts. A class is frequent
    if it occurs on at least `min_pages` pages and at least `min_page_fraction` of the host's pages. A host
    therefore has at most 1 / `min_page_fraction` times as many frequent tokens as its average page has tokens.
    """

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = OutlineReader()
        row_type = pa.struct(dict.fromkeys(_TOKEN_COLUMNS, pa.int64()))
        for batch in slice_batches(batches, "html"):
            host_html_pairs = zip(batch["host"].to_pylist(), batch["html"].to_pylist())
            rows = [
                (host, *row)
                for host, html in host_html_pairs
                for row in _iter_page_tokens(reader, html)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def infer_host_template(token_table: pa.Table) -> pa.Table:
        tokens = [
            _Token(**row)
            for row in token_table.drop_columns(["host", "n_pages"]).to_pylist()
        ]
        return pa.table(
            {
                "host": token_table["host"][:1],
                "template": _build_template(_find_nested_classes(tokens), tokens),
            }
        )

    host_pages_df = pages.select(
        host_key("url").alias("host"), text_or_empty("html").alias("html")
    )
    tokens_df = host_pages_df.filter("host IS NOT NULL AND html != ''")
    tokens_df = tokens_df.mapInArrow(
        extract_tokens, ", ".join(f"{name} long" for name in _TOKEN_COLUMNS)
    )
    tokens_df = tokens_df.groupBy("host", "token", "parent", "kind").agg(
        F.count("*").alias("support"),
        *[F.sum(name).alias(name) for name in ("vector", "repeats", "chars")],
    )
    tokens_df = stage(tokens_df.filter(col("support") >= min_pages))
    page_counts_df = tokens_df.filter(col("token") == ROOT_TOKEN).select(
        "host", col("support").alias("n_pages")
    )
    frequent_df = salted_join(tokens_df, page_counts_df, ["host"]).filter(
        col("support") >= min_page_fraction * col("n_pages")
    )
    return frequent_df.groupBy("host").applyInArrow(
        infer_host_template, f"host long, template struct<{TEMPLATE_SCHEMA}>"
    )


def _iter_page_tokens(reader: OutlineReader, html: str) -> Iterator[tuple]:
    """Yield each token of a page with its occurrence-vector hash term, repeat count and non-link text length."""
    outline = reader.read(html)
    page_hash = xxh3_64_intdigest(html)
    counts = Counter()
    char_counts = Counter()
    for element in outline.elements:
        kind = _HEADING if element.tag in HEADING_TAGS else _ELEMENT
        counts[
            element.role, element.parent.role if element.parent else ROOT_TOKEN, kind
        ] += 1
    for element, text, link_chars in outline.blocks:
        token = hash_token(text, element.role)
        counts[token, element.role, _TEXT] += 1
        char_counts[token] += len(text) - link_chars
        char_counts[element.role] += len(text) - link_chars
    # 30-bit terms can be summed over billions of pages without overflow.
    hash_terms = {
        count: hash_token(str(count), page_hash) % 2**30
        for count in set(counts.values())
    }
    return (
        (*token, hash_terms[count], count - 1, char_counts[token[0]])
        for token, count in counts.items()
    )


def _find_nested_classes(tokens: list[_Token]) -> list[_Class]:
    """Return the valid classes, outermost first: the root class and those nested in exactly one valid class.

    A text token belongs to a class only if it is inside one of that class's elements. Sentences that
    merely co-occur, as in copies of an article, therefore do not form a class.
    """
    tokens_by_id = {token.token: token for token in tokens}
    classes_by_vector = defaultdict(_Class)
    class_by_token = {
        token.token: classes_by_vector[token.support, token.vector] for token in tokens
    }

    def is_outermost(token: _Token) -> bool:
        eq_class = class_by_token[token.token]
        while (
            token.token != ROOT_TOKEN and class_by_token[token.parent] is not eq_class
        ):
            token = tokens_by_id[token.parent]
        return token.token == ROOT_TOKEN

    parents_by_class = defaultdict(set)
    for token in tokens:
        eq_class, outermost = class_by_token[
            token.token
        ], token.token != ROOT_TOKEN and is_outermost(token)
        if not (outermost and token.kind == _TEXT):
            eq_class.tokens.append(token)
            parents_by_class[eq_class].update(
                [class_by_token[token.parent]] if outermost else []
            )
    for eq_class, parents in parents_by_class.items():
        if len(parents) == 1:
            parents.pop().nested.append(eq_class)

    valid_classes = [class_by_token[ROOT_TOKEN]]
    for parent in valid_classes:
        valid_classes += parent.nested
    return valid_classes


def _build_template(classes: list[_Class], tokens: list[_Token]) -> pa.StructArray:
    """Build one `TEMPLATE_SCHEMA` struct from the valid classes' fixed texts, records and remaining slots."""
    members = {token for eq_class in classes for token in eq_class.tokens}
    elements = {token.token: token for token in members if token.kind != _TEXT}
    texts_by_role = defaultdict(list)
    for token in tokens:
        if token.kind == _TEXT and token.parent in elements:
            texts_by_role[token.parent].append(token)

    fixed, slots = [], {}
    for role, element in sorted(elements.items()):
        is_choice = (
            sum(text.chars for text in texts_by_role[role])
            >= _CHOICE_SHARE * element.chars
        )
        fixed_texts = [
            text for text in texts_by_role[role] if text in members or is_choice
        ]
        fixed += [text.token for text in fixed_texts]
        if variable_chars := element.chars - sum(text.chars for text in fixed_texts):
            slots[role] = variable_chars / element.support

    # A class that repeats within a page and wraps several fields is a list of records.
    records = []
    for eq_class in classes:
        roles = {token.token for token in eq_class.tokens if token.kind != _TEXT}
        fields = [
            t
            for t in eq_class.tokens
            if t.kind == _TEXT or (t.kind == _ELEMENT and t.token in slots)
        ]
        if (
            eq_class.tokens[0].repeats
            and len(fields) > 1
            and any(token.parent in roles for token in fields)
        ):
            records += roles

    arrays = [
        pa.array([sorted(values)], pa.list_(pa.int64()))
        for values in (fixed, records, slots)
    ]
    arrays.append(pa.array([list(slots.values())], pa.list_(pa.float64())))
    return pa.StructArray.from_arrays(
        arrays, ["fixed", "records", "slots", "slot_chars"]
    )
