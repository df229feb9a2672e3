"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

All word windows (n-grams) of the benchmark are compiled into one automaton, which is broadcast to the
executors. Each text is normalized and scanned once, and its matches are mapped back to offsets in the
original. Texts are not shuffled unless the benchmark is too large for a single automaton.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from tallyard.functions.arrays import group_into_lists
from tallyard.llm.batches import (
    apply_text_udf,
    temp_column_name,
    to_struct_array,
    with_struct_fields,
)
from tallyard.llm.window_filter import may_contain_any_window
from tallyard.llm.words import TokenizedTexts, build_byte_classes, ranges_to_mask
from tallyard.operators.joins import join_lookup
from tallyard.runtime import stage

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTE_CLASSES = build_byte_classes(WORD_CHAR_PATTERN.encode())

# In each Python worker, an automaton uses about 50 bytes of memory per byte of window text.
MAX_AUTOMATON_BYTES = 4 * 2**20

_SPANS_SCHEMA = "array<struct<start long, end long, first_word long, n_words long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_SCHEMA}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_cols: Sequence[str] = ("text",),
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids`, describing each text's overlap with the benchmark.

    `benchmark` has `item_id` and the `text_cols` columns, such as a question and an answer. Matching ignores
    ASCII case, ASCII punctuation and whitespace. A window is `window_words` consecutive words of an item's
    text, or the whole text if it is shorter. A word is a hit if it lies within any occurrence of a window.
    `hit_spans` lists each run of hit words, from `start` (inclusive) to `end` (exclusive) in code points
    of the original text. `item_ids` are distinct and sorted as strings.

    Null texts have no words. Items with a null id produce hits but are not listed, duplicate items count
    once, and an empty benchmark produces no hits. Each row is scanned independently and in full, regardless
    of its id or length. The four output columns overwrite same-named input columns; all others pass through.

    If the benchmark's windows exceed `max_automaton_bytes`, they are sharded across several automata.
    The additional automata scan only the texts that pass a Bloom filter of all windows, so the corpus
    is not reread for each shard. Sharding does not affect the result.
    """
    windows = stage(_build_benchmark_windows(benchmark, window_words, text_cols))
    n_bytes = (
        windows.agg(F.sum(octet_length(concat_ws("", "window", "item_id")))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / max_automaton_bytes)

    def broadcast_shard(shard: int) -> Broadcast:
        return _broadcast_automaton(
            windows.filter(pmod(xxhash64("window", "item_id"), n_shards) == shard)
        )

    null_hits = lit(None).cast(
        f"struct<hit_spans {_SPANS_SCHEMA}, item_ids array<string>>"
    )
    if n_shards == 1:
        return with_struct_fields(
            docs, _scan_with_automaton(broadcast_shard(0), null_hits)
        )

    join_key = temp_column_name()
    prior_hits_col = temp_column_name()
    shard_hits = []
    docs = docs.withColumn(join_key, sha2("text", 256))
    candidates = stage(
        docs.select(join_key, "text")
        .filter(may_contain_any_window("text", windows, _WORD_BYTE_CLASSES))
        .distinct()
    )
    for shard in range(1, n_shards):
        automaton_bc = broadcast_shard(shard)
        matched = with_struct_fields(
            candidates, _scan_with_automaton(automaton_bc, null_hits)
        ).filter(col("n_hit") > 0)
        shard_hits.append(stage(matched.select(join_key, "hit_spans", "item_ids")))
        automaton_bc.destroy()
    merge_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    hits = (
        reduce(DataFrame.union, shard_hits)
        .groupBy(join_key)
        .agg(struct(*merge_exprs).alias(prior_hits_col))
    )
    return with_struct_fields(
        join_lookup(docs, hits, [join_key]),
        _scan_with_automaton(broadcast_shard(0), col(prior_hits_col)),
    ).drop(join_key, prior_hits_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows with no benchmark hits, unchanged. `options` are passed to `find_contamination`."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(col("n_hit") == 0).select("row.*")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, text_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct pairs of `item_id` and normalized `window`."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_cols)).alias("text")
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = texts.select(
        "item_id",
        regexp_extract_all(lowercased, lit(f"{WORD_CHAR_PATTERN}+"), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        items.filter(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _broadcast_automaton(windows: DataFrame) -> Broadcast:
    """Broadcast the automaton with each window's word count and item ids, indexed by the automaton's values."""
    window_items = {}
    for item_id, window in windows.collect():
        window_items.setdefault(window, []).extend([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, window in enumerate(window_items):
        # Latin-1 maps each byte to one character, so the automaton's offsets match those of `TokenizedTexts`.
        automaton.add_word(f" {window} ".encode().decode("latin-1"), window_id)
    automaton.make_automaton()
    window_lengths = np.array(
        [window.count(" ") + 1 for window in window_items], np.int64
    )
    return windows.sparkSession.sparkContext.broadcast(
        (automaton, window_lengths, list(window_items.values()))
    )


def _scan_with_automaton(automaton_bc: Broadcast, prior_hits: Column) -> Column:
    """Scan `text` with the automaton and merge in the spans and item ids from other shards (`prior_hits`)."""

    def scan(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        automaton, window_lengths, window_items = automaton_bc.value
        words = TokenizedTexts.split(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
        (joined_text, space_offsets), row_indices = words.spaced(), words.owners()
        matches = automaton.iter(joined_text.decode("latin-1")) if window_items else ()
        end_offsets, window_ids = np.fromiter(matches, (np.int64, 2)).T
        stops = space_offsets.searchsorted(end_offsets)
        starts = stops - window_lengths[window_ids]
        # The texts were concatenated for scanning, so drop matches that cross a text boundary.
        starts, stops, window_ids = np.stack([starts, stops, window_ids])[
            :, row_indices[starts] == row_indices[stops - 1]
        ]

        is_hit = ranges_to_mask(starts, stops, len(words))
        item_ids = [set() for _ in range(len(texts))]
        for row, window_id in set(
            zip(row_indices[starts].tolist(), window_ids.tolist())
        ):
            item_ids[row].update(window_items[window_id])
        for row in np.flatnonzero(prior_batch.is_valid()):
            prior = prior_batch[row].as_py()
            item_ids[row].update(prior["item_ids"])
            for span in prior["hit_spans"]:
                is_hit[words.firsts[row] + span["first_word"] :][
                    : span["n_words"]
                ] = True
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(row_indices[is_hit], minlength=len(texts)),
            hit_spans=_build_hit_spans(words, is_hit),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        )

    return apply_text_udf(scan, _CONTAMINATION_SCHEMA, "text", prior_hits)


def _build_hit_spans(words: TokenizedTexts, is_hit: np.ndarray) -> pa.ListArray:
    """Return each text's spans of consecutive hit words, with offsets in code points."""
    first, last = words.runs(is_hit)
    rows = words.firsts.searchsorted(first, "right") - 1
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    text_start, start, end = (
        offsets - continuation_offsets.searchsorted(offsets)
        for offsets in (words.text_offsets[rows], words.starts[first], words.ends[last])
    )
    spans = to_struct_array(
        start=start - text_start,
        end=end - text_start,
        first_word=first - words.firsts[rows],
        n_words=last - first + 1,
    )
    return group_into_lists(rows, spans, len(words.counts))
