"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyard.llm.batches import slice_batches, text_or_empty
from tallyard.llm.words import from_bytes_and_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_LONG_RUN_CHARS = 512
_LONG_RUN_RE = re.compile(rf"\s{{{_LONG_RUN_CHARS}}}|\S{{{_LONG_RUN_CHARS}}}")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents and return one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    Each text is encoded with the `tokenizers` JSON file at `tokenizer_path`, and `end_id` is appended. Null
    text is treated as empty and yields only `end_id`. Documents longer than `max_length` tokens are split
    into pieces of that length, except that the first may be shorter. `start` is the piece's token offset in
    the document, and `ids` holds little-endian uint32 values. Rows are processed independently, even if
    their id is null or duplicated. The tokenizer file is only needed on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _to_tiktoken_args(json.loads(tokenizer_json)))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            encoded = [encoder.encode(text) for text in batch["text"].to_pylist()]
            n_tokens = np.array(list(map(len, encoded)))
            token_ids = np.insert(
                np.concatenate(encoded), n_tokens.cumsum(), end_id
            ).astype(TOKEN_ID_DTYPE)
            yield _split_into_pieces(
                batch["doc_id"], token_ids, n_tokens + 1, max_length
            )

    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_length)
    rows = np.arange(len(n_tokens)).repeat(n_pieces)
    piece_index = np.arange(len(rows)) - (n_pieces.cumsum() - n_pieces)[rows]
    stop = n_tokens[rows] - (n_pieces[rows] - piece_index - 1) * max_length
    start = np.maximum(stop - max_length, 0)
    columns = {
        "doc_id": doc_ids.take(rows),
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": stop - start,
        "ids": from_bytes_and_offsets(
            token_ids.tobytes(),
            np.append(0, (stop - start).cumsum()) * TOKEN_ID_DTYPE.itemsize,
        ),
    }
    return pa.record_batch(columns)


def _to_tiktoken_args(config: dict) -> dict | None:
    """Return `tiktoken` arguments for a plain byte-level BPE with ids in merge order, or None otherwise."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported_options += [
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None

    # The vocabulary stores visible bytes as themselves and maps the rest to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = {
        byte: byte for byte in range(256) if byte not in remapped_bytes
    } | dict(enumerate(remapped_bytes, 256))
    tokens = [
        *map(chr, byte_decoder),
        *("".join(pair).replace(" ", "") for pair in model["merges"]),
    ]
    token_ids = [model["vocab"].get(token, -1) for token in tokens]
    if min(token_ids) < 0 or (np.diff(token_ids[len(byte_decoder) :]) <= 0).any():
        return None
    return {
        "mergeable_ranks": {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in zip(tokens, token_ids)
        },
        "special_tokens": {token["content"]: token["id"] for token in added_tokens},
    }


class _Encoder:
    """Produces the same ids as `tokenizers`, using the much faster `tiktoken` where possible."""

    def __init__(self, tokenizer_json: str, tiktoken_args: dict | None):
        self._definition = tokenizer_json
        self._ranks = tiktoken_args

    def encode(self, text: str) -> np.ndarray:
        # A very long word or whitespace run would slow down or crash `tiktoken`.
        if self._ranks and not any(
            _LONG_RUN_RE.match(text, pos)
            for pos in range(0, len(text), _LONG_RUN_CHARS)
        ):
            return self._ranked.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "from-file", pat_str=_BYTE_LEVEL_SPLIT_PATTERN, **self._ranks
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
