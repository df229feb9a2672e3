"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each window's
byte embeddings, followed by max pooling and a softmax that outputs language probabilities.
The network is trained on a bounded sample and takes a few kilobytes; inference requires no shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from tallyard.llm.batches import (
    apply_text_udf,
    to_struct_array,
    text_or_empty,
    with_struct_fields,
)
from tallyard.llm.learning import optimize_adam, softmax
from tallyard.llm.words import build_byte_classes, to_bytes_and_offsets
from tallyard.runtime import collect_at_most, create_literal_df

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EXCERPT_CHARS = 4 * WINDOW_BYTES
_WINDOWS_PER_BATCH = 64
_LETTER_PATTERN = r"\p{L}"
_IS_LETTER_BYTE = np.frombuffer(build_byte_classes(rb"[a-z\x80-\xFF]"), bool)


@dataclass(frozen=True)
class LanguageNetwork:
    """A trained network with one output class per entry in `languages`."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        max_examples: int = 16_000,
        steps: int = 1200,
        seed: int = 0,
    ) -> Self:
        """Train on the `text` and `lang` of at most `max_examples` rows, roughly balanced across languages.

        Rows with no language or no letters are ignored, and duplicates count once. Sampling is based on
        a hash of the text, so the result does not depend on row order or partitioning.
        If there are no usable rows, the network has no languages.
        """
        examples = _sample_excerpts(labeled_df, max_examples, seed)
        languages, targets = np.unique(
            [row.lang for row in examples], return_inverse=True
        )
        rng = np.random.default_rng(seed)
        n_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
        # Filters of all widths share one matrix; this mask keeps the unused taps of narrower filters at 0.
        taps = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
            FILTER_WIDTHS, FILTERS_PER_WIDTH
        )
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, taps.shape) * taps,
            np.zeros(n_filters),
            rng.normal(0, 0.1, (n_filters, len(languages))),
            np.zeros(len(languages)),
        )
        weights = [weight.astype(np.float32) for weight in weights]
        network = cls(tuple(languages.tolist()), *weights)
        if not examples:
            return network
        data, offsets = to_bytes_and_offsets(
            pc.utf8_lower(pa.array([row.excerpt for row in examples]))
        )
        window_view = _sliding_window_view(data)

        def compute_batch_gradients() -> tuple:
            row_indices = rng.integers(len(targets), size=_WINDOWS_PER_BATCH)
            # Randomly truncate windows so that the network also learns to classify short texts.
            lengths = np.minimum(
                rng.integers(8, WINDOW_BYTES + 1, len(row_indices)),
                np.diff(offsets)[row_indices],
            )
            starts = rng.integers(
                offsets[row_indices], offsets[row_indices + 1] - lengths + 1
            )
            return network._gradients(
                _extract_padded_windows(window_view, starts, lengths),
                targets[row_indices],
                taps,
            )

        optimize_adam(weights, compute_batch_gradients, steps, rate=0.02)
        return network

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its mean probability over windows, weighted by letter count."""
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
            # Windows overlap just enough for the widest filter to cover every byte n-gram.
            stride = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            n_windows = -(-np.diff(offsets) // stride) * has_letter
            row_indices = np.arange(len(texts)).repeat(n_windows)
            starts = offsets[row_indices] + stride * (
                np.arange(len(row_indices))
                - (n_windows.cumsum() - n_windows)[row_indices]
            )
            windows = _extract_padded_windows(
                _sliding_window_view(data), starts, offsets[row_indices + 1] - starts
            )

            pooled = np.empty((len(row_indices), len(self.filter_bias)), np.float32)
            for batch_start in range(0, len(row_indices), _WINDOWS_PER_BATCH):
                batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
                pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
            n_letters = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
            np.add.at(scores[:, 1:], row_indices, self._classify(pooled)[1] * n_letters)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            lang_score=scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding patch and the filter activations at each position of each window."""
        patches = self.embedding.take(
            sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)

    def _gradients(
        self, windows: np.ndarray, targets: np.ndarray, taps: np.ndarray
    ) -> tuple:
        """Return the cross-entropy gradient for each weight. Only each filter's max-pooled position contributes."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        window_indices = np.arange(len(windows))
        features, logit_grads = self._classify(activations.max(axis=0))
        logit_grads[window_indices, targets] -= 1
        pooled_grads = logit_grads @ self.output.T * (features > 0)

        max_patches = patches[max_positions, window_indices[:, None]].reshape(
            *max_positions.shape, -1
        )
        max_patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            window_indices[:, None], max_positions
        ].ravel()
        byte_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return (
            np.column_stack(
                [
                    np.bincount(max_patch_bytes, dim_grads, 256)
                    for dim_grads in byte_grads.T
                ]
            ),
            np.einsum("wf,wfp->pf", pooled_grads, max_patches) * taps,
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )


def identify_languages(docs_df: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1), predicted from the full `text` column only.

    Text that is null or has no letters gets `und` with a score of 0, as does all text if the network
    has no languages. Ties go to the first language in sort order. Each row is scored independently,
    regardless of its ID or length. Existing columns with these names are replaced, and all others pass through.
    """
    return with_struct_fields(
        docs_df,
        apply_text_udf(network.predict, "lang_pred string, lang_score double", "text"),
    )


def filter_by_language_score(
    docs_df: DataFrame, network: LanguageNetwork, min_score: float = 0.5
) -> DataFrame:
    """Keep, unchanged, the rows whose text scores at least `min_score` for one of the network's languages.

    A network with no languages has no basis for rejecting text, so it keeps every row that contains a letter.
    """
    if not network.languages:
        return docs_df.filter(text_or_empty("text").rlike(_LETTER_PATTERN))

    def is_identified(texts: pa.Array) -> pa.Array:
        language, score = network.predict(texts).flatten()
        return pc.and_(
            pc.not_equal(language, UNDETERMINED), pc.greater_equal(score, min_score)
        )

    return docs_df.filter(apply_text_udf(is_identified, "boolean", "text"))


def _sample_excerpts(labeled_df: DataFrame, max_examples: int, seed: int) -> list:
    """Collect a stratified sample of rows with `lang` and an `excerpt` from a pseudorandom offset in the text."""
    valid_df = labeled_df.select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    valid_df = valid_df.filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    language_counts = collect_at_most(
        valid_df.groupBy("lang").count(), max_examples, "languages"
    )
    fractions = [
        (language, max_examples / len(language_counts) / n)
        for language, n in language_counts
    ]
    fractions = broadcast(
        create_literal_df(
            labeled_df.sparkSession, fractions, "lang string, share double"
        )
    )

    sample_key = pmod(xxhash64("text", lit(seed)), lit(2**40)) / 2**40 / col("share")
    start = 1 + pmod(
        F.hash("text"), greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))
    )
    sampled_df = (
        valid_df.join(fractions, "lang")
        .withColumn("draw", sample_key)
        .filter("draw < 1")
    )
    excerpts_df = sampled_df.select(
        "draw", "lang", substr("text", start, lit(_EXCERPT_CHARS)).alias("excerpt")
    )
    return excerpts_df.distinct().orderBy(*excerpts_df.columns).head(max_examples)


def _sliding_window_view(data: bytes) -> np.ndarray:
    """Return a view with one window starting at each byte offset."""
    return sliding_window_view(
        np.frombuffer(data + bytes(WINDOW_BYTES), np.uint8), WINDOW_BYTES
    )


def _extract_padded_windows(
    window_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract up to `lengths` bytes from each start, space-padded to the window size plus the widest filter."""
    windows = np.full(
        (len(starts), WINDOW_BYTES + _MAX_FILTER_WIDTH), ord(" "), np.uint8
    )
    np.copyto(
        windows[:, 1 : 1 + WINDOW_BYTES],
        window_view[starts],
        where=np.arange(WINDOW_BYTES) < lengths[:, None],
    )
    return windows
