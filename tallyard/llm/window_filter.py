"""A Bloom filter over word windows (n-grams) that rules out most non-matching texts in a single pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, size, split

from tallyard.llm.batches import apply_text_udf, slice_batches
from tallyard.llm.words import TokenizedTexts, hash_windows

# One 64-bit cell per window, capped at 32 MiB. Beyond that, more windows only raise the false positive rate.
MAX_CELLS = 2**22
_CELL_BITS = 64
_PROBES = 6


def may_contain_any_window(
    text: Column | str, windows: DataFrame, byte_classes: bytes
) -> Column:
    """Return true for every text that contains a `window` after ASCII lowercasing, with few false positives.

    A window is one or more words, as defined by `byte_classes`, joined by single spaces. Null text never matches.
    """
    counts_by_length = dict(
        windows.groupBy(size(split("window", " "))).count().collect()
    )
    n_cells = min(sum(counts_by_length.values()) + 1, MAX_CELLS)

    def get_bit_indices(hash1: np.ndarray, hash2: np.ndarray, probe: int) -> np.ndarray:
        return (hash1 + probe * hash2) % (n_cells * _CELL_BITS)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "window"):
            words = TokenizedTexts.split(batch["window"], byte_classes)
            word_hashes = words.hashes()
            for length in counts_by_length:
                hashes = hash_windows(
                    word_hashes, words.firsts[:-1][words.counts == length], length
                )
                for probe in range(_PROBES):
                    cell, bit = np.divmod(get_bit_indices(*hashes, probe), _CELL_BITS)
                    yield pa.record_batch(
                        {"cell": cell.view(np.int64), "bits": (1 << bit).view(np.int64)}
                    )

    cell_masks = windows.select("window").mapInArrow(
        compute_bit_masks, "cell long, bits long"
    )
    cell_masks = cell_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    cells_broadcast = windows.sparkSession.sparkContext.broadcast(cells)

    def probe_filter(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(pc.ascii_lower(texts), byte_classes)
        may_match = np.zeros(len(texts), bool)
        word_hashes = words.hashes()
        remaining = words.remaining()
        text_indices = words.owners()
        for length in counts_by_length:
            window_starts = np.flatnonzero(remaining >= length)
            hash1, hash2 = hash_windows(word_hashes, window_starts, length)
            for probe in range(_PROBES):
                cell, bit = np.divmod(get_bit_indices(hash1, hash2, probe), _CELL_BITS)
                is_set = (cells_broadcast.value[cell] >> bit & 1) == 1
                window_starts = window_starts[is_set]
                hash1 = hash1[is_set]
                hash2 = hash2[is_set]
            may_match[text_indices[window_starts]] = True
        return pa.array(may_match)

    return apply_text_udf(probe_filter, "boolean", text)
