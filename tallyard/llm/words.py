"""Vectorized word tokenization and hashing, with words stored as offsets into UTF-8 bytes."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE_BYTE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def from_bytes_and_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing `data` between consecutive offsets. Inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(
    word_hashes: np.ndarray, window_starts: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes of the `n_words`-word window at each of `window_starts`."""
    weights = (
        splitmix64(np.arange(1, 2 * n_words + 1, dtype=np.uint64)).reshape(
            n_words, 2, 1
        )
        | 1
    )
    sums = np.zeros((2, len(window_starts)), np.uint64)
    for offset, weight in enumerate(weights):
        sums += word_hashes[offset:][window_starts] * weight
    return tuple(splitmix64(sums))


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any of the half-open ranges."""
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, stops)
    )
    return (start_counts - stop_counts)[:size].cumsum() > 0


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. A word is a run of bytes of the same nonzero class."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, byte_classes: bytes = NON_SPACE_BYTE_CLASSES
    ) -> Self:
        data, offsets = to_bytes_and_offsets(texts)
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        return cls(
            data,
            offsets,
            starts,
            boundaries[word_runs + 1],
            starts.searchsorted(offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self)) - self.firsts[:-1].repeat(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.firsts[1:].repeat(self.counts) - np.arange(len(self))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run of words selected by `mask` within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.firsts] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words with one space before, between and after them, and the offsets of those spaces."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = from_bytes_and_offsets(self.data, bounds).take(2 * np.arange(len(self)))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(self)], words), b" ")[
            0
        ].as_py()
        return b" %b " % joined, np.append(0, (self.ends - self.starts + 1).cumsum())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks and vectorized across words."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(lengths.astype(np.uint64))
        pending_words = np.arange(len(self))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_words] - offset
            block = (
                uint64_view[self.starts[pending_words] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_words] = splitmix64(hashes[pending_words] + block)
            pending_words = pending_words[remaining_bytes > 8]
        for word_index in pending_words:
            hashes[word_index] = xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
