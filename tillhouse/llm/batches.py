"""Vectorized tokenization and hashing of text batches with Arrow and NumPy, for Spark tasks."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

# Intermediate arrays use about 20 times as much memory as the input text.
BATCH_BYTES = 4 << 20

# Odd multipliers with well-mixed bits, taken from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the texts as a single array, replacing nulls with empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.fill_null("")


def slice_by_size(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`; an oversized row gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that split the texts into batches of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sums(
    values: np.ndarray | pa.Array, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Sum the values in each segment defined by `offsets`; empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(np.asarray(values), dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment defined by `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and its row offsets."""
    values = np.frombuffer(b"".join(np.asarray(packed)), dtype)
    return (
        values,
        counts_to_offsets(pc.binary_length(packed).to_numpy()) // values.itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent hashes."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def lead_values(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values left by `offset` positions, padding the end with zeros."""
    return np.concatenate(
        [values[offset:], np.zeros(min(offset, len(values)), values.dtype)]
    )


class WordBatch:
    """A batch of texts split on ASCII whitespace and stored as a flat array of words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        tokens = pc.ascii_split_whitespace(fill_null_texts(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self.values = tokens.values.filter(is_word)
        self.counts = sums(is_word, tokens.offsets.to_numpy())
        self.offsets = counts_to_offsets(self.counts)

    @cached_property
    def text_no(self) -> np.ndarray:
        """For each word, the index of its text in the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return self.offsets[1:][self.text_no] - np.arange(len(self.values))

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The dictionary-encoded words, so each distinct word is processed only once."""
        return self.values.dictionary_encode()

    @cached_property
    def _digests(self) -> np.ndarray:
        vocabulary = np.asarray(self.encoded.dictionary.cast(pa.binary()))
        return np.frombuffer(b"".join(map(xxh3_128_digest, vocabulary)), "<u8").reshape(
            -1, 2
        )

    def windows(self, length: int, half: int = 0) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word, truncated at the end of its text.

        `half` selects one of the two independent 64-bit halves of the 128-bit hash.
        """
        word_hashes = self._digests[:, half][self.encoded.indices.to_numpy()]
        ngram_hashes = word_hashes
        for offset in range(1, length):
            ngram_hashes = combine_hashes(
                ngram_hashes,
                lead_values(word_hashes, offset) * (self.remaining > offset),
            )
        return ngram_hashes

    def per_text(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum per-word values for each text."""
        return sums(values, self.offsets)


def window_coverage_mask(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of words covered by any `length`-word window, given a mask of window starts."""
    started_counts = np.cumsum(start_mask)
    ended_counts = np.concatenate(
        [np.zeros(length, started_counts.dtype), started_counts]
    )[: len(started_counts)]
    return started_counts > ended_counts
