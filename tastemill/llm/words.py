"""Vectorized tokenization of Arrow text batches within a task, without creating a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LOWER_ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")


class Words:
    """The words of a batch as a flat array with offsets. Text ``i`` spans ``values[first[i]:first[i + 1]]``."""

    def __init__(self, values: pa.Array, offsets: np.ndarray):
        self.values, self.first = values, offsets
        self._encoded: pa.DictionaryArray | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, vocabulary)``."""
        if self._encoded is None:
            self._encoded = self.values.dictionary_encode()
        return self._encoded.indices.to_numpy(), self._encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, stable across batches."""
        indices, vocabulary = self.encoded()
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[indices]

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return segment_sums(word_values, self.first)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, including the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def from_utf8_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of :func:`to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def byte_class_mask(data: bytes, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.translate(class_table), bool)


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split each text into maximal runs of bytes that belong to a :func:`byte_class`."""
    data, offsets = to_utf8_buffer(texts)
    in_word = byte_class_mask(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    packed = data.translate(
        None, bytes(value for value in range(256) if not word_bytes[value])
    )
    return Words(
        from_utf8_buffer(packed, lengths_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, offsets),
    )


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, LOWER_ALPHANUMERIC)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list per group. The values must already be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    arrays = [
        field if isinstance(field, pa.Array) else pa.array(field)
        for field in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))
