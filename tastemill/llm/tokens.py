"""Encode batches of texts as token ids within a Spark task."""

from __future__ import annotations

import os
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tastemill.llm.words import (
    byte_class,
    byte_class_mask,
    from_utf8_buffer,
    to_utf8_buffer,
)

ID_BYTES = 4
MAX_CACHE_ENTRIES = 600_000
MAX_CACHE_KEY_LENGTH = 32
CHUNKS_PER_CALL = 256

_ASCII_LETTER = byte_class(rb"[A-Za-z]")
# None of these bytes can start a whitespace character.
_WORD_START = byte_class(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")
_WORD_END = byte_class(rb"[\n!#$%&*,.:;?]")


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Caching encoder that matches ``tokenizers`` with ``add_special_tokens=False`` but runs several times faster.

    Byte-level BPE never merges across the space before a word or the punctuation after it. Texts are split at those
    boundaries and each distinct chunk is encoded once. For other tokenizer types, each text is a single chunk.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core. A thread pool per task would only duplicate the tokenizer's caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _splits_at_words(self._tokenizer)
        self._known = self._encoded(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the ``len(texts) + 1`` offsets that delimit them."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_boundary[:-2] = (np.frombuffer(data, np.uint8) == ord(" "))[
                :-1
            ] & byte_class_mask(data, _WORD_START)[1:]
            is_boundary[1:-1] |= (
                byte_class_mask(data, _ASCII_LETTER)[:-1]
                & byte_class_mask(data, _WORD_END)[1:]
            )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_utf8_buffer(data, chunk_offsets).dictionary_encode()
        id_bytes, id_offsets = to_utf8_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        # Arrow's memory pool would otherwise retain the memory used by the hash tables above.
        pa.default_memory_pool().release_unused()
        return (
            np.frombuffer(id_bytes, np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_BYTES,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks. Results are cached in Arrow arrays to save memory."""
        cache_indices = (
            pc.index_in(chunks, self._known["chunk"]).fill_null(-1).to_numpy().copy()
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        entries = pa.concat_batches([self._known, self._encoded(cache_misses)])
        # Long chunks rarely repeat, so skip caching them. Frequent chunks tend to appear early, so evict the newest.
        self._known = entries.filter(
            pc.less_equal(pc.binary_length(entries["chunk"]), MAX_CACHE_KEY_LENGTH)
        )
        if len(self._known) > MAX_CACHE_ENTRIES:
            self._known = self._known.slice(0, 2 * MAX_CACHE_ENTRIES // 3)
        return entries["ids"].take(cache_indices)

    def _encoded(self, chunks: pa.Array) -> pa.RecordBatch:
        ids = [
            array("I", encoding.ids).tobytes()
            for batch in batched(chunks.to_numpy(zero_copy_only=False), CHUNKS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.record_batch(
            {"chunk": chunks, "ids": pa.array(ids, pa.large_binary())}
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    return pre_tokenizer.use_regex and all(
        token.content[:2] + token.content[-2:] == "<||>"
        and token.content[2:-2].isidentifier()
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
