"""Encoding texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Ids are serialised as binary values of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map.
"""

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linemill.llm.workers import Words, iter_chunks, split_words

ID_BYTES = 4

_CHUNK_BYTES = 1 << 20
_MAX_REMEMBERED_BYTES = 40 << 20
_MAX_SEGMENTS = 1_000
_WORD_BATCH_SIZE = 500

# A full stop or comma after a Latin letter, at the end of a word.
_TRAILING_PUNCTUATION_PATTERN = "([a-zß-öø-ÿ])([.,])$"

# Whole-text and per-word encoding give different ids for this text if the tokenizer preserves
# whitespace or case, or if it merges letters with the characters that follow them.
_PROBE_TEXT = (
    " It's 2  of the\tBEST,\r\nnaïve\x0b\x0c(one) . Café, etc. Mr. Unheardof Inc.\n"
)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Encode whole texts without special tokens. Every executor must be able to read the file."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        chunks = iter_chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays([*map(_load_encoder(tokenizer_file).encode, chunks)])

    return encode(text)


def ids_to_bytes(*ids: int) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """A tokenizer wrapper that caches ids per word, provided that this gives identical output."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array([*map(self._whole, texts.to_pylist())], pa.binary())

    def _whole(self, text: str) -> bytes:
        return ids_to_bytes(*self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        parts = split_words(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        return _concat_word_ids(
            words,
            _concat_word_ids(parts, self._look_up(parts.vocabulary.cast(pa.string()))),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(word_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_ids = self._learn(words.filter(take_indices < 0))
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(new_ids))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode new words and cache them as a separate chunk, to avoid copying existing entries."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = dict(self._encode_words(word_list))
        ids = pa.array([*map(ids_by_word.get, word_list)], pa.binary())
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": words, "ids": ids})]
        )
        if self._known["word"].num_chunks > _MAX_SEGMENTS:
            self._known = self._known.combine_chunks()
        return ids

    def _forget(self) -> None:
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode words of ASCII letters directly with the model. Others need normalising first."""
        model, remaining_words = self._tokenizer.model, []
        for word in words:
            if word.isascii() and word.isalpha():
                yield word, ids_to_bytes(
                    *[token.id for token in model.tokenize(word.lower())]
                )
            else:
                remaining_words.append(word)
        for batch_start in range(0, len(remaining_words), _WORD_BATCH_SIZE):
            batch = remaining_words[batch_start : batch_start + _WORD_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = ids_to_bytes(*encoding.ids)
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1)) * ID_BYTES
            )
            yield from zip(
                batch, (ids[start:stop] for start, stop in pairwise(offsets.tolist()))
            )


def _concat_word_ids(words: Words, vocabulary_ids: pa.Array) -> pa.Array:
    ids_per_text = pa.LargeListArray.from_arrays(
        words.bounds, vocabulary_ids.take(words.codes)
    )
    return pc.binary_join(ids_per_text, b"")


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> _Encoder:
    """Cache the encoder per worker, so that later tasks reuse the tokenizer and its word cache."""
    return _Encoder(tokenizer_file)
