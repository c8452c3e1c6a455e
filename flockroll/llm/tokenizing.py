"""Batch tokenization of text blocks using the vocabulary files of public tokenizers."""

import os
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flockroll.llm.arrays import (
    batch_ranges_by_size,
    strings_to_buffers,
    sizes_to_offsets,
    buffers_to_strings,
)
from flockroll.llm.sequences import SPACE, WordSequence

TOKEN_LIST_TYPE = pa.list_(pa.int32())
# The tokenizer needs on the order of a hundred bytes of working memory per token.
BYTES_PER_CALL = 1 << 16
WORD_BYTES_PER_CALL = 1 << 11
MAX_REMEMBERED_WORDS = 2_000_000


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class Encoder:
    """A lazily loaded ``tokenizers`` definition. When broadcast, it is loaded once per worker."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each UTF-8 text, without adding special tokens."""
        chunks = [pa.array([], TOKEN_LIST_TYPE)]
        for start, end in batch_ranges_by_size(
            pc.binary_length(texts).to_numpy(), BYTES_PER_CALL
        ):
            strings = [
                text.decode(errors="replace")
                for text in texts[start:end].to_numpy(zero_copy_only=False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma to reduce the distinct word count."""
    data, offsets = strings_to_buffers(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[(data[positions - 1] | 0x20) - ord("a") < 26]
    return buffers_to_strings(
        np.insert(data, positions, SPACE), offsets + np.searchsorted(positions, offsets)
    )


class WordEncoder(Encoder):
    """An encoder that caches token IDs per word, matching ``Encoder`` for tokenizers that encode words independently.

    The tokenizer must discard whitespace, and split both on whitespace and between a letter and a period or comma.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Cache of each block's new words and their token IDs. The earliest entries hold the most common words.
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per call, which halves the runtime, and map tokens back to words by start offset."""
        data, offsets = strings_to_buffers(words)
        token_ids = []
        token_counts = [np.zeros(0, np.int64)]
        for start, end in batch_ranges_by_size(np.diff(offsets), WORD_BYTES_PER_CALL):
            text = (
                data[offsets[start] : offsets[end]].tobytes().decode(errors="replace")
            )
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            word_ends = np.flatnonzero(
                np.frombuffer(text.encode("utf-32-le"), np.uint32) == SPACE
            )
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            token_counts.append(
                np.bincount(
                    np.searchsorted(word_ends, token_starts), minlength=end - start
                )
            )
            token_ids += encoding.ids
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(token_counts)).astype(np.int32),
            np.int32(token_ids),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for an array of distinct words, encoding and caching any cache misses."""
        cached_words = pa.chunked_array(
            [chunk for chunk, _ in self._remembered], words.type
        )
        hit_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cached_ids = pa.chunked_array(
            [chunk for _, chunk in self._remembered], TOKEN_LIST_TYPE
        ).filter(hit_indices >= 0)
        hit_indices = hit_indices[hit_indices >= 0]
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        self._remembered.append(
            (words.take(miss_indices), self._encode_words(words.take(miss_indices)))
        )
        token_ids = pa.concat_arrays([*cached_ids.chunks, self._remembered[-1][1]])
        if len(cached_words) > MAX_REMEMBERED_WORDS:
            del self._remembered[len(self._remembered) // 2 :]
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        sequence = WordSequence(_detach_punctuation(texts))
        if not sequence.bounds[-1]:
            return pa.array([[]] * len(texts), TOKEN_LIST_TYPE)
        words = sequence.strings().dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        offsets = sizes_to_offsets(token_ids.value_lengths().to_numpy())[
            sequence.bounds
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids.flatten())
