"""Word-level caching for tokenization, so repeated words are not re-encoded.

Byte-level BPE splits a text with ``SPLIT_PATTERN`` and encodes each match independently. Most words in a corpus are
repeats, so texts are first split with vectorized operations at positions that are guaranteed to be match boundaries.
Only the segments missing from the worker's cache are sent to the tokenizer.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoup.llm.columns import unflatten_bytes, flatten_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 24 << 20

# Character class of each byte value. In UTF-8, non-ASCII whitespace starts with one of four lead bytes.
OTHER, LETTER, PUNCTUATION, SPACE, BREAK, UNSURE = range(6)
BYTE_KINDS = np.full(256, OTHER, np.uint8)
BYTE_KINDS[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = UNSURE
BYTE_KINDS[list(string.ascii_letters.encode())] = LETTER
BYTE_KINDS[list(string.punctuation.encode())] = PUNCTUATION
BYTE_KINDS[list(b"\t\n\v\f\r")] = BREAK
BYTE_KINDS[list(b" ")] = SPACE


def vocabulary_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments of complete ``SPLIT_PATTERN`` matches.

    Returns the segments and their offsets: the index of each text's first segment, followed by the total count. The
    pattern splits a segment in isolation exactly as it does within the full text.
    """
    data, offsets = flatten_bytes(texts)
    kinds = BYTE_KINDS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    precedes_word = (kinds[1:] <= PUNCTUATION) & ~is_boundary[1:-1]
    is_last_space = precedes_word & (kinds[:-1] == SPACE)
    is_last_break = precedes_word & (kinds[:-1] == BREAK)
    is_boundary[:-2] |= is_last_space | is_last_break
    is_boundary[1:-1] |= is_last_break | (
        (kinds[:-1] == LETTER) & (kinds[1:] == PUNCTUATION)
    )
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists, with group boundaries given by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class WordCache:
    """Encodes texts with ``encode_words``, caching up to ``CACHE_BYTES`` of words and their token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        encoded = concat_lists(
            self._ids_of(dict_array.dictionary).take(dict_array.indices), word_offsets
        )
        # Evict the newer half. Words are stored in first-seen order, so the frequent ones are in the older half.
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return encoded

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of ``distinct_words``, encoding and caching any cache misses.

        The hash table is built on the input words because there are far fewer of them than cached words.
        """
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        if len(cache_misses := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
            self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices)
