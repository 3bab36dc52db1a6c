"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from recoup.llm.columns import (
    apply_arrow_udf,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from recoup.llm.words import WordCache

TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
BYTES_PER_CALL = 1 << 12


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    max_tokens: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: ``key``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    Each document is tokenized in full and terminated with ``end_id``. Special tokens in the text are encoded as plain
    text. Only documents longer than ``max_tokens`` are split, and only the first piece may be shorter than that. A null
    or empty text yields just ``end_id``. Null keys and duplicate rows are processed like any other document, other
    columns are ignored, and empty input produces an empty result.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(texts: pa.Array) -> tuple:
        encoded = text_encoder(definition)(texts)
        doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy().astype(TOKEN_DTYPE),
            np.cumsum(doc_lengths - 1),
            end_id,
        )
        piece_counts = -(-doc_lengths // max_tokens)
        offsets = lengths_to_offsets(piece_counts)
        piece_index = np.arange(offsets[-1]) - np.repeat(offsets[:-1], piece_counts)
        end = (
            np.repeat(doc_lengths - (piece_counts - 1) * max_tokens, piece_counts)
            + piece_index * max_tokens
        )
        length = np.minimum(end, max_tokens)
        columns = [
            piece_index.astype(np.int32),
            end - length,
            length,
            unflatten_bytes(ids, TOKEN_DTYPE.itemsize * lengths_to_offsets(length)),
        ]
        pieces = pa.StructArray.from_arrays(
            columns, ["piece", "start", "length", "ids"]
        )
        return (pa.ListArray.from_arrays(offsets, pieces),)

    chunked = docs.select(
        col(key).alias("id"),
        apply_arrow_udf(sanitize_text(text), PIECES_SCHEMA, tokenize_and_split)[
            "pieces"
        ].alias("pieces"),
    )
    return chunked.select(col("id").alias(key), inline("pieces"))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids. It is cached across tasks in each Python worker."""
    can_cache_words = _is_plain_byte_level_bpe(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return (
        WordCache(_make_word_encoder(tokenizer)).encode
        if can_cache_words
        else encode_texts
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, where a word's token ids do not depend on its context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    unsupported_options = (
        *(definition.get("normalizer"), pre_tokenizer.get("add_prefix_space")),
        *(
            model.get(name)
            for name in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(not token["special"] for token in definition.get("added_tokens", ())),
    )
    return (
        is_byte_level
        and not any(unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batched word encoder. Byte-level tokens have one character per byte, so their lengths locate word ends."""
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(words: pa.Array) -> pa.ListArray:
        batches = (
            part.to_pylist()
            for part in iter_slices(words.cast(pa.string()), BYTES_PER_CALL)
        )
        encodings = (
            tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False)
            for batch in batches
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), flatten_bytes(words)[1]
            ),
            ids,
        )

    return encode_words
