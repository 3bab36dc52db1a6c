"""Token alignment between two tokenizers on the same texts, e.g. for cross-tokenizer distillation.

Tokenizer A is byte-level and tokenizer B is a SentencePiece model. B prepends a space to each text, so A's input gets
one too. An alignment group ends wherever both have a token ending at the same byte offset. Two tokens whose byte ranges
overlap form a link. ``pair_runs`` counts the links per id pair across the corpus, with B's id as the major key.
"""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recoup.llm import pair_runs
from recoup.llm.columns import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from recoup.llm.pieces import text_encoder
from recoup.llm.tasks import Batches, map_arrow_batches, stored

# Bytes of text aligned per batch, and the buffered link and document counts at either of which a task spills.
ALIGNMENT_BATCH_BYTES = 1 << 19
SPILL_LINKS = 1 << 21
SPILL_DOCUMENTS = 1 << 15

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Delimiter after an id in ``groups``: between one tokenizer's ids, after A's ids, after a group, and at the end.
SEPARATORS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """Lazily evaluated results of ``align_tokenizers``.

    Attributes:
        documents: One row per input row, with its key; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the
            number of links whose pair has the highest count for its B id, ties included; ``count_sum``, the sum of
            pair counts over its links; and ``groups``.
        pairs: One row per linked ``a_id`` and ``b_id``, with its corpus-wide ``count`` and an ``is_best`` flag.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_level_file: str | os.PathLike,
    sentencepiece_file: str | os.PathLike,
    key_col: str = "doc_id",
    text_col: str = "text",
    groups_as: Callable[[Column], Column] = lambda groups: groups,
) -> Alignment:
    """Tokenize each full text once with each tokenizer, and count links across the corpus.

    ``groups`` is formatted like ``a1,a2|b1;a3|b2,b3``. It is several times larger than the text, so ``groups_as`` can
    reduce it before anything is materialized. Special token strings are treated as ordinary text.

    A text that is null, empty or not losslessly encoded by both tokenizers gets zero counts and empty groups. Null
    keys and duplicate rows are counted like any other document. Other columns are ignored, and empty input gives
    empty results.
    """
    models = (
        Path(byte_level_file).read_text(encoding="utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )
    texts = docs.select(
        concat(lit(" "), sanitize_text(text_col)).alias("text"),
        col(key_col).alias("key"),
    )
    ddl = f"spill long, slot long, {' long, '.join(COUNT_COLUMNS)} long, groups string, {pair_runs.RUN_SCHEMA}"
    schema = StructType.fromDDL(ddl).add("key", texts.schema["key"].dataType)
    arrow_schema = to_arrow_schema(schema)
    spill_links = SPILL_LINKS

    def align_and_spill(batches: Batches) -> Batches:
        for batch in _emit_documents_and_runs(
            batches, _load_tokenizers(*models), spill_links
        ):
            columns = (
                batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch))
                for f in arrow_schema
            )
            yield pa.record_batch(list(columns), arrow_schema.names).cast(arrow_schema)

    spilled = stored(
        map_arrow_batches(texts, align_and_spill, schema).withColumn(
            "groups", groups_as(col("groups"))
        )
    )
    runs = spilled.where("radix IS NOT NULL").select(
        "spill", "radix", "pairs", "postings"
    )
    num_spills = spilled.where("slot = 0").count()
    totals = pair_runs.merge_run_totals(runs, num_spills)
    doc_stats = pair_runs.aggregate_by_document(runs, totals, num_spills)
    documents = spilled.where("slot IS NOT NULL").join(
        doc_stats.hint("merge"), ["spill", "slot"], "left"
    )
    stat_cols = (coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum"))
    return Alignment(
        documents.select(
            col("key").alias(key_col), *COUNT_COLUMNS, *stat_cols, "groups"
        ),
        pair_runs.explode_pair_counts(totals).withColumnsRenamed(
            {"minor": "a_id", "major": "b_id"}
        ),
    )


class TokenizerAdapter(NamedTuple):
    """Common tokenizer interface: an encoder for space-prefixed texts, and the token bytes indexed by id."""

    encode: Callable[[pa.Array], pa.ListArray]
    tokens: pa.Array

    def spelled(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes."""
        return _concat_segments(
            self.tokens.take(ids.flatten()),
            lengths_to_offsets(ids.value_lengths().to_numpy()),
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return np.cumsum(pc.binary_length(self.tokens).to_numpy().take(ids))


@lru_cache(maxsize=1)
def _load_tokenizers(
    byte_level: str, sentencepiece: bytes
) -> tuple[TokenizerAdapter, TokenizerAdapter]:
    """Load both tokenizers, cached per Python worker for reuse across tasks."""
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_bytes = dict(zip(count(256), unprintable))
    vocab = {
        token_id: token
        for token, token_id in Tokenizer.from_str(byte_level).get_vocab().items()
    }
    a_tokens = [
        vocab.get(n, "").translate(to_bytes).encode("latin-1", "replace")
        for n in range(max(vocab) + 1)
    ]

    model = SentencePieceProcessor(model_proto=sentencepiece)
    pieces = enumerate(map(model.id_to_piece, range(len(model))))
    b_tokens = [
        bytes.fromhex(p[3:5]) if model.is_byte(n) else p.replace("▁", " ").encode()
        for n, p in pieces
    ]
    if max(len(a_tokens), len(b_tokens)) > 1 << pair_runs.ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << pair_runs.ID_BITS} ids at most")

    def encode_pieces(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (model.encode(text[1:]) for text in texts.to_pylist()), pa.list_(pa.int32())
        )

    return TokenizerAdapter(
        text_encoder(byte_level), pa.array(a_tokens)
    ), TokenizerAdapter(encode_pieces, pa.array(b_tokens))


def _emit_documents_and_runs(
    batches: Batches,
    tokenizers: tuple[TokenizerAdapter, TokenizerAdapter],
    spill_links: int,
) -> Batches:
    """For each spill, yield its document rows, keyed by ``spill`` and ``slot``, followed by its sorted runs."""
    slices = (
        rows
        for batch in batches
        for rows in iter_slices(batch.to_struct_array(), ALIGNMENT_BATCH_BYTES)
    )
    for spill_id in count(TaskContext.get().partitionId() << 32):
        buffered, num_docs = [], 0
        for rows in slices:
            columns, a_ids, b_ids = _align(rows.field("text"), *tokenizers)
            slots = np.arange(num_docs, num_docs := num_docs + len(rows))
            buffered.append(
                pair_runs.encode_pair_records(
                    a_ids, b_ids, np.repeat(slots, columns["n_links"])
                )
            )
            yield pa.record_batch(
                {
                    "spill": [spill_id] * len(rows),
                    "slot": slots,
                    "key": rows.field("key"),
                    **columns,
                }
            )
            if num_docs >= SPILL_DOCUMENTS or sum(map(len, buffered)) >= spill_links:
                break
        if not num_docs:
            return
        if runs := [
            {"spill": spill_id, **run}
            for run in pair_runs.spill_sorted_runs(np.concatenate(buffered))
        ]:
            yield pa.RecordBatch.from_pylist(runs)


def _align(
    texts: pa.Array, a: TokenizerAdapter, b: TokenizerAdapter
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the ``COUNT_COLUMNS`` and ``groups`` of each text, and the A and B ids of all links in order.

    Each span between adjacent token boundaries, from either tokenizer, is covered by exactly one A token and one B
    token, so it corresponds to one link.
    """
    (a_ids, n_a), (b_ids, n_b) = _encode_lossless(texts, a, b)
    a_ends, b_ends = a.ends(a_ids), b.ends(b_ids)
    end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
    end_flags[a_ends] = 0b01
    end_flags[b_ends] |= 0b10
    a_ends_group = end_flags[a_ends] == 0b11
    b_ends_group = end_flags[b_ends] == 0b11
    n_groups = np.diff(lengths_to_offsets(a_ends_group)[lengths_to_offsets(n_a)])
    counts = dict(
        zip(COUNT_COLUMNS, (n_a, n_b, n_groups, n_a + n_b - n_groups), strict=True)
    )

    id_count = max(len(a.tokens), len(b.tokens))
    groups = _format_groups(
        (a_ids, a_ends_group),
        (b_ids, b_ends_group),
        lengths_to_offsets(n_a + n_b),
        id_count,
    )
    link_flags = end_flags.compress(end_flags > 0)
    a_links = a_ids[lengths_to_offsets(link_flags & 1)[:-1]]
    b_links = b_ids[lengths_to_offsets(link_flags >> 1)[:-1]]
    return {**counts, "groups": groups}, a_links, b_links


def _encode_lossless(
    texts: pa.Array, *tokenizers: TokenizerAdapter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each tokenizer's flattened ids and token count per text.

    A text that fails to round-trip through any of the tokenizers gets no tokens.
    """
    encoded = [tok.encode(texts) for tok in tokenizers]
    matches = [
        pc.equal(tok.spelled(ids), texts.cast(pa.binary()))
        for tok, ids in zip(tokenizers, encoded, strict=True)
    ]
    is_valid = np.logical_and.reduce(matches)
    return (
        (
            ids.filter(is_valid).flatten().to_numpy(),
            ids.value_lengths().to_numpy() * is_valid,
        )
        for ids in encoded
    )


def _format_groups(
    a: tuple, b: tuple, text_offsets: np.ndarray, id_count: int
) -> pa.Array:
    """Build the ``groups`` string of each text from each tokenizer's ids and end-of-group flags."""
    (a_ids, a_ends_group), (b_ids, b_ends_group) = a, b
    sizes = np.column_stack(
        [
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_ends_group, b_ends_group)
        ]
    )
    is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
    indices = np.empty(len(is_a), np.int32)
    indices[np.flatnonzero(is_a)] = a_ids * len(
        SEPARATORS
    ) + a_ends_group * SEPARATORS.index("|")
    indices[np.flatnonzero(~is_a)] = b_ids * len(
        SEPARATORS
    ) + b_ends_group * SEPARATORS.index(";")
    indices[np.unique(text_offsets)[1:] - 1] += SEPARATORS.index("") - SEPARATORS.index(
        ";"
    )
    return _concat_segments(_build_id_strings(id_count).take(indices), text_offsets)


@lru_cache(maxsize=1)
def _build_id_strings(id_count: int) -> pa.Array:
    return pa.array(
        (f"{token_id}{sep}" for token_id in range(id_count) for sep in SEPARATORS),
        pa.binary(),
    )


def _concat_segments(parts: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(parts)
    return unflatten_bytes(data, offsets[segment_offsets])
