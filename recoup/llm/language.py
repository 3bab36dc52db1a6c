"""Language identification using prediction by partial matching (Cleary and Witten 1984, with Moffat's method C).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was seen for that
language, plus an escape cost for each longer context. A text is assigned the language that encodes it in the fewest
bits. Counts are frozen after fitting, so a byte's cost depends only on the bytes just before it: texts are scored
within their partitions, without a shuffle, and the cost of each distinct n-gram is computed once per slice.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recoup.llm.columns import (
    SLICE_SIZE,
    apply_arrow_udf,
    flatten_bytes,
    release_memory,
    add_package_to_worker_path,
    sanitize_text,
    with_struct_fields,
)
from recoup.llm.sampling import SampleLimit, digest_and_size_columns, sample_texts

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleLimit(texts=2000, bytes=2 << 20)

# An n-gram is a byte and its context, packed into a signed 64-bit integer with the oldest byte most significant.
MAX_ORDER = 6

# Pads the context before the start of a text. This byte never occurs in UTF-8.
START = 0xFF

# Code lengths are summed in fixed point, in units of this many bits, so the result is independent of summation order.
BIT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TreeLevel:
    """All nodes at one depth of a context tree."""

    grams: np.ndarray  # Sorted n-grams, each a context and a byte seen after it.
    counts: np.ndarray  # Occurrences of each n-gram.
    contexts: np.ndarray  # Sorted distinct contexts.
    totals: np.ndarray  # Occurrences of each context.
    escapes: (
        np.ndarray
    )  # Escape count of each context: the number of distinct bytes that followed it.
    excluded: (
        np.ndarray
    )  # Total count of those bytes in the next shorter context, which excludes them after an escape.


class ContextTree:
    """Frozen context statistics for one language, built from its full-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.depths: list[TreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _ngram_suffix(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, context_idx, escapes = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            excluded = np.zeros(len(contexts))
            if self.depths:
                prev_level = self.depths[-1]
                excluded = np.bincount(
                    context_idx,
                    prev_level.counts[
                        np.searchsorted(
                            prev_level.grams, _ngram_suffix(level_ngrams, depth)
                        )
                    ],
                )
            self.depths.append(
                TreeLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    np.bincount(context_idx, level_counts),
                    escapes,
                    excluded,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.depths))):
            suffixes = _ngram_suffix(ngrams[pending], depth + 1)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted(level.grams, suffixes)
            symbol_count = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            total_count = (
                level.totals[context_idx] - excluded + level.escapes[context_idx]
            )
            bits[pending] += np.log2(total_count / symbol_count) * has_context
            pending = pending[~has_ngram]
            excluded = (level.excluded[context_idx] * has_context)[~has_ngram]
        bits[pending] += np.log2(256 - len(self.depths[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree of depth ``order`` for each language."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for rows, starts, ngrams in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.bits(distinct) / BIT_UNIT).astype(np.int64) * (
                    distinct & 0xFF != START
                )
                total_costs[rows, column] += np.add.reduceat(costs[indices], starts)
        return total_costs * BIT_UNIT


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    order: int = 4,
    sample: SampleLimit = DEFAULT_SAMPLE,
) -> LanguageModel:
    """Count each language's byte contexts of up to ``order`` bytes on a ``sample`` of its full texts.

    The sample limit bounds the model size. Rows with a null label or empty text are ignored, and duplicates count once.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    add_package_to_worker_path(docs.sparkSession)
    examples = docs.select(
        col(label).cast("string").alias("label"),
        *digest_and_size_columns(sanitize_text(text)),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                for _, _, ngrams in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["label"], language)), order
                ):
                    distinct, counts = np.unique(
                        ngrams[ngrams & 0xFF != START], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )
        release_memory()

    partial_counts = sample_texts(
        docs, sanitize_text(text), examples, sample
    ).mapInArrow(count_ngrams, "label string, gram long, n long")
    ngram_counts = (
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for language in sorted(ngram_counts["label"].unique().to_pylist()):
        language_counts = ngram_counts.filter(pc.equal(ngram_counts["label"], language))
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits`` to every row, replacing existing columns with those names.

    ``bits`` is the code length of the full, untruncated text in the predicted language; ties go to the first language
    by name. ``score`` is that language's probability relative to the others and to an "unknown language" baseline of
    eight bits per byte. A text that is null or has no letters gets ``und`` with score 0 and null bits, as does every
    text if the model has no languages. Duplicate rows are preserved, and empty input gives an empty result.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.1
) -> DataFrame:
    """Return the rows, unchanged, whose ``identify_languages`` score is at least ``min_score``.

    The default keeps short texts that are ambiguous between two languages, and drops texts that have no letters, use
    a script not seen in training or consist of random characters.
    """
    return docs.filter(_predict_language(docs, model, text)["score"] >= min_score)


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> tuple:
        languages = np.array(list(broadcast_model.value.trees), object)
        if not len(languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = broadcast_model.value.code_lengths(texts)
        min_bits = bits.min(axis=1)
        candidate_bits = np.column_stack(
            [bits, 8.0 * pc.binary_length(texts).to_numpy()]
        )
        scores = np.exp2(
            -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, languages[bits.argmin(axis=1)], UNDETERMINED)
        return predictions, scores * has_letter, pa.array(min_bits, mask=~has_letter)

    return apply_arrow_udf(
        sanitize_text(text), "lang_pred string, score double, bits double", predict
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bounded slice, yield the rows it overlaps, their start offsets in it, and the n-gram at every byte.

    Each text is prefixed with ``order`` start markers, whose own n-grams end in ``START``.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            bytes([START] * order), texts.cast(pa.binary()), b""
        )
    )
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), 2 * SLICE_SIZE):
        ngrams = _ngram_suffix(byte_windows[start : start + 2 * SLICE_SIZE], order + 1)
        slice_offsets = np.clip(offsets - start, 0, len(ngrams))
        rows = np.flatnonzero(np.diff(slice_offsets))
        yield rows, slice_offsets[rows], ngrams


def _ngram_suffix(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
