"""Compression-based quality scoring: classify a text by which class's dictionary compresses it better.

One zstandard dictionary is trained on good texts and one on bad texts. Each text is compressed with both, in short
independent blocks, since a long text compressed whole would soon act as its own dictionary. The main feature is the
difference of the two compressed sizes divided by their sum. Highly repetitive text compresses well under either
dictionary, so the logistic regression that calibrates the score also uses the compression ratio as a feature.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from recoup.llm.columns import apply_arrow_udf, sanitize_text, with_struct_fields
from recoup.llm.sampling import SampleLimit, digest_and_size_columns, sample_texts

DEFAULT_SAMPLE = SampleLimit(texts=3000, bytes=8 << 20)
CALIBRATION_FOLDS = 3
RIDGE_PENALTY = 0.1
MAX_NEWTON_STEPS = 100

BLOCK_BYTES = 512

# Smoothing term added to the sum of the sizes, so that a one-byte difference has little effect on very short texts.
DAMPING_BYTES = 200

# Training data smaller than this multiple of the dictionary size is used directly as a raw-content dictionary.
MIN_TRAINING_MULTIPLE = 2


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries for good and bad texts, and their compression level."""

    good: bytes
    bad: bytes
    level: int

    def sizes(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the compressed size of each text under the good and the bad dictionary."""
        return self._sizes(self.good, texts), self._sizes(self.bad, texts)

    def _sizes(self, dict_data: bytes, texts: Sequence[bytes]) -> np.ndarray:
        headerless_params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=BLOCK_BYTES,
            dict_size=len(dict_data),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(dict_data)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=headerless_params
        ).compress
        return np.array(
            [
                sum(len(compress(block)) for block in _split_into_blocks(text))
                for text in texts
            ],
            np.int64,
        )


@dataclass(frozen=True)
class QualityModel:
    """The compression dictionaries and the logistic regression coefficients used for calibration."""

    dictionaries: CompressionDictionaries
    coefficients: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    dictionary_bytes: int = 16 << 10,
    level: int = 3,
    sample_limit: SampleLimit = DEFAULT_SAMPLE,
) -> QualityModel:
    """Train and calibrate the dictionaries on a sample of the texts that ``labels`` marks 1 (good) or 0 (bad).

    Calibration uses out-of-fold compressed sizes, with samples weighted to match each label's share of the corpus.
    Lines shared by several texts, such as headers, are excluded from the dictionaries. Other labels, null IDs and
    empty texts are ignored, and duplicates count once. Unless both labels occur, every text scores the smoothed
    fraction of good texts, which is 0.5 if there are no labels.
    """
    valid_labels = labels.select(
        col(id_col).alias("key"), col(label_col).try_cast("int").alias("label")
    )
    examples = docs.select(
        col(id_col).alias("key"), *digest_and_size_columns(sanitize_text(text_col))
    ).distinct()
    examples = examples.join(valid_labels.filter("label IN (0, 1)").distinct(), "key")
    sample = (
        sample_texts(docs, sanitize_text(text_col), examples, sample_limit)
        .withColumn("digest", xxhash64("text"))
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("digest", "ascending")])
    texts = sample["text"].cast(pa.binary()).to_numpy()
    is_good = sample["label"].to_numpy() == 1
    cleaned_texts = np.array(_remove_shared_lines(texts), object)

    def train_dictionaries(train_mask: np.ndarray) -> CompressionDictionaries:
        good, bad = (
            _train_dictionary(
                cleaned_texts[train_mask & class_mask], dictionary_bytes, level
            )
            for class_mask in (is_good, ~is_good)
        )
        return CompressionDictionaries(good, bad, level)

    sizes = np.ones((2, len(texts)), np.int64)
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        sizes[:, folds == fold] = train_dictionaries(folds != fold).sizes(
            texts[folds == fold]
        )
    features = _calibration_features(
        *sizes, pc.binary_length(sample["text"]).to_numpy()
    )
    weights = sample["population"].to_numpy() / np.where(
        is_good, is_good.sum(), (~is_good).sum()
    )
    return QualityModel(
        train_dictionaries(np.full(len(texts), True)),
        _fit_logistic(features, is_good, weights),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, ``good_bytes`` and ``bad_bytes`` columns, replacing any existing columns with those names.

    ``score`` is the probability that the full, untruncated text is good; the other two are its compressed sizes.
    Null and empty texts score 0, and identical texts get identical scores. Duplicate rows are preserved, and empty
    input gives empty output.
    """
    return with_struct_fields(docs, _quality_score_column(model, text_col))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, without adding columns."""
    return docs.filter(_quality_score_column(model, text_col)["score"] >= min_score)


def _quality_score_column(model: QualityModel, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> tuple:
        good_sizes, bad_sizes = model.dictionaries.sizes(
            texts.cast(pa.binary()).to_pylist()
        )
        lengths = pc.binary_length(texts).to_numpy()
        log_odds = (
            _calibration_features(good_sizes, bad_sizes, lengths) * model.coefficients
        ).sum(axis=1)
        return _sigmoid(log_odds) * (lengths > 0), good_sizes, bad_sizes

    return apply_arrow_udf(
        sanitize_text(text_col),
        "score double, good_bytes long, bad_bytes long",
        score_batch,
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _remove_shared_lines(texts: Sequence[bytes]) -> list[bytes]:
    doc_frequency = Counter(line for text in texts for line in set(text.splitlines()))
    return [
        b"\n".join(line for line in text.splitlines() if doc_frequency[line] == 1)
        for text in texts
    ]


def _train_dictionary(texts: Sequence[bytes], size: int, level: int) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    if sum(map(len, blocks)) < MIN_TRAINING_MULTIPLE * size:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        size, blocks, k=64, d=6, split_point=1.0, level=level
    ).as_bytes()


def _calibration_features(
    good_sizes: np.ndarray, bad_sizes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    relative_diff = (bad_sizes - good_sizes) / (bad_sizes + good_sizes + DAMPING_BYTES)
    log_ratio = np.minimum(
        np.log1p(np.maximum(good_sizes, bad_sizes)) - np.log1p(lengths), 0
    )
    return np.column_stack([np.ones(len(lengths)), relative_diff, log_ratio])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    features: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with Newton's method.

    A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    coefficients = np.zeros(features.shape[1])
    if is_good.all() or not is_good.any():
        coefficients[0] = np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
        return coefficients
    weights = weights / weights.mean()
    penalty = RIDGE_PENALTY * np.maximum(features.var(axis=0), 1e-6)
    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - is_good)) + penalty * coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step
        if gradient @ step < 1e-12:
            return coefficients
    raise ArithmeticError(
        f"the calibration did not converge in {MAX_NEWTON_STEPS} steps"
    )
