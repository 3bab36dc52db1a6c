"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kołcz et al. 2004), in Spark SQL functions.

A lexicon contains the terms within a band of inverse document frequency (IDF). A signature hashes a text's sorted
distinct lexicon terms, so it is invariant to word order, repetition and all other terms. Editing a single lexicon term
does change it, so a fingerprint also has a signature for each of several random subsets of the lexicon. Large subsets
tolerate small edits, and some of the small subsets still match when half the text is replaced.

Every text gets signatures for every band. The narrow band excludes common terms, which are uninformative, and very
rare ones, which are mostly typos and numbers. Short texts have few terms in that band and rely on the wide band.

A large group of near duplicates makes all its terms common, which would leave only the edits to be hashed. Its members
are detected as boilerplate (texts made mostly of common terms), and terms that are common only due to them are kept.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from recoup.llm.balanced import broadcast_if_small, lookup
from recoup.llm.columns import scratch_name, sanitize_text
from recoup.llm.tasks import stored
from recoup.runtime import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A text is boilerplate if at least this fraction of its distinct terms is too common for the first band.
BOILERPLATE_THRESHOLD = 0.75

BYTES_PER_TERM = 32


@dataclass(frozen=True)
class IdfBand:
    """The terms whose IDF, ln(texts / texts with the term), is between ``low`` and ``high``, inclusive.

    Each ``(num_subsets, num_used)`` pair in ``deals`` randomly partitions the terms into ``num_subsets`` subsets (a
    power of two), of which ``num_used`` get a signature. A band with no upper bound also includes terms that do not
    occur in the corpus.
    """

    low: float
    high: float
    deals: Sequence[tuple[int, int]]

    def __post_init__(self) -> None:
        if (
            combinations := math.prod(num_subsets for num_subsets, _ in self.deals)
        ).bit_count() != 1 or combinations >= 2**63:
            raise ValueError(
                "each deal needs a power of two of subsets, and all together fewer than 63 bits"
            )

    @property
    def largest_share(self) -> float:
        """The maximum document frequency of a term in this band, as a fraction of all texts."""
        return math.exp(1e-12 - self.low)

    @property
    def smallest_share(self) -> float:
        """The minimum document frequency of a term in this band, as a fraction of all texts."""
        return math.exp(-1e-12 - self.high)


NARROW_BAND = IdfBand(
    math.log(20), math.log(2000), ((2, 2), (8, 8), (32, 12), (128, 12), (512, 12))
)
WIDE_BAND = IdfBand(math.log(2), math.inf, ((2, 2), (8, 8), (32, 8)))


@dataclass(frozen=True)
class Lexicon:
    """A table of ``size`` rows, each with a ``term`` hash and ``marks``, a bitmask of the ``bands`` that contain it.

    Terms that are too rare for every band with an upper bound are omitted.
    """

    bands: Sequence[IdfBand]
    terms: DataFrame
    size: int


def fit_lexicon(
    docs: DataFrame,
    text: str = "text",
    bands: Sequence[IdfBand] = (NARROW_BAND, WIDE_BAND),
) -> Lexicon:
    """Assign terms to bands by their document frequency among distinct texts. The input is scanned once.

    A term that is too common for a band is excluded only if it is also too common among non-boilerplate texts.

    A term is a lowercased run of letters and digits. The bands' upper bounds cap the lexicon size regardless of the
    number of texts: by default at 2,000 times the mean number of distinct terms per text.
    """
    if not (
        min_doc_fraction := min(
            (band.smallest_share for band in bands if band.smallest_share), default=0
        )
    ):
        raise ValueError("at least one band needs an upper end")
    texts = stored(
        docs.select(
            xxhash64(sanitize_text(text)).alias("digest"),
            _distinct_term_hashes(text).alias("terms"),
        )
    )
    digest_counts = materialize(texts.groupBy("digest").agg(count("*").alias("copies")))
    num_texts = digest_counts.count()
    duplicates = broadcast_if_small(digest_counts.filter("copies > 1"))
    vocabulary = materialize(
        _document_frequencies(texts, duplicates).filter(
            col("holders") >= min_doc_fraction * num_texts
        )
    )

    boilerplate = materialize(
        _find_boilerplate_digests(
            texts,
            vocabulary.filter(col("holders") > bands[0].largest_share * num_texts),
        )
    )
    boilerplate_freqs = _document_frequencies(
        texts.join(broadcast_if_small(boilerplate), "digest", "semi"), duplicates
    ).toDF("term", "in_stock")
    doc_freq = col("holders")
    non_boilerplate_freq = expr("holders - coalesce(in_stock, 0)")
    num_non_boilerplate = num_texts - boilerplate.count()

    def band_bit(band_index: int, band: IdfBand) -> Column:
        is_common = (doc_freq > band.largest_share * num_texts) & (
            non_boilerplate_freq > band.largest_share * num_non_boilerplate
        )
        return ((doc_freq >= band.smallest_share * num_texts) & ~is_common).cast(
            "int"
        ) * (1 << band_index)

    band_mask = sum(band_bit(band_index, band) for band_index, band in enumerate(bands))
    terms = materialize(
        vocabulary.join(boilerplate_freqs, "term", "left").select(
            "term", band_mask.alias("marks")
        )
    )
    return Lexicon(bands, terms, terms.count())


def fingerprint_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    carried: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``signatures`` of each full text: per band, one for its lexicon and one per subset.

    The signature is 0 if the lexicon or subset contains none of the text's terms. A text with no term in any band uses
    its content hash as its first signature, so that such texts are not all treated as duplicates.

    Null text is treated as empty. Rows with equal keys and text, including nulls, are deduplicated, and the ``carried``
    columns are passed through from one of them. Other columns are ignored, and empty input gives an empty result.
    Input that is already partitioned by one of the keys is not shuffled.
    """
    digest_col, term_col, pos_col, mask_col, payload_col = map(
        scratch_name, ("digest", "term", "place", "marks", "rest")
    )
    tokenized = docs.select(
        *keys,
        *carried,
        xxhash64(sanitize_text(text)).alias(digest_col),
        _distinct_term_hashes(text).alias(term_col),
    )
    # Attach the passthrough columns to each text's first term only, to keep the rows being aggregated small.
    occurrences = tokenized.select(
        *keys, *carried, digest_col, posexplode_outer(term_col).alias(pos_col, term_col)
    ).select(
        *keys,
        digest_col,
        term_col,
        when(coalesce(pos_col, lit(0)) == 0, struct(digest_col, *carried)).alias(
            payload_col
        ),
    )
    with_masks = lookup(
        occurrences,
        lexicon.terms.toDF(term_col, mask_col),
        term_col,
        [*keys, digest_col],
        lexicon.size * BYTES_PER_TERM,
    )

    default_mask = sum(
        1 << band_index
        for band_index, band in enumerate(lexicon.bands)
        if not band.smallest_share
    )
    term_aggs, band_exprs = [], []
    for band_index, band in enumerate(lexicon.bands):
        is_in_band = f"coalesce({mask_col}, {default_mask}) & {1 << band_index} > 0"
        band_terms = f"collect_set(xxhash64({term_col}, {seed:d})) FILTER (WHERE {term_col} IS NOT NULL AND {is_in_band})"
        term_aggs.append(expr(f"sort_array({band_terms}) AS {term_col}{band_index}"))
        signature_arrays = ", ".join(
            [f"array({_signature_expr('terms')})", *_subset_signature_exprs(band)]
        )
        band_exprs.append(
            f"transform(array({term_col}{band_index}), terms -> concat({signature_arrays}))[0]"
        )
    digest_fallback = f"own -> if(exists(own, one -> one != 0), own, concat(array({digest_col}), slice(own, 2, size(own))))"
    signatures = expr(
        f"transform(array(concat({', '.join(band_exprs)})), {digest_fallback})[0] AS signatures"
    )
    aggregated = with_masks.groupBy(*keys, digest_col).agg(
        *term_aggs, F.max(payload_col).alias(payload_col)
    )
    return aggregated.select(
        *keys, *(col(payload_col)[name].alias(name) for name in carried), signatures
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those that are 0 in both. Equal fingerprints score 1."""
    matches = array_compact(
        zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    )
    return coalesce(
        try_divide(F.size(array_remove(matches, False)), F.size(matches)), lit(1.0)
    )


def format_fingerprint(signatures: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal signatures."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":")
    )


def _distinct_term_hashes(text: str) -> Column:
    words = regexp_extract_all(lower(sanitize_text(text)), lit(TERM_PATTERN), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _document_frequencies(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency among distinct texts, as ``holders``.

    Duplicates are weighted by 1 / copies rather than dropped, which avoids a shuffle.
    """
    occurrences = texts.join(duplicates, "digest", "left").select(
        "copies", explode("terms").alias("term")
    )
    return occurrences.groupBy("term").agg(
        expr("rint(sum(1 / coalesce(copies, 1)))").alias("holders")
    )


def _find_boilerplate_digests(texts: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Return the ``digest`` of each text with at least ``BOILERPLATE_THRESHOLD`` of its terms in ``common_terms``."""
    occurrences = texts.select("digest", explode("terms").alias("term"))
    common_flags = common_terms.selectExpr("term", "true AS is_common")
    flagged = lookup(
        occurrences,
        common_flags,
        "term",
        ["digest"],
        common_terms.count() * BYTES_PER_TERM,
    )
    common_fractions = flagged.groupBy("digest").agg(
        expr("count(is_common) / count(*)").alias("share")
    )
    return common_fractions.filter(col("share") >= BOILERPLATE_THRESHOLD).select(
        "digest"
    )


def _signature_expr(terms: str) -> str:
    """Return SQL that hashes a sorted array. An empty array hashes to ``xxhash64(NULL)``, so its signature is 0."""
    return f"xxhash64({terms}) ^ xxhash64(NULL)"


def _subset_signature_exprs(band: IdfBand) -> Iterator[str]:
    """Yield SQL for the subset signatures of the sorted array ``terms``, one expression per random partition.

    Each partition uses a separate bit range of the term hash.
    """
    step = 1
    for num_subsets, num_used in band.deals:
        subset_expr = f"term & {(num_subsets - 1) * step}L"
        last_subset = (num_used - 1) * step
        signature = _signature_expr(f"filter(dealt, term -> {subset_expr} = subset)")
        hash_subsets = f"dealt -> transform(sequence(0L, {last_subset}L, {step}L), subset -> {signature})"
        yield f"transform(array(filter(terms, term -> {subset_expr} <= {last_subset}L)), {hash_subsets})[0]"
        step *= num_subsets
