import hashlib
import math
import re
from collections import Counter
from dataclasses import replace
from statistics import median

import pytest
import regex
from pyspark.sql.functions import col, concat, lit, substr
from xxhash import xxh64_intdigest

from recoup.llm.imatch import (
    NARROW_BAND,
    WIDE_BAND,
    format_fingerprint,
    fingerprint_texts,
    fit_lexicon,
    fingerprint_similarity,
)
from recoup.llm.neighbours import compare_revisions
from tests.compare import get_query_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_tuples,
)

CORPUS = [(key, prose(key, 200)) for key in range(200)]
BANDS = (replace(NARROW_BAND, low=math.log(10), high=math.log(100)), WIDE_BAND)
NARROW_SIGNATURE_COUNT = 1 + sum(num_used for _, num_used in NARROW_BAND.deals)

DOCUMENT_FREQUENCIES = Counter(term for _, text in CORPUS for term in set(text.split()))
NARROW_BAND_TERMS = {
    term for term, count in DOCUMENT_FREQUENCIES.items() if 2 <= count <= 20
}
TERMS_OUTSIDE_WIDE_BAND = {
    term for term, count in DOCUMENT_FREQUENCIES.items() if count > 100
}


def chained_hash(*parts: bytes) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer, seeding each part's hash with the previous hash."""
    value = 42
    for part in parts:
        value = xxh64_intdigest(part, value)
    return value


def as_long(number: int) -> int:
    return number - (number >> 63 << 64)


def plain_signatures(
    text: str,
    in_narrow: set[str] = NARROW_BAND_TERMS,
    beyond_wide: set[str] = TERMS_OUTSIDE_WIDE_BAND,
) -> list[int]:
    words = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))
    signatures = []
    for band, band_terms in (
        (NARROW_BAND, words & in_narrow),
        (WIDE_BAND, words - beyond_wide),
    ):
        term_hashes = (
            chained_hash(chained_hash(term.encode()).to_bytes(8, "little"), bytes(4))
            for term in band_terms
        )
        groups, divisor = [sorted_hashes := sorted(term_hashes, key=as_long)], 1
        for num_subsets, num_used in band.deals:
            groups += [
                [h for h in sorted_hashes if h // divisor % num_subsets == subset]
                for subset in range(num_used)
            ]
            divisor *= num_subsets
        signatures += [
            chained_hash(*(h.to_bytes(8, "little") for h in group)) ^ chained_hash()
            for group in groups
        ]
    return (
        signatures
        if any(signatures)
        else [chained_hash(text.encode()), *signatures[1:]]
    )


def reference_similarity(left: list[int], right: list[int]) -> float:
    matches = [a == b for a, b in zip(left, right, strict=True) if a or b]
    return sum(matches) / len(matches)


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, CORPUS), bands=BANDS)


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_signatures_match_reference(spark, lexicon, request, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("nothing_is_small")
    assert lexicon.terms.where("marks & 1 > 0").count() == len(NARROW_BAND_TERMS)

    rows = CORPUS[:20] + EDGE_CASE_ROWS
    fingerprints_df = fingerprint_texts(documents(spark, rows), lexicon)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(fingerprints_df))
    actual = sort_rows(
        (key, [sig % 2**64 for sig in signatures])
        for key, signatures in collect_tuples(fingerprints_df)
    )
    assert actual == sort_rows(
        (key, plain_signatures(text or "")) for key, text in set(rows)
    )


def test_similarity_decreases_with_more_edits(spark, lexicon):
    words = CORPUS[0][1].split()
    other_words = CORPUS[1][1].split()
    versions = [
        words,
        [*sorted(words * 2), "ka"],
        words[8:],
        words[:100] + other_words[:100],
        other_words,
    ]
    rows = [(key, ", ".join(version).upper()) for key, version in enumerate(versions)]
    fingerprints_df = fingerprint_texts(documents(spark, rows), lexicon)
    original = lit(collect_tuples(fingerprints_df)[0][1]).cast("array<long>")
    actual = collect_tuples(
        fingerprints_df.select(
            "doc_id",
            fingerprint_similarity(original, col("signatures")),
            format_fingerprint(col("signatures")),
        )
    )
    identical, reordered, trimmed, half_replaced, unrelated = (
        score for _, score, _ in actual
    )
    assert identical == reordered == 1 > trimmed > half_replaced > unrelated == 0
    assert actual[0][2] == actual[1][2] != actual[2][2]


def test_typo_does_not_change_narrow_band_signatures(spark, lexicon):
    rows = [CORPUS[0], (1, f"{CORPUS[0][1]} unheard")]
    (_, before), (_, after) = collect_tuples(
        fingerprint_texts(documents(spark, rows), lexicon)
    )
    assert (
        before[:NARROW_SIGNATURE_COUNT] == after[:NARROW_SIGNATURE_COUNT]
        and 0.9 < reference_similarity(before, after) < 1
    )


def test_similarity_after_adding_one_word_is_stable_across_lexicon_term_counts(
    spark, lexicon
):
    narrow_terms = sorted(NARROW_BAND_TERMS)
    filler = sorted(DOCUMENT_FREQUENCIES.keys() - NARROW_BAND_TERMS)
    texts = {
        (n, size): [*narrow_terms[8 * n :][:size], *filler[n::400]]
        for n in range(40)
        for size in range(3, 8)
    }
    rows = [(10 * n + size, " ".join(words)) for (n, size), words in texts.items()]
    fingerprints = dict(
        collect_tuples(fingerprint_texts(documents(spark, rows), lexicon))
    )
    scores = [
        [
            reference_similarity(fingerprints[key], fingerprints[key + 1])
            for key in range(size, 400, 10)
        ]
        for size in range(3, 7)
    ]
    assert (
        max(map(median, scores)) - min(map(median, scores)) < 0.1
        and min(map(min, scores)) > 0.45
    )


@pytest.mark.parametrize(
    "rows",
    [[], CORPUS[:1], [(None, "a"), (None, "b")], [*CORPUS, *EDGE_CASE_ROWS]],
    ids=len,
)
def test_compare_revisions_matches_reference(spark, lexicon, rows):
    def sort_key(row):
        return row[0] is None, -(row[0] or 0), as_long(chained_hash(row[1].encode()))

    sorted_rows = sorted(((key, text or "") for key, text in rows), key=sort_key)
    expected = []
    for (key, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1], strict=True
    ):
        edited = text[50:] + next_text[:100]
        original, *others = map(plain_signatures, (text, edited, next_text))
        formatted = (
            ":".join(f"{sig:x}" for sig in signatures)
            for signatures in (original, others[0])
        )
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected.append(
            (
                key,
                len(text),
                digest,
                *formatted,
                *(reference_similarity(original, other) for other in others),
            )
        )

    def revise(text, next_text):
        return concat(substr(text, lit(51)), next_text.substr(1, 100))

    result_df = compare_revisions(documents(spark, rows), lexicon, revise)
    assert collect_tuples(result_df) == sort_rows(expected) and not re.search(
        "Python|Pandas|Arrow", get_query_plan(result_df)
    )


def compute_similarity_to_first(spark, texts: list[str], lexicon) -> list[float]:
    fingerprints_df = fingerprint_texts(
        documents(spark, list(enumerate(texts))), lexicon
    )
    first = lit(collect_tuples(fingerprints_df)[0][1]).cast("array<long>")
    return [
        score
        for _, score in collect_tuples(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity(first, col("signatures"))
            )
        )[1:]
    ]


@pytest.mark.parametrize(("language", "changed"), [("aa", 1), ("aa", 20), ("cc", 20)])
def test_near_duplicates_match_when_they_are_a_third_of_corpus(
    spark, language, changed
):
    # The text and its edits are synthetic.
    words = prose(500, 200, language).split()
    other_text = CORPUS[1][1]
    duplicates = [
        " ".join([prose(1000 + key, changed), *words[changed:]]) for key in range(100)
    ]
    lexicon = fit_lexicon(documents(spark, [*CORPUS, *enumerate(duplicates, 1000)]))
    half_replaced = " ".join(duplicates[0].split()[100:] + other_text.split()[:100])
    *near_scores, half_score, unrelated_score = compute_similarity_to_first(
        spark, [*duplicates[:6], half_replaced, other_text], lexicon
    )
    assert min(near_scores) > half_score > unrelated_score == 0

    base_freqs = Counter(term for _, text in CORPUS for term in set(text.split()))
    total_freqs = base_freqs + Counter(
        term for text in set(duplicates) for term in set(text.split())
    )
    num_docs = len(CORPUS) + len(set(duplicates))
    expected_terms = {
        term
        for term in total_freqs
        if 20 * total_freqs[term] <= num_docs or 20 * base_freqs[term] <= len(CORPUS)
    }
    fingerprints = collect_tuples(
        fingerprint_texts(documents(spark, list(enumerate(duplicates[:6]))), lexicon)
    )
    common_terms = {
        term
        for term in total_freqs
        if 2 * total_freqs[term] > num_docs and 2 * base_freqs[term] > len(CORPUS)
    }
    assert lexicon.terms.where("marks & 1 > 0").count() == len(expected_terms)
    for key, signatures in fingerprints:
        assert [sig % 2**64 for sig in signatures] == plain_signatures(
            duplicates[key], expected_terms, common_terms
        )


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    duplicated_rows = CORPUS + CORPUS[:1] * 100 + CORPUS[1:30] * 2
    assert collect_tuples(
        fit_lexicon(documents(spark, duplicated_rows), bands=BANDS).terms
    ) == collect_tuples(lexicon.terms)


def test_texts_without_narrow_band_terms_fall_back_to_wide_band(spark, lexicon):
    text = prose(0, 200, "cc")
    near_score, unrelated_score = compute_similarity_to_first(
        spark, [text, f"{text} unheard", prose(1, 200, "bb")], lexicon
    )
    assert 1 > near_score > 0.8 and unrelated_score == 0
    assert compute_similarity_to_first(spark, ["?!", "?!", "..."], lexicon) == [1, 0]


def test_empty_input_returns_empty_lexicon_and_no_fingerprints(spark):
    empty_df = documents(spark, [])
    lexicon = fit_lexicon(empty_df)
    assert (
        lexicon.size == 0 and collect_tuples(fingerprint_texts(empty_df, lexicon)) == []
    )
