import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from recoup.llm.queries import document_near_duplicates
from recoup.llm.simhash import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    near_duplicate_texts,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    reference_connected_components,
    stored_rows,
    collect_tuples,
    write_corpus,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(2, 32), (1, 32), (3, 16), (4, 4)]
)
def test_finds_exactly_the_pairs_within_max_distance(spark, max_distance, segments):
    rng = random.Random(segments)
    base_fingerprints = [0, 2**64 - 1, 2**63, 2**63 - 1, rng.getrandbits(64)]
    bits = [0, 1, 2, 3, 30, 31, 32, 33, 61, 62, 63]
    flipped = {
        fp ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for fp in base_fingerprints
        for _ in range(40)
    }
    signed = sorted((fp + 2**63) % 2**64 - 2**63 for fp in flipped)
    pairs_df = find_similar_fingerprint_pairs(
        spark.createDataFrame([(fp,) for fp in signed], "f long"),
        max_distance,
        segments,
    )
    assert set(collect_tuples(pairs_df)) == {
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_fingerprints_and_groups_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One"),
        (2, "oNE\x0b"),
        (3, "a b"),
        (4, "a b c d"),
        (5, "É\u00a0x"),
        (6, prose(9006)),
    ]
    actual = collect_tuples(near_duplicate_texts(documents(spark, rows)))
    expected_groups = {9002: 9001, 9003: 9001, None: 6, 2: 1}
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == sort_rows(
        (doc_id, reference_simhash(text), expected_groups.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def test_deduplication_keeps_one_row_per_group(spark):
    edited_text = prose(9005, 40_000) + " and one more"
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, edited_text),
            *((doc_id, prose(1)) for doc_id in range(100, 400)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert collect_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (9001, 9004, 7, None, -9007, 2**62, 2**62, 100)
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(near_duplicate_texts(documents(spark, []))) == []


def test_groups_match_all_pairs_reference(scattered_spark, data_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"], None)
        for row in stored_rows(data_dir / "sf0.001", "documents")
    ]
    words = prose(1, 1200).split()
    rows += [
        (5000 - start, " ".join(words[start : start + 1000]), None)
        for start in range(0, 200, 4)
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, _ in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[src], fingerprints[dst]) <= 2
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert collect_tuples(
        document_near_duplicates(scattered_spark, write_corpus(tmp_path, rows, []))
    ) == sort_rows(expected)
