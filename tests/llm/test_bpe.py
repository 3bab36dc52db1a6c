import base64
import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.bpe import BpeCodec, decode_ids, encode_texts
from recoup.llm.queries import MULTILINGUAL_RANKS, document_token_digests
from recoup.llm.words import SPLIT_PATTERN, split_words, vocabulary_file
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    stored_rows,
    collect_tuples,
)

RANKS_FILE = vocabulary_file(MULTILINGUAL_RANKS)

TRICKY_CHARACTERS = "  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000astlre'’.,-10é漢😀\u0301"
TRICKY_TEXTS = st.lists(st.text(TRICKY_CHARACTERS, max_size=30), max_size=6)


def make_tiktoken_encoder(ranks: bytes):
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoder(RANKS_FILE.read_bytes())


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(RANKS_FILE.read_bytes())


@settings(deadline=None, max_examples=500)
@given(TRICKY_TEXTS)
def test_split_words_preserves_regex_matches(texts):
    chunks, offsets = split_words(pa.array(["sliced off", *texts])[1:])
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        matches = [
            match
            for chunk in chunks[start:stop].to_pylist()
            for match in regex.findall(SPLIT_PATTERN, chunk.decode())
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None, max_examples=50)
@given(TRICKY_TEXTS.filter(len))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_long_words_and_tied_pairs(codec, expected):
    texts = [
        unit * count
        for unit in ("a", "ab", " ", "-", "0", "ha", "漢")
        for count in (3, 7, 47, 49, 1001)
    ]
    texts += ["x" * 100_000, prose(1, 200).replace(" ", ""), "<|endoftext|>"]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_merge_cost_is_linear_for_text_without_separators(
    codec, expected, tables_dir, monkeypatch
):
    letters = regex.sub(
        r"\PL", "", "".join(row["text"] for row in stored_rows(tables_dir, "documents"))
    )[:100_000]
    original_contract = codec._contract
    chunk_lengths = []

    def contract_spy(words, *args):
        chunk_lengths.extend(map(len, words.to_pylist()))
        return original_contract(words, *args)

    assert codec._ranks_only_rise
    monkeypatch.setattr(codec, "_contract", contract_spy)
    assert codec.encode(pa.array([letters])).to_pylist() == [expected(letters)]
    assert sum(length**2 for length in chunk_lengths) < 100 * len(letters)


@settings(deadline=None, max_examples=15)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.sampled_from(["a", "ha", "the", "ing", "é", "漢"]),
                st.integers(1, 60),
            )
        )
    )
)
def test_merges_across_chunk_boundaries_in_repeated_text(codec, expected, words):
    texts = ["", *("".join(unit * count for unit, count in word) for word in words)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_non_monotonic_ranks_merge_leftmost_lowest_rank_pair():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aba", b"ab", b"xyz"]
    ranks = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = ["abab", "ab" * 60, "xyz", "xyzz"]
    assert BpeCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_full_cache_does_not_change_token_ids(codec, expected, monkeypatch):
    monkeypatch.setattr("recoup.llm.words.CACHE_BYTES", 1000)
    for text in map(prose, range(5)):
        assert codec.encode(pa.array([text])).to_pylist() == [expected(text)]


def test_edge_case_rows_round_trip(spark, expected):
    decoded_df = decode_ids(
        encode_texts(
            documents(spark, EDGE_CASE_ROWS).selectExpr("*", "1 AS ids"), RANKS_FILE
        ),
        RANKS_FILE,
    )
    expected_rows = (
        (key, expected(text or ""), (text or "").encode())
        for key, text in EDGE_CASE_ROWS
    )
    assert collect_tuples(decoded_df, "doc_id", "ids", "decoded") == sort_rows(
        expected_rows
    )
    assert collect_tuples(encode_texts(documents(spark, []), RANKS_FILE)) == []


def test_unknown_ids_decode_to_null(spark, expected):
    rows = list(enumerate([None, [], expected("ok"), [1, None], [1, 10**6], [2**40]]))
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "n int, ids array<long>").coalesce(1), RANKS_FILE
    )
    assert [value for _, value in collect_tuples(decoded_df, "n", "decoded")] == [
        b"",
        b"",
        b"ok",
        None,
        None,
        None,
    ]


def test_document_token_digests_match_tiktoken(spark, data_dir, expected):
    expected_rows = []
    for row in stored_rows(data_dir / "sf0.001", "documents"):
        ids = expected(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected_rows.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(
        document_token_digests(spark, data_dir / "sf0.001")
    ) == sort_rows(expected_rows)
