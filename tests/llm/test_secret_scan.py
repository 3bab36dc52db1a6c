import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.queries import document_secrets
from recoup.llm.secret_scan import RULES, Rule, find_secrets, mask_secrets
from recoup.llm.trigrams import (
    MATCH_ALL,
    TEXT_CHUNK_SIZE,
    TrigramQuery,
    find_candidates,
    build_trigram_index,
    build_trigram_query,
)
from tests.compare import get_query_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    stored_rows,
    collect_tuples,
)

# All credentials in this module are fake test data.
ACCESS_KEY = "AKIA" + "MADEUP42" * 2
SECRETS = [
    f"😀é PassWord = 'abcdefabcdefabcdef' and {ACCESS_KEY}, {ACCESS_KEY[:17]} or {ACCESS_KEY[:18]}",
    "token=secret: abcdefghijklmnop; apikey:short api_key=exactly12chr",
    "0123456789abcde 0123456789abcdef",
    f"ghp_{'X' * 36} xoxb-{'0-' * 8} sk_live_{'X' * 16} AIza{'X' * 35} eyJmadeupxx.eyJmadeupxx.madeupxx",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END db://user:madeup@host",
    *(" " * (TEXT_CHUNK_SIZE - shift) + ACCESS_KEY for shift in range(5)),
    "0000000000000000 é" * 5000,
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((60 + i, text) for i, text in enumerate(SECRETS)),
    (None, SECRETS[0]),
    (-1, SECRETS[1]),
]


def reference_scan(text: str | None) -> list[dict]:
    matches = sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": kind, "start": start, "end": end} for start, _, kind, end in matches
    ]


def satisfies(text: str, query: str | TrigramQuery) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, subquery) for subquery in query.parts
    )


def test_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == TrigramQuery(
        True, frozenset({"aki", "kia"})
    )
    assert build_trigram_query("api_?key").trigrams() == {
        "api",
        "pik",
        "ike",
        "key",
        "pi_",
        "i_k",
        "_ke",
    }
    assert not satisfies("api and key", build_trigram_query("api_?key"))
    for pattern in (
        "[0-9a-f]+",
        "abc|x",
        "(abc)*",
        "ab.cd",
        r"\p{L}abc",
        "[a&&[b]]abc",
        "(?iu)secret",
        "éèê",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "bc", "Def", "wxyz", "[xy]", "[^a]", ".", r"\d", "é", "[a-z]"]
    ),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}?"])
    ),
    max_leaves=8,
)


@settings(deadline=None)
@given(st.data(), REGEX_STRATEGY)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_posting_lists_prune_candidates(spark):
    docs = documents(
        spark,
        [
            (0, "xAKIAx"),
            (1, "aki"),
            (2, "kia aki"),
            (63, "akia"),
            (64, "akiéa"),
            (200, "akia"),
        ],
    )
    candidates_df = find_candidates(
        build_trigram_index(docs),
        [build_trigram_query("AKIA"), build_trigram_query("none")],
    )
    assert collect_tuples(candidates_df) == [(0, [0b101 - 2**63, 0]), (3, [1 << 8, 0])]


def test_spans_match_full_scan_without_python_udfs(spark):
    secrets_df = find_secrets(documents(spark, ROWS))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(secrets_df))
    expected = sort_rows((doc_id, reference_scan(text)) for doc_id, text in ROWS)
    assert {span["kind"] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert collect_tuples(secrets_df, "doc_id", "secrets") == expected


def test_stored_index_supports_new_rules_and_ties_follow_rule_order(
    scattered_spark, nothing_is_small, tmp_path
):
    docs = documents(scattered_spark, [(1, "a needle"), (2, "hay"), (None, "needle")])
    docs = docs.selectExpr("string(doc_id)", "text", "1 AS secrets")
    build_trigram_index(docs).write.parquet(index_path := str(tmp_path / "index"))
    secrets_df = find_secrets(
        docs,
        [Rule("z", "needle"), Rule("a", "need")],
        index=scattered_spark.read.parquet(index_path),
    )
    assert collect_tuples(secrets_df.selectExpr("doc_id", "secrets.kind")) == [
        ("1", ["z", "a"]),
        ("2", []),
        (None, ["z", "a"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_secrets(documents(spark, []))) == []


def test_secrets_in_stored_documents_match_full_scan(spark, tables_dir):
    expected = []
    for row in stored_rows(tables_dir, "documents"):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in reference_scan(row["text"])
        ]
        kinds = ("assign", "access", "hex")
        digest = hashlib.sha256(
            ",".join(span for span in spans if span.startswith(kinds)).encode()
        ).hexdigest()
        counts = (sum(span.startswith(kind) for span in spans) for kind in kinds)
        expected.append((row["doc_id"], *counts, digest, ",".join(spans)))
    assert collect_tuples(document_secrets(spark, tables_dir)) == sort_rows(expected)


def test_detects_url_password_of_any_length(spark):
    text = f"db://{'u' * 99}:{'p' * 5000}@host"
    assert collect_tuples(
        find_secrets(documents(spark, [(1, text)])), "secrets.kind"
    ) == [(["url_password"],)]


def test_masking_redacts_exactly_the_matched_spans(spark):
    def reference_mask(text):
        masked_positions = {
            pos
            for span in reference_scan(text)
            for pos in range(span["start"], span["end"])
        }
        marked = "".join(
            "\ue000" if pos in masked_positions else char
            for pos, char in enumerate(text or "")
        )
        return re.sub("\ue000+", "[REDACTED]", marked) if masked_positions else text

    docs = documents(spark, ROWS).selectExpr("*", "1 AS secrets")
    masked_df = mask_secrets(docs, RULES)
    assert masked_df.dtypes == docs.dtypes
    assert collect_tuples(masked_df, "doc_id", "text", "secrets") == sort_rows(
        (doc_id, reference_mask(text), 1) for doc_id, text in ROWS
    )
    assert collect_tuples(mask_secrets(documents(spark, []))) == []
