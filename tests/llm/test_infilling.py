import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.infilling import Sentinels, fill_in_middle, restore_text
from recoup.llm.queries import INFILLED_DOCUMENTS_SQL, infilled_documents
from recoup.llm.wavelet import WaveletMatrix
from tests.compare import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_tuples,
)

PATTERNS = {
    "token": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
ADDED_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")

FRAGMENTS = [*" \n\n\t\r\v\f\x1c\x85\xa0 ab<>PSMé😀\x00", "<S", "M>"]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (key, "".join(random.Random(key).choices(FRAGMENTS, k=key % 40)))
        for key in range(400)
    ),
    *(
        (key, f"holds {sentinel} itself")
        for key in range(400, 420)
        for sentinel in ("<P>", "<S>", "<M>")
    ),
    *((key, prose(key, 30_000, "cc")) for key in range(420, 424)),
]


def reference_infill(key, text, unit, percent=50, seed=42):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    units = re.findall(PATTERNS[unit], text)
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 65, 128, 300]),
    st.sets(st.integers(0, 15), min_size=1),
    st.integers(0, 99),
)
def test_rank_and_select_match_linear_scan(length, targets, seed):
    symbols = np.random.default_rng(seed).integers(0, 16, length, np.uint8)
    matrix, targets, positions = (
        WaveletMatrix(symbols, 4),
        np.array(list(targets)),
        np.arange(length + 1),
    )
    matches = [pos for pos in range(length) if symbols[pos] in targets]
    assert matrix.rank(targets, positions).tolist() == [
        sum(idx < pos for idx in matches) for pos in positions
    ]
    third_match = matrix.select(
        targets, np.full(length + 1, 2), positions, np.full(length + 1, length)
    )
    assert third_match.tolist() == [
        [*(idx for idx in matches if idx >= pos), *[length] * 3][2] for pos in positions
    ]


@pytest.mark.parametrize(
    ("unit", "percent", "seed"),
    [("token", 50, 42), ("line", 100, 1), ("character", 100, 2)],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, unit, percent, seed):
    docs_df = documents(spark, ROWS).selectExpr("*", "'extra' AS form", "0 AS output")
    infilled_df = fill_in_middle(docs_df, unit=unit, percent=percent, seed=seed)
    assert set(infilled_df.columns) == {*docs_df.columns, *ADDED_COLUMNS}
    expected = [
        (key, text, *reference_infill(key, text, unit, percent, seed), text or "")
        for key, text in ROWS
    ]
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}
    assert collect_tuples(
        infilled_df.withColumn("back", restore_text()),
        "doc_id",
        "text",
        *ADDED_COLUMNS,
        "back",
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    assert collect_tuples(fill_in_middle(documents(spark, rows)), *ADDED_COLUMNS) == [
        (0, "plain", None, None, "")
    ] * len(rows)


def test_custom_sentinels_match_literally_and_must_not_overlap(spark):
    sentinels = Sentinels("<|pre|>", "[suf.]", "(mid*)")
    infilled_df = fill_in_middle(
        documents(spark, [(1, "pre <P> suf"), (2, "a [suf.] b")]),
        percent=100,
        sentinels=sentinels,
    )
    result_df = infilled_df.select(
        "doc_id",
        infilled_df.form == "plain",
        restore_text(sentinels=sentinels) == infilled_df.text,
    )
    assert collect_tuples(result_df) == [(1, False, True), (2, True, True)]
    for invalid_sentinels in (
        ("", "b", "c"),
        ("a", "a", "c"),
        ("##", "b", "c"),
        ("<a", "a>", "c"),
        ("<b>", "b", "c"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*invalid_sentinels)


def test_infilled_documents_match_reference_sql(spark, tables_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        expected = connection.sql(INFILLED_DOCUMENTS_SQL).to_arrow_table()
    assert_same_table(infilled_documents(spark, tables_dir).toArrow(), expected)
