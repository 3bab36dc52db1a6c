import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from recoup.llm.queries import PACKING_TOKENIZER
from recoup.llm.words import vocabulary_file
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    prose,
    collect_tuples,
    with_clashing_columns,
    write_corpus,
)

# Fake email address used only for testing.
EMAIL_ADDRESS = "jo.doe@mail.example.com"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, pseudonym_key):
    languages = list(SYLLABLES)
    clean_rows = [
        (doc_id, prose(doc_id, 150, languages[doc_id % 3]), languages[doc_id % 3])
        for doc_id in range(90)
    ]
    # Synthetic text, deliberately corrupted for the test.
    low_quality_rows = [
        (100 + doc_id, prose(100 + doc_id, 150, lang).upper().replace(" ", "!! "), lang)
        for doc_id, _, lang in clean_rows[:45]
    ]
    long_text = prose(200, 5000)
    injected_rows = [
        *(
            (200, long_text, "aa"),
            (201, long_text + " ka", None),
            (202, clean_rows[0][1], "aa"),
        ),
        *(
            (203, f"{prose(203)} {EMAIL_ADDRESS}", "aa"),
            (204, None, "aa"),
            (205, "", None),
            clean_rows[1],
        ),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _, _ in clean_rows[:60] + low_quality_rows[:30]
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + low_quality_rows + injected_rows, labels
    )

    plan_df = corpus_pipeline.run(
        spark, corpus_dir, output_dir := str(tmp_path / "out")
    )
    stage_dfs = {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.columns == DOCUMENTS_SCHEMA.names for df in stage_dfs.values())
    ids_by_stage = {
        name: sorted(doc_id for (doc_id,) in collect_tuples(df, "doc_id"))
        for name, df in stage_dfs.items()
    }
    assert (
        ids_by_stage["quality"]
        == ids_by_stage["language"]
        == sorted([*range(90), 1, 200, 201, 202, 203])
    )
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == [*range(90), 200, 203]
    )
    changed_rows = set(collect_tuples(stage_dfs["personal_data"])) - set(
        collect_tuples(stage_dfs["near_duplicates"])
    )
    assert [
        (doc_id, EMAIL_ADDRESS in text, len(text) == length)
        for doc_id, text, _, _, length in changed_rows
    ] == [(203, False, True)]
    assert (
        sorted(
            doc_id
            for (doc_id,) in collect_tuples(plan_df.filter("piece = 0"), "doc_id")
        )
        == ids_by_stage["personal_data"]
    )

    sequences = dict(
        collect_tuples(
            spark.read.parquet(f"{output_dir}/sequences"), "sequence_id", "ids"
        )
    )
    token_ids = {doc_id: [] for doc_id in ids_by_stage["personal_data"]}
    for doc_id, _, sequence_id, offset, length in sorted(
        collect_tuples(plan_df, "doc_id", "piece", "sequence_id", "offset", "length")
    ):
        token_ids[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    decode = Tokenizer.from_file(str(vocabulary_file(PACKING_TOKENIZER))).decode
    assert all(
        decode(token_ids[doc_id][:-1]) == text
        for doc_id, text in collect_tuples(stage_dfs["personal_data"], "doc_id", "text")
    )


def test_masks_credentials_and_randomizes_pseudonyms_without_key(
    spark, tmp_path, monkeypatch
):
    # Fake credentials and card number used only for testing.
    text = f"password = {'madeup' * 3} and {'0a' * 16}, card 4111111111111111"
    docs = spark.read.parquet(
        f"{write_corpus(tmp_path, [(1, text, None)], [])}/documents.parquet"
    )
    monkeypatch.delenv("RECOUP_PSEUDONYM_KEY", raising=False)
    with pytest.warns(UserWarning, match="no one can restore"):
        first_run, second_run = (
            corpus_pipeline.replace_personal_data(spark, docs, str(tmp_path)).first()
            for _ in range(2)
        )
    assert first_run.text[
        :-15
    ] == "[REDACTED] and [REDACTED], card 4" and first_run.n_chars == len(
        first_run.text
    )
    assert len({text[-15:], first_run.text[-15:], second_run.text[-15:]}) == 3


def test_language_stage_drops_unknown_languages(spark, tmp_path):
    rows = [(doc_id, prose(doc_id), "aa") for doc_id in range(20)]
    rows += [(30, "1234 5678", "aa"), (31, "漢字仮名交じり文" * 9, None)]
    docs = spark.read.parquet(f"{write_corpus(tmp_path, rows, [])}/documents.parquet")
    assert sorted(
        collect_tuples(
            corpus_pipeline.filter_language(spark, docs, str(tmp_path)), "doc_id"
        )
    ) == [*zip(range(20))]


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, tmp_path, pseudonym_key
):
    corpus_dir = write_corpus(
        tmp_path, [(*row, None) for row in EDGE_CASE_ROWS], [(None, None)]
    )
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    results = [stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    input_rows = set(collect_tuples(docs))
    for result_df, expected_count in zip(results, (8, 10, 7, 10), strict=False):
        rows = collect_tuples(result_df)
        assert (
            result_df.columns == docs.columns
            and len(rows) == expected_count
            and set(rows) <= input_rows
        )
    assert results[-1].filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path, pseudonym_key):
    plan_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert plan_df.count() == 0 and "sequence_id" in plan_df.columns
