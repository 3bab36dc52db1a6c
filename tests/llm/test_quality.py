import zlib

import numpy as np
import pytest
import zstandard

from recoup.llm.quality import fit_quality, filter_by_quality, score_quality
from recoup.llm.queries import document_languages, document_quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    stored_rows,
    collect_tuples,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    # Synthetic text, deliberately corrupted for the test.
    return prose(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id) if doc_id % 4 else make_low_quality_text(doc_id))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] * 2 + [
        (None, 0),
        (9005, None),
        (9004, 7),
        (9001, 0),
    ]
    return fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_scores_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, make_low_quality_text(500)),
            (2, prose(501) + " " + make_low_quality_text(502) * 40),
        ],
    )
    actual = collect_tuples(
        score_quality(docs, model), "doc_id", "score", "good_bytes", "bad_bytes"
    )
    by_id = {doc_id: rest for doc_id, *rest in actual}
    assert (
        len(actual) == len(EDGE_CASE_ROWS) + 2
        and len({row for row in actual if row[0] == -9007}) == 1
    )
    assert by_id[9001] == by_id[9002] == [0, 0, 0]
    assert all(
        score > 0.9 and good_bytes < bad_bytes
        for score, good_bytes, bad_bytes in (by_id[9005], by_id[None])
    )
    assert all(
        score < 0.1 and good_bytes > bad_bytes
        for score, good_bytes, bad_bytes in (by_id[1], by_id[2])
    )

    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.schema == docs.schema
    assert collect_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score, *_ in actual if score >= 0.5
    ]


def test_compressed_sizes_and_scores_match_reference(spark, model):
    def compressed_size(dictionary, data):
        blocks = [data[start : start + 512] for start in range(0, len(data), 512)]
        params = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=512, dict_size=len(dictionary), write_content_size=False
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            compression_params=params,
        )
        return sum(
            len(compressor.compress(block).removeprefix(zstandard.FRAME_HEADER))
            for block in blocks
        )

    rows = [
        *EDGE_CASE_ROWS[2:],
        *(
            (doc_id, prose(doc_id, doc_id) + make_low_quality_text(doc_id))
            for doc_id in range(0, 200, 10)
        ),
    ]
    scored_df = score_quality(documents(spark, rows), model)
    for text, *actual in collect_tuples(
        scored_df, "text", "good_bytes", "bad_bytes", "score"
    ):
        good_bytes = compressed_size(model.dictionaries.good, text.encode())
        bad_bytes = compressed_size(model.dictionaries.bad, text.encode())
        ratio = min((1 + max(good_bytes, bad_bytes)) / (1 + len(text.encode())), 1)
        log_odds = model.coefficients @ [
            1,
            (bad_bytes - good_bytes) / (bad_bytes + good_bytes + 200),
            np.log(ratio),
        ]
        assert actual == [
            good_bytes,
            bad_bytes,
            pytest.approx(1 / (1 + np.exp(-log_odds))),
        ]


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(document_quality, 3, 1), (document_languages, 5, 0)]
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path_factory, query, folds, fold
):
    def run_query(flip_held_out):
        labels = {
            doc_id: doc_id % 2
            ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % folds == fold)
            for doc_id in range(60)
        }
        rows = [
            (
                doc_id,
                prose(doc_id) if doc_id % 2 else make_low_quality_text(doc_id),
                ("zz", "aa")[label],
            )
            for doc_id, label in labels.items()
        ]
        return collect_tuples(
            query(
                spark,
                write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels.items()),
            )
        )

    assert run_query(False) == run_query(True)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, prose(1)), (2, make_low_quality_text(2))])
    scored_df = score_quality(
        docs, fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [value for (value,) in collect_tuples(scored_df, "score")] == pytest.approx(
        [score] * 2
    )


def test_empty_input_returns_no_rows(spark, model):
    assert collect_tuples(score_quality(documents(spark, []), model)) == []


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in stored_rows(data_dir / "sf0.1", "labels")
    }
    predictions = document_quality(spark, data_dir / "sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    scores, labels = np.array(
        [
            (row.score, true_labels[row.doc_id])
            for row in predictions
            if row.held_out and row.doc_id in true_labels
        ]
    ).T
    assert (scores[labels == 1] >= 0.5).mean() >= 0.98 and (
        scores[labels == 0] < 0.5
    ).mean() >= 0.93
    assert (
        abs(scores.mean() - labels.mean()) < 0.015
        and ((scores - labels) ** 2).mean() < 0.02
    )
