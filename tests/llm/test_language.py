import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from recoup.llm.columns import sanitize_text
from recoup.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from recoup.llm.queries import document_languages
from recoup.llm.sampling import SampleLimit, digest_and_size_columns, sample_texts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    stored_rows,
    collect_tuples,
)

ORDER = 3
TRAINING_SAMPLES = [
    (prose(seed, 60, language), language) for language in SYLLABLES for seed in range(6)
]


def reference_code_length(training_texts: list[str], text: str) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * ORDER + sample.encode() for sample in training_texts):
        for pos in range(ORDER, len(data)):
            for depth in range(ORDER + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    data, bits = b"\xff" * ORDER + text.encode(), 0.0
    for pos in range(ORDER, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[pos - depth : pos]] for depth in range(ORDER, -1, -1)),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[data[pos]] or len(counts)) / total)
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_SAMPLES,
        *TRAINING_SAMPLES[:2],
        (None, "aa"),
        ("", "dd"),
        ("never learned", None),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), order=ORDER
    )


@pytest.mark.parametrize("slice_size", [16, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, slice_size):
    monkeypatch.setattr("recoup.llm.language.SLICE_SIZE", slice_size)
    texts = ["", "k", prose(50), prose(51, 30, "bb") + " 漢字 " + prose(52, 30, "cc")]
    assert list(model.trees) == list(SYLLABLES)
    for text, actual in zip(texts, model.code_lengths(pa.array(texts)), strict=True):
        expected = [
            reference_code_length(
                [sample for sample, lang in TRAINING_SAMPLES if lang == target], text
            )
            for target in SYLLABLES
        ]
        assert list(actual) == pytest.approx(expected, abs=1e-4)


def test_predicts_language_for_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "12345 ?!"),
            (2, prose(2, 20, "cc")),
            (3, "漢字仮名交じり文" * 5),
        ],
    )
    predictions_df = identify_languages(docs, model)
    by_id = {
        doc_id: (lang, round(score, 3))
        for doc_id, lang, score in collect_tuples(
            predictions_df, "doc_id", "lang_pred", "score"
        )
    }
    assert [by_id[doc_id] for doc_id in (9001, 9002, 9003, 1)] == [("und", 0)] * 4
    assert [by_id[doc_id] for doc_id in (9005, None, 2)] == [
        ("aa", 1),
        ("aa", 1),
        ("cc", 1),
    ]
    assert by_id[3][0] in SYLLABLES and by_id[3][1] == 0

    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.schema == docs.schema
    assert Counter(doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")) == {
        9005: 1,
        None: 1,
        -9007: 2,
        2**62: 2,
        2: 1,
    }


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        spark.createDataFrame(
            [(prose(1), "zz"), (prose(1), "yy")], "text string, lang string"
        )
    )
    [(language, score)] = collect_tuples(
        identify_languages(documents(spark, [(1, prose(2))]), tied_model),
        "lang_pred",
        "score",
    )
    assert (language, score) == ("yy", pytest.approx(0.5))


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "word")]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert collect_tuples(identify_languages(documents(spark, []), model)) == []


def test_sample_respects_limits_and_covers_every_label(spark):
    rows = (
        [(f"{i:05}", "common") for i in range(2000)]
        + [("copy", "copied")] * 900
        + [("x" * 500, "long")]
    )
    docs = spark.createDataFrame(rows, "text string, label string")
    examples_df = docs.select("label", *digest_and_size_columns(sanitize_text("text")))
    for limit, common_count in (
        (SampleLimit(texts=7, bytes=10**6), 7),
        (SampleLimit(texts=50, bytes=100), 20),
    ):
        sample = collect_tuples(
            sample_texts(docs, sanitize_text("text"), examples_df, limit),
            "label",
            "population",
        )
        assert Counter(sample) == {
            ("common", 2000): common_count,
            ("copied", 1): 1,
            ("long", 1): 1,
        }


def test_held_out_predictions_are_accurate(spark, tables_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(tables_dir, "documents")
    }
    predictions = document_languages(spark, tables_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
