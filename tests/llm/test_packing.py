import json
import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recoup.llm.packing import (
    DEFAULT_CAPACITY,
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from recoup.llm.pieces import chunk_documents
from recoup.llm.queries import PACKING_TOKENIZER, packed_documents
from recoup.llm.words import vocabulary_file
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    stored_rows,
    collect_tuples,
)

TOKENIZER_FILE = vocabulary_file(PACKING_TOKENIZER)


def reference_chunks(
    rows, chunk_size: int, tokenizer_file=TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, (start, stop) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -chunk_size))])
        ):
            chunks.append(
                (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )
    return chunks


def validate_packed_sequences(
    placements, capacity: SequenceCapacity
) -> list[list[int]]:
    """Assert that (sequence ID, offset, length) rows meet all packing constraints; return chunk lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or sum(n**2 for n in lengths) <= capacity.attention * capacity.tokens**2
        )
    return list(sequences.values())


@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.sampled_from([1, 2, 4, 16]),
    st.sampled_from([0.25, 0.5, 1]),
)
def test_best_fit_picks_feasible_sequence_with_smallest_residual_norm(
    lengths, max_docs, attention
):
    capacity = SequenceCapacity(16, max_docs, attention, weights=(1, 0.5, 0.25))
    sequences: dict[int, list[int]] = {}
    for chunk_index, (length, *placement) in enumerate(
        zip(lengths, *pack_best_fit(np.array(lengths), capacity), strict=True)
    ):
        norms = {}
        for sequence_id, packed_lengths in sequences.items():
            candidate = [*packed_lengths, length]
            residuals = (
                1 - sum(candidate) / 16,
                1 - len(candidate) / max_docs,
                1 - sum(n**2 for n in candidate) / (256 * attention),
            )
            if min(residuals) >= 0:
                norms[sequence_id] = sum(
                    weight * residual**2
                    for weight, residual in zip(
                        capacity.weights, residuals, strict=True
                    )
                )
        sequence_id = min(norms, key=norms.get, default=chunk_index)
        assert placement == [sequence_id, sum(sequences.setdefault(sequence_id, []))]
        sequences[sequence_id].append(length)


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_best_fit(np.array([3, 17]), SequenceCapacity(16))


def test_chunks_packs_and_assembles_edge_case_rows(scattered_spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id, doc_id % 20)) for doc_id in range(150)),
        (200, "<|endoftext|>  it's\n\nso. \n"),
    ]
    rows += [(300 + count, " a" * count) for count in (62, 63, 64, 127)]
    capacity = SequenceCapacity(tokens=64, documents=3, attention=0.6)
    chunks_df = chunk_documents(
        documents(scattered_spark, rows), TOKENIZER_FILE, 2, capacity.tokens
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "1 AS position", "2 AS offset", "3 AS row"),
        capacity,
        group_size=500,
    )
    actual = collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        reference_chunks(rows, capacity.tokens)
    )
    validate_packed_sequences(((*row[5:], row[3]) for row in actual), capacity)

    unpacked = Counter()
    for sequence_id, ids, doc_ids, lengths in collect_tuples(
        assemble_sequences(packed_df)
    ):
        for doc_id, (start, stop) in zip(
            doc_ids, pairwise(accumulate(lengths, initial=0)), strict=True
        ):
            unpacked[doc_id, ids[4 * start : 4 * stop], sequence_id, start] += 1
    assert unpacked == Counter((row[0], *row[4:]) for row in actual)


def test_position_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    config = json.loads(TOKENIZER_FILE.read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tokenizer_file := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    rows = [(1, "One, two.\nThree")]
    assert collect_tuples(
        chunk_documents(documents(spark, rows), tokenizer_file, 2)
    ) == reference_chunks(rows, 1024, tokenizer_file)


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_tuples(
            pack_pieces(chunk_documents(documents(spark, []), TOKENIZER_FILE, 2))
        )
        == []
    )


def test_packing_of_stored_documents_is_near_optimal(spark, tables_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(tables_dir, "documents")
    ]
    packed_df = packed_documents(spark, tables_dir)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    actual = collect_tuples(packed_df)
    expected = (
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 1024)
    )
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    sequences = validate_packed_sequences(
        ((*row[5:], row[3]) for row in actual), DEFAULT_CAPACITY
    )
    assert len(sequences) <= 1.005 * math.ceil(sum(row[3] for row in actual) / 1024)
