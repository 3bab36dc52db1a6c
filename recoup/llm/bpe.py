"""Byte-level BPE encoding and decoding, implemented as recursive SQL on an embedded DuckDB in each task.

A word is represented as one row per token and position. Each iteration joins these rows to the merge table and merges
the leftmost lowest-rank pair of each word, until no mergeable pairs remain. Decoding concatenates the token bytes in
order. Partitions are encoded independently, without a shuffle.

Each iteration is linear in the word length, so long words are encoded in short segments and then re-encoded around any
segment boundary that affected the result. A token sequence is a word's encoding if and only if every adjacent pair is
unchanged when encoded in isolation: the first merge across a boundary in the full word would also occur in that pair.
"""

import base64
import os
from functools import cached_property, lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from recoup.llm.columns import (
    apply_arrow_udf,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)
from recoup.llm.words import SPLIT_PATTERN, WordCache, concat_lists

# Token rows per SQL statement. A batch can exceed this by at most one word or text.
ROWS_PER_STATEMENT = 1 << 18

# Initial segment length, and the bytes re-encoded on each side of an invalid boundary. The radius doubles each pass.
SEGMENT_BYTES = 48
INITIAL_BOUNDARY_RADIUS = 6

# Two tokens can merge if their concatenated bytes (stored as hex) form a token. That token's id is the merge rank.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS follower, whole.id AS rank
FROM (SELECT id, bytes, unnest(range(2, strlen(bytes), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.bytes = whole.bytes[:cut]
JOIN vocabulary AS tail ON tail.bytes = whole.bytes[cut + 1:]
"""
MONOTONIC_MERGES_SQL = "(FROM merges WHERE rank > greatest(token, follower))"

# Each row stores the next token in ``follower``. The right row of the selected pair becomes the merged token, and the
# row before the pair gets it as its ``follower``. ``choice`` packs the rank into the high bits and the position into
# the low bits, so its minimum is the leftmost lowest-rank pair.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state(word, pos, token, follower, is_done) AS (
    SELECT word, pos, token, follower, false FROM given
    UNION ALL
    SELECT word,
           CASE WHEN pos > chosen THEN pos - 1 ELSE pos END,
           CASE WHEN pos = chosen + 1 THEN merged ELSE token END,
           CASE WHEN pos = chosen - 1 THEN merged ELSE follower END,
           chosen IS NULL
    FROM state LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS chosen
        FROM (
            SELECT word, min(rank::BIGINT * 4294967296 + pos) AS choice
            FROM state JOIN {merges} USING (token, follower)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_done AND pos IS DISTINCT FROM chosen
)
SELECT word, pos, token FROM state WHERE is_done
"""

# Merging one pair per iteration would take a million iterations for a million identical characters. With monotonic
# ranks, the remaining occurrences of the lowest-rank pair always merge next, from left to right, so long segments merge
# them all in one iteration. In a run of overlapping occurrences, every second row is merged into the preceding one.
MERGE_REPEATED_PAIRS_SQL = """
WITH RECURSIVE state(word, pos, token, is_done) AS (
    SELECT word, pos, token, false FROM given
    UNION ALL
    SELECT word, pos, CASE WHEN rank = lowest THEN rank ELSE token END, lowest IS NULL
    FROM (
        SELECT word, pos, place, token, rank, min(rank) OVER (PARTITION BY word) AS lowest
        FROM (
            SELECT word, pos, token, lead(token) OVER in_word AS follower, row_number() OVER in_word AS place
            FROM state WHERE NOT is_done
            WINDOW in_word AS (PARTITION BY word ORDER BY pos)
        ) LEFT JOIN {merges} USING (token, follower)
    )
    QUALIFY (place - coalesce(max(CASE WHEN rank = lowest THEN 0 ELSE place END) OVER (
        PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)) % 2 = 1
)
SELECT word, pos, token FROM state WHERE is_done
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, unhex(string_agg(bytes, '' ORDER BY pos)) AS bytes, count(*) AS known
FROM given JOIN vocabulary USING (id)
GROUP BY text
"""


def encode_texts(
    docs: DataFrame, ranks_file: str | os.PathLike, text_col: str = "text"
) -> DataFrame:
    """Add or replace an ``ids`` column with the token ids of each full text.

    ``ranks_file`` has one line per token, with its base64-encoded bytes and its rank. There are no special tokens.
    Null or empty text gives an empty list, duplicate rows are preserved, and empty input gives empty output.
    """
    ranks = Path(ranks_file).read_bytes()
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            sanitize_text(text_col),
            "ids array<int>",
            lambda texts: [_get_codec(ranks).encode(texts)],
        ),
    )


def decode_ids(
    df: DataFrame, ranks_file: str | os.PathLike, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the concatenated bytes of each row's tokens.

    A null or empty list gives empty bytes, and a list containing a null or unknown id gives null.
    """
    ranks = Path(ranks_file).read_bytes()
    id_lists = coalesce(col(ids_col).try_cast("array<int>"), array().cast("array<int>"))
    return with_struct_fields(
        df,
        apply_arrow_udf(
            id_lists,
            "decoded binary",
            lambda values: [_get_codec(ranks).decode(values)],
        ),
    )


def encode_and_decode(
    docs: DataFrame, ranks_file: str | os.PathLike, text_col: str = "text"
) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` and then ``decode_ids``, using one Python worker instead of two."""
    ranks = Path(ranks_file).read_bytes()

    def round_trip(texts: pa.Array) -> tuple:
        ids = _get_codec(ranks).encode(texts)
        return ids, _get_codec(ranks).decode(ids)

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            sanitize_text(text_col), "ids array<int>, decoded binary", round_trip
        ),
    )


class BpeCodec:
    """BPE encoder and decoder backed by an in-memory DuckDB, single-threaded because a Spark task gets one core."""

    def __init__(self, ranks: bytes) -> None:
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self._ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._byte_ids = np.array(
            [self._ids[bytes([byte])] for byte in range(256)], np.int32
        )
        self._lengths = np.zeros(max(self._ids.values()) + 1, np.int64)
        self._lengths[list(self._ids.values())] = list(map(len, self._ids))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_runs)

        # The planner cannot estimate recursive CTE sizes, so pin the join order, with token rows on the probe side.
        settings = {
            "threads": 1,
            "temp_directory": "",
            "disabled_optimizers": "join_order,build_side_probe_side",
        }
        self._database = duckdb.connect(config=settings)
        tokens = {
            "id": pa.array(self._ids.values(), pa.int32()),
            "bytes": [token.hex() for token in self._ids],
        }
        self._database.register("given", pa.table(tokens))
        self._database.execute("CREATE TABLE vocabulary AS FROM given")
        self._database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids."""
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any of its ids is not in the vocabulary."""
        return pa.concat_arrays(
            [
                self._concatenate(batch)
                for batch in iter_slices(id_lists, ROWS_PER_STATEMENT)
            ]
        )

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._split_and_encode(batch)
                for batch in iter_slices(runs, ROWS_PER_STATEMENT)
            ]
        )

    def _split_and_encode(self, runs: pa.Array) -> pa.ListArray:
        matches = pa.array(
            [self._split(run) for run in runs.cast(pa.string()).to_pylist()],
            pa.list_(pa.string()),
        )
        words = matches.values.cast(pa.binary()).dictionary_encode()
        return concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            matches.offsets.to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as a single token, and apply BPE merges to the bytes of the rest."""
        ids = np.array(
            [self._ids.get(word, -1) for word in words.to_pylist()], np.int32
        )
        hits = np.flatnonzero(ids >= 0)
        misses = np.flatnonzero(ids < 0)
        encoded = [
            pa.ListArray.from_arrays(np.arange(len(hits) + 1), ids[hits]),
            self._stitch(words.take(misses)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _stitch(self, words: pa.Array) -> pa.ListArray:
        """Encode words in segments, then re-encode around segment boundaries until no merge would cross one."""
        data, word_offsets = flatten_bytes(words)
        pos_in_word = np.arange(len(data)) - np.repeat(
            word_offsets[:-1], np.diff(word_offsets)
        )
        bounds = np.append(np.flatnonzero(pos_in_word % SEGMENT_BYTES == 0), len(data))
        starts = bounds[:-1]
        stops = bounds[1:]
        token_offsets = bounds
        radius = INITIAL_BOUNDARY_RADIUS
        token_at = np.full(len(data), -1, np.int32)
        while len(starts):
            positions, ids = self._contract_stretches(data, starts, stops)
            token_at[positions] = -1
            token_at[
                positions[lengths_to_offsets(self._lengths[ids.flatten()])[:-1]]
            ] = ids.flatten()
            token_offsets = np.append(np.flatnonzero(token_at >= 0), len(data))

            boundaries = token_offsets.searchsorted(
                np.setdiff1d([starts, stops], word_offsets)
            )
            _, pair_ids = self._contract_stretches(
                data, token_offsets[boundaries - 1], token_offsets[boundaries + 1]
            )
            invalid = token_offsets[
                boundaries[
                    pc.list_element(pair_ids, 0).to_numpy()
                    != token_at[token_offsets[boundaries - 1]]
                ]
            ]
            (starts, stops), radius = (
                _boundary_spans(invalid, radius, token_offsets, word_offsets),
                2 * radius,
            )
        return pa.ListArray.from_arrays(
            token_offsets.searchsorted(word_offsets), token_at[token_offsets[:-1]]
        )

    def _contract_stretches(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple:
        """Encode each segment independently, returning the byte positions covered and the ids of each segment."""
        offsets = lengths_to_offsets(stops - starts)
        positions = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], stops - starts
        )
        segments = unflatten_bytes(data[positions], offsets).dictionary_encode()
        is_long = pc.binary_length(segments.dictionary).to_numpy() > SEGMENT_BYTES
        is_long &= is_long.any() and self._ranks_only_rise
        short = np.flatnonzero(~is_long)
        long = np.flatnonzero(is_long)
        encoded = [
            self._contract(segments.dictionary.take(short), MERGE_LEFTMOST_PAIRS_SQL),
            self._contract(segments.dictionary.take(long), MERGE_REPEATED_PAIRS_SQL),
        ]
        return positions, pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([short, long]))[segments.indices]
        )

    def _contract(
        self, words: pa.Array, statement: str, merges: str = "merges"
    ) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        data, offsets = flatten_bytes(words)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        token = self._byte_ids[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        rows = {
            "word": word,
            "pos": np.arange(len(data), dtype=np.int32),
            "token": token,
            "follower": next_token,
        }
        merged = self._run(statement.format(merges=merges), rows).sort_by("pos")
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(merged["word"])),
            merged["token"].combine_chunks(),
        )

    @cached_property
    def _ranks_only_rise(self) -> bool:
        """Whether ranks are monotonic: no merge enables a lower-rank merge, as holds for any trained vocabulary.

        Checking the vocabulary's own tokens is sufficient, because a violation in any word would also occur when
        encoding just the bytes of the resulting token.
        """
        tokens = pa.array([token for token in self._ids if token], pa.binary())
        monotonic_ids = self._contract(
            tokens, MERGE_LEFTMOST_PAIRS_SQL, MONOTONIC_MERGES_SQL
        )
        return monotonic_ids.equals(self._contract(tokens, MERGE_LEFTMOST_PAIRS_SQL))

    def _concatenate(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(id_lists)
        ids = id_lists.flatten()
        text_ids = np.arange(len(id_lists), dtype=np.int32)
        rows = {
            "text": np.repeat(text_ids, lengths.to_numpy()),
            "pos": np.arange(len(ids), dtype=np.int32),
            "id": ids,
        }
        decoded = self._run(CONCATENATE_TOKENS_SQL, rows)
        decoded = decoded.take(pc.index_in(text_ids, decoded["text"]))
        all_known = pc.equal(decoded["known"].fill_null(0), lengths)
        return pc.if_else(
            all_known, decoded["bytes"].cast(pa.binary()).fill_null(b""), None
        ).combine_chunks()

    def _run(self, statement: str, input_table: pa.Table | dict) -> pa.Table:
        self._database.register("given", pa.table(input_table))
        return self._database.sql(statement).to_arrow_table()


def _boundary_spans(
    boundaries: np.ndarray,
    radius: int,
    token_offsets: np.ndarray,
    word_offsets: np.ndarray,
) -> tuple:
    """Return the start and stop offsets of the spans extending ``radius`` bytes to each side of the boundaries.

    Spans are clipped to their word, widened to whole tokens, and merged where they overlap.
    """
    word = word_offsets.searchsorted(boundaries)
    starts = token_offsets[
        token_offsets.searchsorted(
            np.maximum(boundaries - radius, word_offsets[word - 1]), "right"
        )
        - 1
    ]
    stops = token_offsets[
        token_offsets.searchsorted(np.minimum(boundaries + radius, word_offsets[word]))
    ]
    overlaps = np.flatnonzero(starts[1:] < stops[:-1])
    return np.delete(starts, overlaps + 1), np.delete(stops, overlaps)


@lru_cache(maxsize=1)
def _get_codec(ranks: bytes) -> BpeCodec:
    """Return the codec, cached per Python worker so that its tables and word cache are reused across tasks."""
    return BpeCodec(ranks)
