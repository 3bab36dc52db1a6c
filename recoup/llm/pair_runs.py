"""Count id pairs across a corpus with an external merge sort, and aggregate those counts per document.

A pair has a major and a minor id. Each task sorts a bounded buffer of pair-document records and spills it as zstd runs,
one per radix (the low bits of the major id). The runs of each radix are then merged, about ``FAN_IN`` at a time, until
a single run of totals remains. A final merge joins the totals to the original runs. Records sort by major id first, so
that id's maximum count is available as its records are read, and their partial sums stream back to the documents.

Each merge holds a bounded number of bounded runs, so a heavily skewed pair or id does not inflate any one task.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from recoup.llm.tasks import Batches, map_arrow_batches
from recoup.operators.joins import num_shuffle_partitions

# A record is one integer. From the high bits down: radix, rest of the major id, minor id, document slot.
ID_BITS, RADIX_BITS, SLOT_BITS = 21, 6, 20
MINOR = (1 << ID_BITS) - 1
SLOT = (1 << SLOT_BITS) - 1
RADIX = (1 << RADIX_BITS) - 1

FAN_IN = 64

# Target pairs per frame; a frame extends to the end of its last major id. A merge decodes one frame per run at a time.
FRAME_PAIRS = 1 << 13

RUN_SCHEMA = "radix int, pairs array<binary>, postings binary"

CountedPairs = tuple[np.ndarray, np.ndarray]


def encode_pair_records(
    minor: np.ndarray, major: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Encode each pair occurrence, with its document's slot in the spill, as one sortable integer."""
    rotated_major = (major & RADIX) << (ID_BITS - RADIX_BITS) | major >> RADIX_BITS
    return (rotated_major.astype(np.int64) << ID_BITS | minor) << SLOT_BITS | slots


def spill_sorted_runs(records: np.ndarray) -> Iterator[dict]:
    """Sort the output of ``encode_pair_records`` in place, and yield a ``RUN_SCHEMA`` row for each radix present.

    ``pairs`` holds each distinct pair with its count, and is the only payload shuffled for counting. ``postings``
    records which documents each pair occurs in, and how often.
    """
    records.sort()
    radix_bounds = np.arange(1, RADIX + 1) << (2 * ID_BITS - RADIX_BITS + SLOT_BITS)
    for radix, bucket in enumerate(
        np.split(records, np.searchsorted(records, radix_bounds))
    ):
        if len(bucket):
            record_starts = _run_starts(bucket)
            pair_starts = _run_starts(bucket >> SLOT_BITS)
            pairs = _encode_frames(
                bucket[pair_starts] >> SLOT_BITS,
                np.diff(pair_starts, append=len(bucket)),
            )
            is_new_pair = np.diff(bucket[record_starts] >> SLOT_BITS, prepend=-1) > 0
            postings = pack(
                is_new_pair,
                bucket[record_starts] & SLOT,
                np.diff(record_starts, append=len(bucket)),
            )
            yield {"radix": radix, "pairs": pairs, "postings": postings}


def merge_run_totals(runs: DataFrame, num_spills: int) -> DataFrame:
    """Merge runs, each tagged with its ``spill``, into one row per ``radix`` with corpus-wide counts in ``pairs``."""
    level = _with_merge_group(runs, num_spills).select("radix", "merge", "pairs")
    num_groups = _num_merge_groups(num_spills)
    while True:
        level = level.groupBy("radix", "merge").applyInArrow(
            _merge_run_counts, "radix int, merge long, pairs array<binary>"
        )
        if num_groups == 1:
            return level.drop("merge")
        level = level.selectExpr("radix", f"merge div {FAN_IN} AS merge", "pairs")
        num_groups = _num_merge_groups(num_groups)


def aggregate_by_document(
    runs: DataFrame, totals: DataFrame, num_spills: int
) -> DataFrame:
    """Per ``spill`` and ``slot``, count records of a major id's top pair (``n_best``) and sum all pair counts (``count_sum``)."""
    replicated = replicate_totals(totals, _num_merge_groups(num_spills))
    cogrouped = (
        _with_merge_group(runs, num_spills)
        .groupBy("radix", "merge")
        .cogroup(replicated.groupBy("radix", "merge"))
    )
    contributions = cogrouped.applyInArrow(
        _compute_partial_sums, "spill long, sums binary"
    )
    return contributions.groupBy("spill").applyInArrow(
        _combine_partial_sums, "spill long, slot long, n_best long, count_sum long"
    )


def replicate_totals(totals: DataFrame, num_groups: int) -> DataFrame:
    """Replicate each row of ``totals`` once per ``merge`` group, numbered from 0.

    There is only one row per radix, so a few tasks would otherwise write every copy. Instead, each row produces at most
    ``FAN_IN`` copies, which are repartitioned across the cluster before being replicated again.
    """
    if num_groups > FAN_IN:
        parents = replicate_totals(totals, _num_merge_groups(num_groups)).repartition(
            num_shuffle_partitions(totals), "radix", "merge"
        )
    else:
        parents = totals.selectExpr("*", "0L AS merge")
    children_sql = (
        f"sequence(merge * {FAN_IN}, least((merge + 1) * {FAN_IN}, {num_groups}L) - 1)"
    )
    return parents.selectExpr("radix", f"explode({children_sql}) AS merge", "pairs")


def explode_pair_counts(totals: DataFrame) -> DataFrame:
    """Decode ``merge_run_totals`` output into ``minor``, ``major``, ``count`` and ``is_best`` (top count for the major id)."""

    def decode_batches(batches: Batches) -> Batches:
        for frame in (
            frame for batch in batches for frame in batch["pairs"].flatten().to_pylist()
        ):
            pairs, counts = _decode_frame(frame)
            major = (pairs >> ID_BITS << RADIX_BITS & MINOR) | pairs >> (
                2 * ID_BITS - RADIX_BITS
            )
            columns = [pairs & MINOR, major, counts, _is_most_frequent(pairs, counts)]
            yield pa.record_batch(columns, ["minor", "major", "count", "is_best"])

    return map_arrow_batches(
        totals.select("pairs"),
        decode_batches,
        "minor long, major long, count long, is_best boolean",
    )


def heap_merge(runs: Sequence[Iterable[bytes]]) -> Iterator[dict[int, CountedPairs]]:
    """K-way merge sorted runs, yielding all pairs and counts for the next few major ids, keyed by run index.

    The heap orders runs by the end of their current frame. Everything up to the smallest end is already decoded.
    """
    frame_iters = [iter(run) for run in runs]
    buffers = {}
    heap = []

    def load_next_frame(run: int) -> None:
        if frame := next(frame_iters[run], None):
            buffers[run] = _decode_frame(frame)
            heapq.heappush(heap, (buffers[run][0][-1] | MINOR, run))

    for run in range(len(runs)):
        load_next_frame(run)
    while heap:
        (end, drained_run), chunk = heapq.heappop(heap), {}
        for run, (pairs, counts) in buffers.items():
            if cutoff := pairs.searchsorted(end, "right"):
                chunk[run], buffers[run] = (pairs[:cutoff], counts[:cutoff]), (
                    pairs[cutoff:],
                    counts[cutoff:],
                )
        load_next_frame(drained_run)
        if chunk:
            yield chunk


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers into a zstd frame, using byte-stream-split encoding."""
    widths = [int(column.max()).bit_length() // 8 + 1 for column in columns]
    byte_matrices = (
        column.astype("<i8").view(np.uint8).reshape(-1, 8) for column in columns
    )
    planes = (
        matrix[:, :width].T.tobytes()
        for matrix, width in zip(byte_matrices, widths, strict=True)
    )
    return zstandard.compress(b"".join([bytes([len(widths), *widths]), *planes]), 1)


def unpack(frame: bytes) -> list[np.ndarray]:
    """Decompress a frame written by ``pack`` into its columns."""
    raw = zstandard.decompress(frame)
    widths = list(raw[1 : 1 + raw[0]])
    planes = iter(
        np.frombuffer(raw, np.uint8, offset=1 + len(widths)).reshape(sum(widths), -1)
    )
    return [
        sum(
            next(planes).astype(np.int64) << 8 * byte_index
            for byte_index in range(width)
        )
        for width in widths
    ]


def _num_merge_groups(runs: int) -> int:
    return max(math.ceil(runs / FAN_IN), 1)


def _with_merge_group(runs: DataFrame, num_spills: int) -> DataFrame:
    return runs.selectExpr(
        "*", f"pmod(xxhash64(spill), {_num_merge_groups(num_spills)}L) AS merge"
    )


def _merge_run_counts(runs: pa.Table) -> pa.Table:
    frames = []
    for chunk in heap_merge(runs["pairs"].to_pylist()):
        pairs, counts = map(np.concatenate, zip(*chunk.values(), strict=True))
        frames += _encode_frames(*_sum_counts_by_pair(pairs, counts))
    return runs.select(["radix", "merge"])[:1].append_column("pairs", [[frames]])


def _compute_partial_sums(runs: pa.Table, totals: pa.Table) -> pa.Table:
    stats_by_run = [[] for _ in range(len(runs))]
    for chunk in heap_merge([*runs["pairs"].to_pylist(), *totals["pairs"].to_pylist()]):
        all_pairs, counts = chunk.pop(len(runs))
        pair_stats = np.stack([_is_most_frequent(all_pairs, counts), counts])
        for run, (pairs, _) in chunk.items():
            stats_by_run[run].append(pair_stats[:, all_pairs.searchsorted(pairs)])

    def sum_by_document(run_stats: list[np.ndarray], postings: pa.Scalar) -> bytes:
        is_new_pair, slots, frequencies = unpack(postings.as_py())
        pair_indices = np.cumsum(is_new_pair) - 1
        sums = np.zeros((2, slots.max() + 1), np.int64)
        for slot_sums, pair_values in zip(sums, np.hstack(run_stats), strict=True):
            np.add.at(slot_sums, slots, pair_values[pair_indices] * frequencies)
        return pack(*sums)

    sums = pa.array(map(sum_by_document, stats_by_run, runs["postings"]), pa.binary())
    return pa.table({"spill": runs["spill"], "sums": sums})


def _combine_partial_sums(contributions: pa.Table) -> pa.Table:
    parts = [np.stack(unpack(frame)) for frame in contributions["sums"].to_pylist()]
    sums = np.zeros((2, max(part.shape[1] for part in parts)), np.int64)
    for part in parts:
        sums[:, : part.shape[1]] += part
    spill_ids = pa.repeat(contributions["spill"][0], sums.shape[1])
    slots = np.arange(sums.shape[1])
    return pa.table(
        {"spill": spill_ids, "slot": slots, "n_best": sums[0], "count_sum": sums[1]}
    )


def _sum_counts_by_pair(pairs: np.ndarray, counts: np.ndarray) -> CountedPairs:
    order = np.argsort(pairs, kind="stable")
    starts = _run_starts(pairs[order])
    return pairs[order[starts]], np.add.reduceat(counts[order], starts)


def _is_most_frequent(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = _run_starts(pairs >> ID_BITS)
    return counts == np.repeat(
        np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs))
    )


def _encode_frames(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    major_starts = _run_starts(pairs >> ID_BITS)
    split_points = major_starts[_run_starts(major_starts // FRAME_PAIRS)[1:]]
    parts = zip(
        np.split(pairs, split_points), np.split(counts, split_points), strict=True
    )
    return [
        pack(np.diff(frame_pairs, prepend=0), frame_counts)
        for frame_pairs, frame_counts in parts
    ]


def _decode_frame(frame: bytes) -> CountedPairs:
    deltas, counts = unpack(frame)
    return np.cumsum(deltas), counts


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )
