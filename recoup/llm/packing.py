"""Pack pieces into training sequences by vector best-fit (Panigrahy et al., "Heuristics for Vector Bin Packing").

A sequence has three capacities: tokens, documents and attention, where a piece's attention cost is its length squared.
Pieces are placed in descending order of length. Each goes to the sequence that fits it in all three dimensions and
is left with the smallest weighted norm of remaining capacity. If none fits, it starts a new sequence.

Best-fit is sequential, so the pieces are sorted and assigned round-robin to groups of bounded size. Each group then has
the length distribution of the whole corpus, so packing groups independently is about as efficient as packing globally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructType

from recoup.llm.balanced import with_global_position
from recoup.llm.columns import add_package_to_worker_path
from recoup.runtime import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence, and the ``weights`` of the three dimensions when choosing the best fit.

    ``attention`` is a fraction of the attention cost of a single piece that fills the sequence.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("every capacity must be positive")


DEFAULT_CAPACITY = SequenceCapacity()


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = DEFAULT_CAPACITY,
    keys: Sequence[str] = ("doc_id", "piece"),
    group_size: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, overwriting existing columns with those names.

    Each row's ``length`` must be between 1 and the token capacity. A sequence's pieces are contiguous from offset 0. A
    piece that exceeds the attention capacity by itself gets its own sequence. Pieces of equal length are ordered by
    ``keys``, nulls first, and ties for best fit go to the oldest sequence. Duplicate rows are each packed, and empty
    input produces an empty result. All columns are shuffled twice, so drop token ids first if they are not needed.
    """
    add_package_to_worker_path(pieces.sparkSession)
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    materialized = materialize(
        nested.withColumn("serial", monotonically_increasing_id())
    )
    row = col("row")
    ordered, count = with_global_position(
        materialized, row["length"].desc(), *(row[key] for key in keys), "serial"
    )
    with_group = ordered.selectExpr(
        "row",
        "position",
        f"position % {max(math.ceil(count / group_size), 1)} AS `group`",
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        bin_indices, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": group["position"].take(bin_indices),
                "offset": offsets,
            }
        )

    schema = (
        StructType([with_group.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed = (
        with_group.withColumn("length", row["length"])
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Concatenate the ``ids`` of packed pieces per ``sequence_id``, and list their ``documents`` and ``lengths``."""
    parts = collect_list(struct("offset", col(key).alias("document"), "length", "ids"))
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(parts).alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.document AS documents",
            "parts.length AS lengths",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order. Return each piece's sequence, as the index of its first piece, and the offset within it."""
    if not ((lengths >= 1) & (lengths <= capacity.tokens)).all():
        raise ValueError(f"every piece must have from 1 to {capacity.tokens} tokens")
    lengths = lengths.astype(np.float64)
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2

    # Column n holds the remaining capacity of the sequence started by piece n, if it started one.
    remaining = np.zeros((3, len(lengths)))
    bin_indices = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :piece] >= demand[0])
        residual = remaining.take(candidates, axis=1) - demand[:, None]
        fits = (residual[1] >= 0) & (residual[2] >= 0)
        if fits.any():
            bin_indices[piece] = candidates[
                np.where(fits, weights @ residual**2, np.inf).argmin()
            ]
        else:
            remaining[:, piece] = limits
        offsets[piece] = capacity.tokens - remaining[0, bin_indices[piece]]
        remaining[:, bin_indices[piece]] -= demand
    return bin_indices, offsets
