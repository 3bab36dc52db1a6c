"""Helpers for text columns and for Arrow UDFs that process their input in bounded slices."""

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text bytes or list elements per slice. A slice can exceed this by at most one value.
SLICE_SIZE = 2 << 20

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])

# ``malloc_trim`` is only available in glibc.
MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
)


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def scratch_name(hint: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{hint}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    name = scratch_name("fields")
    packed = df.withColumn(name, struct)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def apply_arrow_udf(
    input_col: Column, schema_ddl: str, func: Callable[[pa.Array], Sequence]
) -> Column:
    """Apply ``func`` to slices of ``input_col`` as an Arrow UDF and return a struct column.

    ``func`` returns one array per field in ``schema_ddl``. Only ``input_col`` is sent to Python; the rest of the row
    stays in the JVM.
    """
    add_package_to_worker_path(spark := SparkSession.active())
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                arrays = zip(func(values), arrow_fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(array, f.type) for array, f in arrays],
                    fields=arrow_fields,
                )
        release_memory()

    # The UDF is deterministic. It is marked nondeterministic only to stop Spark from evaluating it again for a filter.
    return arrow_udf(process_batches, schema).asNondeterministic()(input_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_SIZE`` bytes, unless the session already sets a limit.

    A batch is held simultaneously in the JVM's Arrow buffer, its socket buffer and the Python worker, and its rows are
    also queued on the heap. By default a single batch can be most of a partition.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, SLICE_SIZE)


def release_memory() -> None:
    """Return freed memory to the operating system at the end of a task.

    An executor keeps several Python workers alive, and each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if MALLOC_TRIM:
        MALLOC_TRIM(0)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` text bytes or list elements, without splitting any value.

    Struct arrays are measured by their first field.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
    )
    lengths = length_fn(payload).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:stop]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's root directory to the ``PYTHONPATH`` of Python workers.

    This is sufficient on a single machine. On a cluster, ship the package with ``--py-files`` or install it there.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_ROOT])
