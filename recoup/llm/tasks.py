"""Helpers for mapping over a partition's Arrow batches and staging intermediate tables with large binary values."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from recoup.llm.columns import (
    limit_arrow_batch_size,
    release_memory,
    add_package_to_worker_path,
)
from recoup.runtime import output_folder
from recoup.sources.files import escape_glob

Batches = Iterator[pa.RecordBatch]

# Limit row groups by bytes: writers buffer a full row group and readers may decode it at once, even with few rows.
ROW_GROUP_BYTES = 8 << 20


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the batch size and skipping empty batches."""
    add_package_to_worker_path(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(filter(len, batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    folder = output_folder(spark := df.sparkSession)
    parquet_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.max": 100,
    }
    df.write.options(**parquet_options).parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
