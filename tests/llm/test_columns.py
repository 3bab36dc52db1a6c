from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from recoup.llm.columns import (
    BATCH_BYTES_CONF,
    SLICE_SIZE,
    limit_arrow_batch_size,
    iter_slices,
)

TEXT_BYTES = 100_000


def get_max_batch_size(session) -> int:
    def batch_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.repeat(batch.nbytes, len(batch))

    texts_df = session.range(200, numPartitions=1).selectExpr(
        f"lpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    return (
        texts_df.select(arrow_udf(batch_sizes, "long")("text").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )


def test_limits_arrow_batches_to_about_slice_size(spark):
    session = spark.newSession()
    assert get_max_batch_size(session) > 4 * SLICE_SIZE
    limit_arrow_batch_size(session)
    assert get_max_batch_size(session) <= SLICE_SIZE + 2 * TEXT_BYTES


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "16m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "16m"


def test_iter_slices_preserves_order_without_splitting_values():
    values = ["ab", None, "cdefghij", "", "k", "lm"]
    assert [chunk.to_pylist() for chunk in iter_slices(pa.array(values), 4)] == [
        ["ab", None, "cdefghij"],
        ["", "k", "lm"],
    ]
    assert list(iter_slices(pa.array([], pa.string()))) == []
