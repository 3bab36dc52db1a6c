"""Shared streaming job infrastructure: feed reading, checkpointing and idempotent micro-batch processing."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.batches import KeyedTable
from recoup.sources.schemas import SOURCE_TABLES, to_ddl
from recoup.sources.warehouse import Source, Warehouse


def read_feed(
    spark: SparkSession, table_name: str, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream a source table's Parquet files from ``folder`` using its declared schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[table_name]))
    # Raise maxFileAge because by default Spark skips files much older than the newest one it has seen.
    return reader.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for a streaming job that owns ``folder``. The tables and checkpoint there must be kept together.

    ``source`` provides the static tables for jobs that need lookups.
    """

    # The source tables that the job reads as streams, in the order ``start`` expects them.
    feeds: tuple[str, ...]
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.source = source
        self.settings = settings

    @property
    def static(self) -> Warehouse:
        """The static tables, refreshed on each access."""
        if self.source is None:
            raise ValueError(
                f"{type(self).__name__} needs a source for its static tables"
            )
        return Warehouse.open(self.spark, self.source).reopened()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query from its checkpoint.

        ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query stops once it has caught up.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(f"batch-{batch_id}", batch_df)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, name: str, batch_df: DataFrame) -> None:
        """Write one micro-batch. After a restart, Spark may replay the same batch under the same name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""


class AggregateJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch of changed aggregates."""
        return batch_df

    def apply(self, name: str, batch_df: DataFrame) -> None:
        """Upsert the batch, even on a replay.

        Spark must execute the batch to commit its state. Replays are safe because it holds totals rather than deltas.
        """
        self.table.apply(f"{name}.{uuid.uuid4().hex[:8]}", self.changes(batch_df))

    def read(self) -> DataFrame:
        """Return the current stored result."""
        return self.table.read()
