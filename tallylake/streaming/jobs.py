"""Base classes for streaming jobs that read a landing zone, checkpoint, and maintain a table."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylake import storage
from tallylake.operators.frames import create_empty_df
from tallylake.operators.sizing import get_shuffle_partitions
from tallylake.session import settings
from tallylake.sinks.bucketed_table import BucketedTable
from tallylake.sinks.files import replace_table
from tallylake.sinks.revised_table import DoubleBufferedTable

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LandingZone:
    """A directory that complete files are moved into. ``options`` go to Spark's file source."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


class StreamJob(ABC):
    """A job that reads a ``LandingZone`` and stores its checkpoint and table under ``folder``."""

    input_schema: str
    table_schema: str
    stream_settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, landing: LandingZone, folder: str):
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.table_path = f"{folder}/table"

    def arriving(self) -> DataFrame:
        """Read the landing zone as a streaming DataFrame."""
        reader = self.spark.readStream.format(self.landing.format).schema(
            self.input_schema
        )
        return reader.options(**self.landing.options).load(self.landing.path)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the job's streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last processed micro-batch."""

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Trigger every ``interval`` or, if it is omitted, process the available files and stop.

        ``partitions`` overrides the session's shuffle partitions for this stream. It also sets the
        number of state store partitions, which cannot change after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {}
        with settings(self.spark, self.stream_settings | shuffle_conf):
            writer = self.writer().option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            return writer.trigger(**trigger).start()

    def catch_up(self, partitions: int | None = None) -> None:
        """Process the files that have landed since the job last ran."""
        self.start(partitions=partitions).awaitTermination()


class AppendJob(StreamJob):
    """A job with an append-only output table."""

    def append(self, stream_df: DataFrame) -> DataStreamWriter:
        """Append a stream through Spark's file sink, whose metadata log hides uncommitted files."""
        return stream_df.writeStream.format("parquet").option("path", self.table_path)

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, so that a replay overwrites it idempotently."""
        replace_table(batch_df, f"{self.table_path}/batch={batch_id}")

    def read(self) -> DataFrame:
        if not storage.has_table(self.spark, self.table_path):
            return create_empty_df(self.spark, self.table_schema)
        return (
            self.spark.read.schema(self.table_schema)
            .parquet(self.table_path)
            .drop("batch")
        )


class UpsertJob(StreamJob):
    """A job whose micro-batches update existing rows.

    Each batch is planned as a static DataFrame, so its joins are salted for its own hot keys.
    """

    @property
    def table(self) -> DoubleBufferedTable:
        return DoubleBufferedTable(self.spark, self.table_path, self.table_schema)

    def buckets(
        self, bucket_key: str, batch_df: DataFrame | None = None
    ) -> BucketedTable:
        """Return the bucketed table for unbounded state, using the ``slots`` saved with ``table``.

        The bucket count is the number of shuffle partitions of the first ``batch_df``.
        """
        empty_slots = [None] * (get_shuffle_partitions(batch_df) if batch_df else 1)
        slots = self.table.progress().get("slots", empty_slots)
        return BucketedTable(
            self.spark, f"{self.folder}/buckets", self.table_schema, bucket_key, slots
        )

    @abstractmethod
    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a new micro-batch into ``table`` and record its ``batch_id`` there."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Call ``revise`` unless the micro-batch has already been applied."""
        if not is_replay(self.table, batch_id):
            self.revise(batch_df, batch_id)

    def writer(self) -> DataStreamWriter:
        return self.arriving().writeStream.foreachBatch(self.apply_batch)

    def read(self) -> DataFrame:
        return self.table.read()


def is_replay(table: DoubleBufferedTable, batch_id: int) -> bool:
    """Return whether ``table`` already has this batch, e.g. after a crash before Spark's commit."""
    return batch_id <= table.progress().get("batch_id", -1)
