"""Shared streaming components: a landing folder source and a base job with checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import exists, make_folder
from tillworks.sources.warehouse import Warehouse

# Keep state that grows with the data in RocksDB on executor disks, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Two state partitions are enough for a few hundred groups, and each partition writes a file per micro-batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest file first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming jobs that update a warehouse dataset with exactly-once semantics."""

    name: str
    # Session config overrides applied when the query starts.
    settings: Mapping[str, str] = {}

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = warehouse.path(self.name)
        self._progress_folder = warehouse.path("stream_progress", self.name)

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        `every` is the trigger interval, such as '1 minute'. Without it, the query processes available data and stops.
        `partitions` overrides the session's shuffle partitions; the state partition count is fixed on the first run.
        """
        make_folder(self.spark, self.folder)
        writer = self.writer(stream)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with _override_session_settings(
            self.spark, {**shuffle_settings, **self.settings}
        ):
            return writer.start(checkpointLocation=self._progress_folder)

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()

    def has_progress(self) -> bool:
        """Return whether the job has a checkpoint directory in this warehouse."""
        return exists(self.spark, self._progress_folder)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink. The sink must be idempotent, as the last batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
