"""Shared streaming job components: a checkpoint, a micro-batch handler and an output table."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.stored_tables import AppendLog, KeyedTable
from shelfcast.sources.text_files import UNLIMITED_FILE_AGE_OPTIONS

# State that never expires outgrows the heap, so use RocksDB unless the session overrides it.
# With changelog checkpointing, each micro-batch uploads only its state changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of `updates` to `table` using `on_batch`."""

    updates: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    output: Folder
    table: KeyedTable | AppendLog

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", (self.output / "checkpoint").path)
            .foreachBatch(self._apply)
        )
        with _temporary_defaults(self.output.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.on_batch(batch_df, batch_id)


def build_upsert_job(updates: DataFrame, keys: list[str], output: Folder) -> StreamJob:
    """Build a job that upserts the results of a streaming aggregation into a table."""
    table = KeyedTable(output / "table", keys)
    return StreamJob(updates, lambda batch_df, _: table.upsert(batch_df), output, table)


def read_landing_stream(landing: Folder, schema: StructType | str) -> DataFrame:
    """Read Parquet files from `landing` and its subfolders as a stream."""
    reader = landing.spark.readStream.schema(schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(landing.path, recursiveFileLookup=True)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on startup."""
    with _settings_lock, ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield
