"""Run streaming queries that write to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.scratch import short_lived_results
from millrace.session import local_settings, temporary_settings
from millrace.sources.folders import Folder
from millrace.sources.stored_table import ChangeId, StoredTable

# State is unbounded without a watermark, so use RocksDB to keep it on disk rather than on the heap.
# Explicit session settings override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and target table.

    On restart, Spark may replay the last batch with the same change ID. ``store`` must therefore
    either be idempotent or pass that ID to the tables it writes to.
    """

    updates: DataFrame
    store: Callable[[DataFrame, ChangeId], object]
    table: StoredTable
    location: str

    @classmethod
    def upserting(
        cls, updates: DataFrame, table: StoredTable, location: str
    ) -> "StreamJob":
        """Create a job that upserts the updated rows of a streaming aggregation."""
        # Don't skip replayed batches: Spark commits state only after the batch is consumed.
        return cls(updates, lambda batch_df, _: table.upsert(batch_df), table, location)

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        spark = self.updates.sparkSession
        checkpoint = Folder(spark, f"{self.location}/checkpoint")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but has a new query ID, so change IDs stay unique.
            change_id = ChangeId(checkpoint.read_json("metadata")["id"], batch_id)
            with short_lived_results():
                self.store(batch_df, change_id)

        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        defaults = _STATE_SETTINGS | local_settings(spark)
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        with temporary_settings(spark, settings):
            return writer.start(checkpointLocation=checkpoint.path)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the target table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()
