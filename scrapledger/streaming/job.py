"""Shared sources, checkpointing and execution logic for the streaming jobs."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrapledger.operators.arrivals import split_by_arrival_time
from scrapledger.plans.retention import free_replaced_rows
from scrapledger.session import cached, changed_settings, scratch_space, work_folder
from scrapledger.sources import folders
from scrapledger.sources.inputs import SCHEMAS
from scrapledger.sources.tables import GroupedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    df: DataFrame, table_name: str, arrival_col: str, n_batches: int = 3
) -> DataFrame:
    """Replay all rows of an input table unchanged, as a stream batched by arrival time."""
    spark = df.sparkSession
    staging_dir = work_folder(spark, f"{table_name}-replay")
    for batch_df in split_by_arrival_time(df, arrival_col, n_batches).values() or [df]:
        batch_df.write.mode("append").parquet(staging_dir)
    n_files = sum(
        name.endswith(".parquet") for name in folders.entry_names(spark, staging_dir)
    )
    return read_input_stream(
        spark, staging_dir, table_name, math.ceil(n_files / n_batches)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one folder.

    Spark retries an unfinished micro-batch on restart. Table writes are idempotent per batch, so
    no rows are lost or duplicated. Jobs use no watermark because late data must not be dropped.

    A batch only appends files. Every ``compact_every`` batches, grouped tables are first compacted
    to remove superseded rows. The obsolete files are deleted only if this job created them.
    """

    input_table = "totals_pulls"
    keeps_state = False
    compact_every = 64

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream to write; with ``keeps_state``, each batch holds the updated groups."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. '5 minutes'), or else ``availableNow``.

        ``state_partitions`` is fixed on the first start and defaults to the session's shuffle
        partition count. Every batch commits every state partition, so one per core is enough.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.foreachBatch(self._run_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # Without a watermark, state is never evicted and would outgrow the default on-heap store.
        settings = {
            _STATE_STORE: self.spark.conf.get(_STATE_STORE, _ROCKSDB_STATE_STORE)
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        with _START_LOCK, changed_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.compact_every == 0:
            for table in vars(self).values():
                if isinstance(table, GroupedTable):
                    table.compact()
                    free_replaced_rows(table)
        with scratch_space(self.spark):
            (self._advance_and_store if self.keeps_state else self.store)(
                batch_df, batch_id
            )

    def _advance_and_store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation to update the state store, since a retried batch may skip its writes.
            batch_df.count()
            self.store(batch_df, batch_id)
