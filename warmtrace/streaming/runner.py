"""Shared streaming infrastructure: the file source, state store configuration, and job start and resume logic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrace.operators.columns import nans_to_nulls
from warmtrace.scratch import scratch_folder, scratch_scope
from warmtrace.session import default_settings
from warmtrace.sources.keyed import KeyedTable
from warmtrace.sources.schemas import INPUT_SCHEMAS

# Maximum files per micro-batch, which bounds the work per task or retry when processing a backlog.
FILES_PER_BATCH = 1000

# Use RocksDB because deduplication state holds every id seen, which is too large for the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of the given input table."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return nans_to_nulls(reader.schema(INPUT_SCHEMAS[table_name]).parquet(folder))


@dataclass(frozen=True)
class StreamingJob:
    """A stream of ``changes`` and the function that applies each micro-batch to the target ``table``.

    Spark replays the unfinished batch on restart, so ``apply`` must be idempotent. Its scratch tables are deleted
    when it returns. No job has a watermark: revisions and readings may be years late, and none may be dropped.
    State therefore grows with the data, and is kept on disk unless the session configures another state store.
    """

    changes: DataFrame
    apply: Callable[[DataFrame, int], None]
    table: KeyedTable
    folder: str

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        spark = self.changes.sparkSession

        def stage_and_apply(batch: DataFrame, batch_id: int) -> None:
            # The batch is read several times, so stage it to avoid recomputation and give joins size statistics.
            # Read it back in the caller's session, because a stateful stream's session has AQE disabled.
            with scratch_scope():
                staging_path = f"{scratch_folder(spark, 'batch')}/rows"
                batch.write.parquet(staging_path)
                self.apply(
                    spark.read.schema(batch.schema).parquet(staging_path), batch_id
                )

        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            stage_and_apply
        )
        with default_settings(spark, STATE_STORE_CONF):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the target table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def build_upsert_job(
    aggregates: DataFrame, key_cols: list[str], folder: str
) -> StreamingJob:
    """Build a job that upserts the changed rows of a streaming aggregation into a table."""
    table = KeyedTable.like(aggregates, f"{folder}/table", key_cols)
    return StreamingJob(
        aggregates, lambda batch, _: table.replace(batch), table, folder
    )
