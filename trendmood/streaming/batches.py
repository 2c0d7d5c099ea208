"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendmood.sources import folders
from trendmood.sources.upsert_table import UpsertTable
from trendmood.workspace import scratch_scope


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the streaming query id for ``batch_df``. It is stored in the checkpoint and stable across restarts."""
    return str(
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    )


def drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, because Spark commits a batch's state only when it is consumed."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with trigger interval ``every_seconds``. If None, it processes the available input and stops."""

    name: str
    output: str
    every_seconds: int | None
    mode: str = "append"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Idempotent writes rely on batch ids, which are only meaningful within a single checkpoint.
        other_jobs = set(
            folders.list_partition_values(
                stream_df.sparkSession, self.output, "checkpoint"
            )
        ) - {self.name}
        if other_jobs:
            raise ValueError(
                f"{self.output} belongs to the job {other_jobs.pop()}; give each job a folder of its own."
            )
        writer = stream_df.writeStream.outputMode(self.mode)
        writer = writer.option(
            "checkpointLocation", f"{self.output}/checkpoint={self.name}"
        )
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        return self.writer(stream_df).foreachBatch(process_with_cleanup).start()

    def upsert(
        self,
        stream_df: DataFrame,
        table: UpsertTable,
        transform_batch: Callable[[DataFrame, int], DataFrame],
    ) -> StreamingQuery:
        """Upsert the result of ``transform_batch`` for each micro-batch into ``table``, exactly once."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch():
                table.upsert(transform_batch(batch_df, batch_id), batch_id)
            else:
                drain_batch(batch_df)

        return self.for_each_batch(stream_df, upsert_batch)
