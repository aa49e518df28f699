"""Shared helpers for managing a streaming query, its checkpoint and its output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flatbed.sinks.incremental import BatchTable


@dataclass(frozen=True)
class StreamJob:
    #: Configured except for the trigger. Can be started any number of times.
    writer: DataStreamWriter
    #: Returns the current contents of the job's output table.
    read: Callable[[], DataFrame]

    @classmethod
    def in_folder(
        cls, folder: str, writer: DataStreamWriter, read: Callable[[], DataFrame]
    ) -> StreamJob:
        return cls(writer.option("checkpointLocation", f"{folder}/checkpoint"), read)

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, then stop and return the output table."""
        run_stream(self.writer)
        return self.read()


def run_stream(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Run a stream from its checkpoint, triggering at ``interval`` or, if None, until caught up."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer.trigger(**trigger).start().awaitTermination()


def merging_job(
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    folder: str,
    output_mode: str = "append",
) -> StreamJob:
    """Merge each batch of ``df`` into a keyed table; see :class:`BatchTable` for ``merge``."""
    table = BatchTable(df.sparkSession, f"{folder}/table", df.schema, merge)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(batch_df, batch_id):
            # Force evaluation, since streaming state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(merge_batch)
    return StreamJob.in_folder(folder, writer, table.read)
