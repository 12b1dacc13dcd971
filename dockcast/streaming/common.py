"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch under ``path/batch_id=<id>``, replacing what an earlier attempt
    of the same batch wrote there. With ``partition_by``, each partition of the batch is one
    file, or a few if it is large."""
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(f"{path}/batch_id={batch_id}")


def run(writer: DataStreamWriter, checkpoint: str, trigger_once: bool, interval: str = "1 minute"):
    """Starts a stream with its checkpoint; with ``trigger_once`` waits until all available
    input is processed and returns the stopped query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()
