"""Start a streaming query and await its termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyway.sources.folders import HadoopDirectory


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. A larger backlog is split across batches.
        interval: Processing-time trigger interval, such as '5 minutes'. If set, the query keeps polling
            for files. By default it stops once it has consumed the available input.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of `stream_df`, resuming from `checkpoint_dir`.

    An interrupted batch is replayed on restart, so `process_batch` must be idempotent. If no input
    has ever arrived, it is called with an empty batch so that readers find empty output tables.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    spark = stream_df.sparkSession
    if not HadoopDirectory(spark, checkpoint_dir).glob("commits/[0-9]*"):
        process_batch(spark.createDataFrame([], stream_df.schema), 0)
