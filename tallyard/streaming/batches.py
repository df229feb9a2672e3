"""Micro-batch processing of a stream with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyard.runtime import create_literal_df
from tallyard.sources.folders import list_folder


def drain(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
) -> None:
    """Pass all available input to `process_batch` in micro-batches, then stop.

    Spark records committed batches in `checkpoint_dir`, so the next call resumes from there. An
    interrupted batch is replayed, so `process_batch` must be idempotent. If no input has ever
    arrived, one empty batch is processed so that the job's output tables exist.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not list_folder(stream_df.sparkSession, f"{checkpoint_dir}/commits"):
        process_batch(
            create_literal_df(stream_df.sparkSession, [], stream_df.schema.toDDL())
        )
