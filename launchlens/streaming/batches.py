"""Shared streaming helpers for reading file sources and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from launchlens.runtime import log


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    # Files that arrive with an old modification time would otherwise be skipped.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    out_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing to ``<out_dir>/progress``.

    On restart, an unfinished batch is replayed with the same ID, so ``process_batch`` must be idempotent.
    With an ``interval`` such as '5 minutes' the query runs indefinitely; otherwise it stops once it has caught up.
    Spark can't prune columns through ``foreachBatch``, so select the required ones from the stream beforehand.
    """

    def process_and_log(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        log.info("Batch %d is stored in %s", batch_id, out_dir)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_and_log)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{out_dir}/progress").start()
