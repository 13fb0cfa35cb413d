"""Starting file streams and running them until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablemove.sources import DDL


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files of ``table`` that arrive in ``folder``.

    The table may be one file, files such as ``<table>-001.parquet`` that are
    delivered one by one, or folders of part files with such names. Files are
    picked up in arrival order, ``max_files_per_trigger`` per micro-batch, with
    the table's declared schema.
    """
    return (
        spark.readStream.schema(DDL[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    )


def run_available(stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None],
                  name: str | None = None) -> None:
    """Process everything available now through ``handle_batch``, then stop.

    Restarting with the same checkpoint continues after the last committed
    batch; a batch that was handled but not committed is handled again, which
    the idempotent sinks absorb.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
