"""Structured Streaming plumbing shared by the incremental jobs.

Every job reads its table folder as a file stream with the declared schema,
runs with ``availableNow`` (drain what has arrived, then stop) and writes
through ``foreachBatch`` into an idempotent sink, with the query's progress
kept in a checkpoint folder under the shared work root.  Restarting with the
same checkpoint resumes after the last committed batch; a batch that was
running when the job stopped is replayed, and the sinks absorb the replay.

Queries that keep state forever (de-duplication without a watermark) should
run with the RocksDB state store provider on a cluster
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.schemas import TABLES


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """File stream over table ``name`` under ``root`` (a file or a folder of files).

    A batch takes up to ``max_files_per_trigger`` files; the rest follow in later batches.
    """
    path = f"{root.rstrip('/')}/{{{name}.parquet}}"
    return (spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def drain(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now through ``sink`` and wait for the query to stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
