"""Streaming file sources and exactly-once micro-batch writes to versioned tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltery.schemas import Source
from smeltery.sources.landing import as_records
from smeltery.tables.folders import Folder
from smeltery.tables.lake import Lake
from smeltery.tables.versioned import Progress, VersionedTable


def read_parquet_stream(
    spark: SparkSession, folder: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's records from the Parquet files in a folder and its subfolders.

    The streaming jobs accept either these records or CSV records from ``CsvLanding.stream``.
    """
    reader = spark.readStream.schema(source.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return as_records(reader.parquet(folder))


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a stream. Spark may replay the last batch after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> Progress:
        """The progress marker to commit with every write of this batch."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return whether the table has not yet committed this batch."""
        committed_batch_id = table.progress(self.stream_id)
        return committed_batch_id is None or committed_batch_id < self.number


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the named stream, resuming from its checkpoint in the lake if there is one.

    ``interval`` is the trigger interval, such as ``"1 minute"``. If omitted, the stream processes
    all available data and then stops.
    """
    checkpoint = Folder(lake.spark, f"{lake.root}/checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, so they are only unique together with the query id.
        write_batch(
            MicroBatch(
                batch_df, json.loads(checkpoint.read_text("metadata"))["id"], batch_id
            )
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
