"""Streaming file sources and exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillhouse.schemas import BRONZE_SCHEMAS
from tillhouse.sources import files
from tillhouse.sources.versions import VersionedTable


@dataclass(frozen=True)
class Inbox:
    """An append-only directory for incoming bronze rows."""

    spark: SparkSession
    path: str

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append rows atomically so that no micro-batch reads a partially written delivery."""
        delivery_id = uuid4().hex
        df.select(*BRONZE_SCHEMAS[table].names).write.parquet(
            f"{self.path}/_arriving/{delivery_id}"
        )
        files.move(
            self.spark,
            f"{self.path}/_arriving/{delivery_id}",
            f"{self.path}/{table}/{delivery_id}",
        )

    def stream(self, table: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream. A batch size limit may split a delivery, which is only safe for running totals."""
        return (
            create_file_stream_reader(self.spark, max_batch_bytes)
            .schema(BRONZE_SCHEMAS[table])
            .parquet(f"{self.path}/{table}/*")
        )


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads all new files, in one micro-batch or several of about `max_batch_bytes`."""
    # By default Spark ignores files modified over a week ago.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def write_stream_to_table(
    table: VersionedTable,
    stream_df: DataFrame,
    publish: Callable[[DataFrame, int], object] | None = None,
    output_mode: str = "append",
) -> None:
    """Write each micro-batch as the table version matching its batch ID, using `publish` or `table.publish` by default.

    Writes are idempotent: a batch replayed after a crash is skipped if its version is already committed. The
    checkpoint is stored in the table directory so that the two are always moved or deleted together.
    """
    checkpoint_path = f"{table.path}/_checkpoint"
    if table.versions() and not files.exists(table.spark, checkpoint_path):
        raise ValueError(
            f"{table.path} has versions that no stream wrote, so batches would be taken as done"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_version():
            (publish or table.publish)(batch_df, batch_id)
        else:
            # A stateful query only commits its state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_path,
    )
