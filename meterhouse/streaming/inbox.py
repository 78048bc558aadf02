"""Stream files from an inbox folder and process the available data in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.operators.lineage import temporary_checkpoints
from meterhouse.session import clone_session
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import get_input_schema


def with_state_partitions(inbox: Folder, state_partitions: int) -> Folder:
    """Return the inbox bound to a session with the given number of state store partitions.

    The partition count is fixed when a stream first starts.
    """
    return Folder(
        clone_session(
            inbox.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        ),
        inbox.path,
    )


def read_inbox_stream(inbox: Folder, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from `<inbox>/<table_name>`, using the table's declared schema."""
    source_folder = inbox / table_name
    source_folder.create()
    # By default, Spark ignores files modified more than a week before the newest file it has read.
    reader = inbox.spark.readStream.schema(get_input_schema(table_name)).option(
        "maxFileAge", "100000d"
    )
    return reader.parquet(source_folder.path, recursiveFileLookup=True)


def drain(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_folder: Folder,
) -> None:
    """Call `on_batch` with each micro-batch of new or updated rows until all available files are processed.

    `checkpoint_folder` tracks processed files and any aggregation state. An incomplete batch is retried
    on restart with the same rows and batch ID, so `on_batch` must be idempotent.
    Any DataFrame checkpoints it creates are released after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(stream.sparkSession):
            on_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", checkpoint_folder.path
    ).start().awaitTermination()


def get_checkpoint_folder(warehouse: Folder, stream_name: str) -> Folder:
    """Return the checkpoint location for a stream that writes to the warehouse."""
    return warehouse / "stream_progress" / stream_name
