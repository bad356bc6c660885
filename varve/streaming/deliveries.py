"""Read files as a stream and load each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from varve.context import LoadContext, LoadType
from varve.sources.folders import Folder, create_work_folder
from varve.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_delivery: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_delivery
    )
    return reader.parquet(path)


@contextmanager
def replayed(
    table: Folder, schema: StructType | str, deliveries: int
) -> Iterator[DataFrame]:
    """Replay a Parquet table as a stream of approximately ``deliveries`` micro-batches.

    A table with enough files is streamed in place. Otherwise its rows are first copied, unchanged,
    into enough temporary files, which are deleted when the context exits.
    """

    def count_data_files(folder: Folder) -> int:
        return sum(name.endswith(".parquet") for name in folder.names())

    def read_stream(folder: Folder) -> DataFrame:
        return read_file_stream(
            table.spark,
            folder.path,
            schema,
            ceil(count_data_files(folder) / deliveries),
        )

    if count_data_files(table) > deliveries:
        yield read_stream(table)
        return
    df = table.spark.read.schema(schema).parquet(table.path)
    staging_folder = create_work_folder(table.spark, "inbox")
    df.write.option("maxRecordsPerFile", ceil(df.count() / deliveries)).parquet(
        staging_folder.path
    )
    try:
        yield read_stream(staging_folder)
    finally:
        staging_folder.remove()


def start_streaming_load(
    stream_df: DataFrame,
    warehouse: Warehouse,
    package_name: str,
    load_fn: Callable[[DataFrame, LoadContext], object],
    **trigger,
) -> StreamingQuery:
    """Call ``load_fn`` per micro-batch. Without a ``trigger``, process available data and stop.

    Each load session is named after its batch ID. Spark retries an interrupted micro-batch with
    the same ID, and loaders skip any tables already published for it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_fn(
            batch_df, LoadContext(f"delivery-{batch_id}", package_name, LoadType.DELTA)
        )

    checkpoint_folder = warehouse.root / "streams" / package_name
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_folder.path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
