"""Partition a large extract into batches that are loaded sequentially."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from varve.sources.folders import create_work_folder

_LABEL_COLUMN = "dw_label"


class LandingZone:
    """A staging area partitioned by label, written in a single pass without a shuffle.

    Parquet scans cannot push down ``timestamp_ntz`` predicates, so filtering an extract per batch
    would require a full scan each time. After staging, each load reads only its own partition.
    """

    def __init__(self, rows: DataFrame, partition_expr: Column):
        self._schema = rows.schema
        self._folder = create_work_folder(rows.sparkSession, "landing")
        rows.withColumn(_LABEL_COLUMN, partition_expr).write.partitionBy(
            _LABEL_COLUMN
        ).parquet(self._folder.path)
        self._names = {
            unquote(name.partition("=")[2]): name for name in self._folder.names()
        }

    @property
    def labels(self) -> list[str]:
        """The labels of the non-empty partitions."""
        return list(self._names)

    def read(self, label: str) -> DataFrame:
        """Read the partition for ``label``, or return an empty DataFrame if there is none."""
        paths = (
            [(self._folder / self._names[label]).path] if label in self._names else []
        )
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def discard(self) -> None:
        """Delete the staged files. Call this after every batch has been loaded."""
        self._folder.remove()
