"""Archived extracts, stored as ORC under ``<root>/yyyy/MM/dd/<table>.orc``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.operators.rows import union_by_name
from varve.sources.folders import Folder


class DatedArchive:
    """A date-partitioned archive of one table. The schema is explicit, never inferred."""

    def __init__(
        self, spark: SparkSession, root: str, table: str, schema: StructType | str
    ):
        self.root = Folder(spark, root)
        self.table = table
        self.schema = schema

    def write(self, df: DataFrame, date_column: Column) -> None:
        """Archive ``df`` partitioned by ``date_column``. Fails if a date is already archived."""
        temp_dir = self.root.fresh("_incoming-")
        df.withColumn("dw_day", date_column.cast("date")).write.partitionBy(
            "dw_day"
        ).orc(temp_dir.path)
        for partition_name in temp_dir.names():
            (temp_dir / partition_name).move_to(
                self._folder(date.fromisoformat(partition_name.partition("=")[2]))
            )
        temp_dir.remove()

    def days(self) -> list[date]:
        """List the archived dates in ascending order."""
        return [
            date(int(year), int(month), int(day))
            for year in self.root.names()
            for month in (self.root / year).names()
            for day in (self.root / year / month).names()
            if (self.root / year / month / day / f"{self.table}.orc").exists()
        ]

    def read(self, partition_date: date) -> DataFrame:
        """Read a single date partition directly from its path, without scanning the others."""
        folder = self._folder(partition_date)
        if not folder.exists():
            raise FileNotFoundError(
                f"{self.table} has no archive for {partition_date}: {folder.path}"
            )
        return self.root.spark.read.schema(self.schema).orc(folder.path)

    def restore(self, days: Iterable[date], name: str) -> DataFrame:
        """Union the partitions for ``days``, adding the partition date as column ``name``."""
        partition_dfs = [
            self.read(day).select(F.lit(day).alias(name), "*") for day in days
        ]
        empty_df = self.root.spark.read.schema(self.schema).orc([])
        return union_by_name(
            partition_dfs
            or [empty_df.select(F.lit(None).cast("date").alias(name), "*")]
        )

    def _folder(self, partition_date: date) -> Folder:
        return (
            self.root
            / f"{partition_date.year:04d}/{partition_date:%m/%d}/{self.table}.orc"
        )
