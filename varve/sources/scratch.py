"""Materialize intermediate results on shared storage.

Materializing a result truncates its lineage in a way that survives executor loss, and gives the
optimizer accurate size statistics.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from varve.functions.names import quoted
from varve.sources.folders import OwnFolder, create_work_folder


@dataclass(frozen=True)
class MaterializedRows:
    """A materialized DataFrame and the metrics collected while writing it.

    As a context manager, it returns the DataFrame and deletes the backing files on exit.
    """

    rows: DataFrame
    figures: dict
    folder: OwnFolder

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.figures["count"]

    def discard(self) -> None:
        """Delete the backing files. Call this once ``rows`` is no longer needed."""
        self.folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *error) -> None:
        self.discard()


def observe_metrics(
    rows: DataFrame, /, **figures: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed without an extra scan.

    Attach them after the last shuffle: Spark counts the tasks of a job's final stage exactly
    once, but may double-count an earlier stage when it is retried.
    """
    observation = Observation()
    metric_columns = [
        F.expr(f"{expr} AS {quoted(name)}") for name, expr in figures.items()
    ]
    return rows.observe(observation, *metric_columns), observation


def store(rows: DataFrame, /, **figures: str) -> MaterializedRows:
    """Materialize ``rows`` in the shared work folder, collecting the metrics in ``figures``."""
    spark = rows.sparkSession
    folder = create_work_folder(spark, "scratch")
    observed_df, observation = observe_metrics(rows, count="count(*)", **figures)
    observed_df.write.parquet(folder.path)
    return MaterializedRows(
        spark.read.schema(rows.schema).parquet(folder.path), observation.get, folder
    )
