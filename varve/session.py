"""Helpers for SparkSession setup, concurrent actions and small control tables."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONTROL_ROWS = 100_000
MAX_PARALLEL_ACTIONS = 8

# Performance tuning only; these settings do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for warehouse loads. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("varve").config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` in a thread pool, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_control_rows(df: DataFrame) -> list[Row]:
    """Collect a control table (e.g. the batch list), raising if it exceeds ``MAX_CONTROL_ROWS``."""
    rows = df.limit(MAX_CONTROL_ROWS + 1).collect()
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"a control table may have at most {MAX_CONTROL_ROWS} rows")
    return rows


def create_control_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
