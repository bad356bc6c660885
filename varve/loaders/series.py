"""Split a multi-batch extract into individual batches."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from varve.functions.times import format_timestamp_seconds
from varve.loaders.base import Batch
from varve.operators.batches import BatchSeries
from varve.sources.landing import LandingZone
from varve.spec import TableSpec


@contextmanager
def landed_batches(
    extract: DataFrame, series: BatchSeries, spec: TableSpec
) -> Iterator[list[Batch]]:
    """Split ``extract`` into the batches of ``series``, reading it only once.

    Only the columns required to load ``spec`` are retained.
    """
    required_cols = {*spec.source_columns, "batch_at", "dw_reject_reason"}
    pruned_df = extract.drop(
        *[name for name in extract.columns if name not in required_cols]
    )
    landing = LandingZone(
        pruned_df.filter(series.holds()), format_timestamp_seconds("batch_at")
    )
    try:
        yield [
            Batch(landing.read(str(context.effective_at)), context)
            for context in series
        ]
    finally:
        landing.discard()
