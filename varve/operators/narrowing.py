"""Pre-filter a large table to avoid a full shuffle when joining it with a small batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.skew import get_hot_key_threshold

MAX_BROADCAST_KEYS = 2_000_000


class BatchKeyFilter:
    """A broadcast semi-join that filters a table of ``table_row_count`` rows by a batch's keys.

    One 64-bit hash is broadcast per batch row, so the batch is counted first. Filtering is skipped
    if the batch exceeds ``MAX_BROADCAST_KEYS`` or half the table, or if the table fits in one task.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str], table_row_count: int):
        self.batch = batch
        self.keys = keys
        is_large = table_row_count >= get_hot_key_threshold(batch.sparkSession)
        self._filters = is_large and batch.count() <= min(
            MAX_BROADCAST_KEYS, table_row_count // 2
        )

    def narrow(self, target: DataFrame) -> DataFrame:
        """Return all target rows that match the batch's keys, possibly with false positives."""
        if not self._filters:
            return target
        cast_keys = [
            F.col(key).try_cast(target.schema[key].dataType) for key in self.keys
        ]
        key_hashes = F.broadcast(
            self.batch.select(F.xxhash64(*cast_keys).alias("_touched"))
        )
        return target.join(
            key_hashes, F.xxhash64(*self.keys) == F.col("_touched"), "left_semi"
        )
