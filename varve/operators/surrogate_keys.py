"""64-bit surrogate key generation without a global sort. Like identity columns, keys have gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import instant
from varve.session import collect_control_rows

NUM_BUCKETS = 32_768


def deterministic_key(
    keys: Sequence[str], offset: Column | int, *group_cols: str
) -> Column:
    """Return a surrogate key above ``offset`` that depends only on the set of distinct ``keys``.

    Rows are hashed into buckets and ranked within each one, and the buckets are interleaved. With
    ``group_cols``, each group is numbered independently.
    """
    bucket = _hash_bucket(keys)
    rank = F.row_number().over(Window.partitionBy(*group_cols, bucket).orderBy(*keys))
    return (rank.cast("bigint") - 1) * NUM_BUCKETS + bucket + 1 + offset


def batch_ordered_key(df: DataFrame, keys: Sequence[str], batch_col: str) -> Column:
    """Return a deterministic surrogate key for any subset of ``df``, ordered by ``batch_col``.

    Each batch's keys exceed those of all earlier batches. The lowest possible key is 1.
    """
    bucket_counts = df.groupBy(batch_col, _hash_bucket(keys).alias("lane")).count()
    batch_stats = sorted(
        collect_control_rows(
            bucket_counts.groupBy(batch_col).agg(F.min("lane"), F.max("count"))
        )
    )
    if not batch_stats:
        return F.lit(None).cast("bigint")

    # Reserve a key range for each batch based on the size of its largest bucket.
    offset_entries, offset = [], -batch_stats[0][1]
    for batch_at, _, max_bucket_size in batch_stats:
        offset_entries += [instant(batch_at), F.lit(offset).cast("bigint")]
        offset += max_bucket_size * NUM_BUCKETS
    return deterministic_key(
        keys, F.create_map(offset_entries)[F.col(batch_col)], batch_col
    )


def assign_keys_by_arrival(
    df: DataFrame, keys: Sequence[str], batch_col: str, output_col: str
) -> DataFrame:
    """Return each distinct key's first batch time and a ``batch_ordered_key`` in ``output_col``."""
    first_seen_df = df.groupBy(*keys).agg(F.min(batch_col).alias(batch_col))
    return first_seen_df.withColumn(output_col, batch_ordered_key(df, keys, batch_col))


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), NUM_BUCKETS)
