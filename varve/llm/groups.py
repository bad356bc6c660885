"""Skew-resistant joins and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.sources.scratch import MaterializedRows

SALTS = 1_024
MAX_BROADCAST_ROWS = 1_000_000

_LANE_ROWS = 1_000_000
_FEWEST_LANES = 64


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` into a ``salt`` column that spreads each group's rows across buckets."""
    return F.pmod(F.xxhash64(*columns), SALTS).cast("int").alias("salt")


def collect_salts() -> Column:
    """Collect a group's distinct salts (at most ``SALTS``) into ``salts`` for ``explode_salts``."""
    return F.collect_set("salt").alias("salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each group once per collected salt, for a salted join back to its rows."""
    return groups_df.withColumn("salt", F.explode("salts")).drop("salts")


def broadcast_if_small(keys: MaterializedRows) -> DataFrame:
    """Add a broadcast hint for up to ``MAX_BROADCAST_ROWS`` rows. Assumes the rows are narrow."""
    return F.broadcast(keys.rows) if keys.count <= MAX_BROADCAST_ROWS else keys.rows


def with_position(
    rows: DataFrame,
    row_count: int,
    group_keys: Sequence[str],
    order: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``position``, the sum of ``weight`` (default 1) over the preceding rows in each group.

    Rows are bucketed by the hash of ``order`` (the ``lane`` column) and sorted only within each
    bucket. Prefix sums of the bucket totals give each bucket's offset. The resulting order is
    pseudorandom but deterministic, and no task has to process a whole group. ``rows`` is evaluated
    twice, and its ``group_keys`` must not be null.
    """
    weight = F.lit(1) if weight is None else weight
    num_buckets = max(_FEWEST_LANES, row_count // _LANE_ROWS)
    bucketed_df = rows.withColumn("lane", F.pmod(F.xxhash64(*order), num_buckets))

    def sum_preceding(value: Column | str, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    totals_df = bucketed_df.groupBy(*group_keys, "lane").agg(
        F.sum(weight).alias("total")
    )
    base_offset = sum_preceding(
        "total", Window.partitionBy(*group_keys).orderBy("lane")
    )
    joined_df = bucketed_df.join(
        totals_df.select(*group_keys, "lane", base_offset.alias("base")),
        [*group_keys, "lane"],
    )
    local_offset = sum_preceding(
        weight, Window.partitionBy(*group_keys, "lane").orderBy(*order)
    )
    return joined_df.withColumn("position", F.col("base") + local_offset).drop(
        "lane", "base"
    )
