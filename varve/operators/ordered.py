"""Skew-tolerant window functions for groups that may be too large for one task.

Each hot key's group is range-partitioned into slices at sampled boundaries. The window function
runs on each slice separately, and one summary row per slice propagates results across slices.
Without hot keys, a single regular window is used.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.operators.skew import (
    FrequentKeys,
    broadcast_if_small,
    hot_keys,
    salt_bucket_count,
    join_on_key_hash,
)
from varve.sources.scratch import MaterializedRows, store


class Scan(ABC):
    """A window function that can be computed per slice and merged across a group."""

    def __init__(self, value: Column | str):
        self.value = column(value)

    @abstractmethod
    def over(self, value: Column, window: WindowSpec) -> Column:
        """Apply the function over the rows of a slice, or over a group's slice summaries."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate expression that summarizes a slice."""

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice results into the final value."""
        return F.coalesce(within_slice, across_slices)


class Lag(Scan):
    """The value from the previous row. The input value must never be null."""

    def over(self, value, window):
        return F.lag(value).over(window)

    def summary(self, sort_key):
        return F.max_by(self.value, sort_key)


class Lead(Scan):
    """The value from the next row. The input value must never be null."""

    def over(self, value, window):
        return F.lead(value).over(window)

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)


class PrecedingMax(Scan):
    """The maximum over all preceding rows."""

    def over(self, value, window):
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, sort_key):
        return F.max(self.value)

    def combine(self, within_slice, across_slices):
        return F.greatest(within_slice, across_slices)


class PrecedingSum(Scan):
    """The sum over all preceding rows, or 0 if there are none."""

    def over(self, value, window):
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_frame), F.lit(0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def combine(self, within_slice, across_slices):
        return within_slice + F.coalesce(across_slices, F.lit(0))


class GroupSum(Scan):
    """The sum over the whole group."""

    def over(self, value, window):
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(full_frame)

    def summary(self, sort_key):
        return F.sum(self.value)

    def combine(self, within_slice, across_slices):
        return F.coalesce(across_slices, within_slice)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must have no ties within a group.

    ``rows`` is sampled to detect hot keys unless they are passed as ``hot``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: FrequentKeys | None = None,
    ):
        self.keys = list(keys)
        self.order = list(dict.fromkeys(order))
        hot = hot_keys(rows, keys) if hot is None else hot
        self._cuts = self._sampled_cuts(rows, hot) if hot else None

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. ``rows`` may include columns added since initialization."""
        if self._cuts is None:
            return self._within(rows, self.keys, scans)

        sliced = store(self._sliced(rows)).rows
        slice_key = F.struct(*self.keys, "_slice")
        sort_key = F.struct(*self.order)
        summaries = (
            sliced.filter("_slice IS NOT NULL")
            .groupBy(*self.keys, "_slice")
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        exprs = [
            scan.over(F.col(name), summary_window).alias(name)
            for name, scan in scans.items()
        ]
        cross_slice = summaries.select(
            slice_key.alias("_place"), F.struct(*exprs).alias("_carried")
        )
        combined = {
            name: scan.combine(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            self._within(sliced, [*self.keys, "_slice"], scans)
            .join(self._per_slice(cross_slice), slice_key == F.col("_place"), "left")
            .withColumns(combined)
            .drop("_slice", "_place", "_carried")
        )

    def _within(
        self, rows: DataFrame, partition_by: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        return rows.withColumns(
            {name: s.over(s.value, window) for name, s in scans.items()}
        )

    def _sampled_cuts(self, rows: DataFrame, hot: FrequentKeys) -> MaterializedRows:
        """Sample and materialize the sorted slice boundaries for each hot key."""
        is_boundary = F.pmod(F.xxhash64(*self.order), "_key_rows") < salt_bucket_count(
            rows.sparkSession
        )
        groups = (
            hot.marked(rows)
            .filter(is_boundary)
            .groupBy(F.xxhash64(*self.keys).alias("_key_hash"))
        )
        boundaries = groups.agg(
            F.sort_array(F.collect_set(F.struct(*self.order))).alias("_cuts")
        )
        return store(boundaries, slices="sum(size(_cuts) + 1)", most="max(size(_cuts))")

    def _per_slice(self, rows: DataFrame) -> DataFrame:
        return broadcast_if_small(rows, self._cuts.figures["slices"] or 0)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row, using binary search.

        It is null for rows without a hot key.
        """
        rows = join_on_key_hash(rows, self.keys, self._per_slice(self._cuts.rows))
        rows = rows.withColumn("_slice", F.when(F.isnotnull("_cuts"), 0))
        index = F.col("_slice")
        for bit in reversed(range((self._cuts.figures["most"] or 0).bit_length())):
            can_advance = F.get("_cuts", index + 2**bit - 1) <= F.struct(*self.order)
            rows = rows.withColumn(
                "_slice", F.when(can_advance, index + 2**bit).otherwise(index)
            )
        return rows.drop("_cuts")
