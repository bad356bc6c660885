"""Point-in-time and interval overlap joins.

Most keys have few versions, so an equi-join with a range condition is fastest. For a key with a
long history, that join would compare every row with every version. Such keys are joined on
*blocks* instead: aligned (dyadic) intervals of 1, 2, 4, ... seconds. A period decomposes into at
most two blocks of each size, and a timestamp falls in exactly one block of each size. The range
condition thus becomes an equi-join on the block, with no duplicates or false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import truncate_to_second, whole_seconds
from varve.operators.narrowing import BatchKeyFilter
from varve.operators.skew import FrequentKeys, find_frequent_keys, spread_join
from varve.sources.scratch import store

LONG_HISTORY_SETTING = "spark.varve.longHistoryVersions"
DEFAULT_LONG_HISTORY_VERSIONS = 500

_NUM_BLOCK_LEVELS = 39  # The years 1 to 9999 span fewer than 2**39 seconds.


def _find_long_history_keys(history: DataFrame, keys: Sequence[str]) -> FrequentKeys:
    """Find the keys with too many versions for a plain range join."""
    threshold = int(
        history.sparkSession.conf.get(
            LONG_HISTORY_SETTING, str(DEFAULT_LONG_HISTORY_VERSIONS)
        )
    )
    return find_frequent_keys(history, keys, threshold)


class Timeline:
    """Point-in-time lookup of the single effective version of each key.

    Overlapping versions are resolved by latest start, then by highest surrogate key. Start and
    end timestamps are truncated to whole seconds.
    """

    def __init__(
        self,
        history: DataFrame,
        keys: Sequence[str],
        surrogate_key: str,
        value_cols: Sequence[str],
    ):
        self.keys = list(keys)
        self._long = _find_long_history_keys(history, keys)
        # The field order sorts versions by precedence. A version is valid over [start, stop).
        version = F.struct(
            F.col("dw_start_date").alias("start"),
            F.col(surrogate_key).alias("key"),
            F.expr("dw_end_date + INTERVAL 1 SECOND AS stop"),
            F.struct(*value_cols).alias("content"),
        )
        dates = {
            name: truncate_to_second(name) for name in ("dw_start_date", "dw_end_date")
        }
        versions = (
            history.withColumns(dates)
            .filter("dw_start_date <= dw_end_date")
            .select(*keys, version.alias("_version"))
        )
        self._blocks = None
        if self._long:
            versions, long_versions = self._long.split(versions)
            self._blocks = self._winner_per_block(long_versions)
        self._spans = self._disjoint_spans(versions)
        self._settled_spans = 0

    def settle(self) -> "Timeline":
        """Materialize the timeline so that repeated small lookups each shuffle little of it."""
        materialized = store(self._spans)
        self._spans, self._settled_spans = materialized.rows, materialized.count
        if self._blocks is not None:
            self._blocks = store(self._blocks).rows
        return self

    def look_up(
        self, facts: DataFrame, time_col: str, hot: FrequentKeys | None = None
    ) -> DataFrame:
        """Add the values as of each fact's ``time_col``, or nulls, without duplicating rows.

        ``hot`` optionally provides the precomputed hot keys of ``facts``; see ``spread_join``.
        """
        in_range = (F.col("_start") <= F.col(time_col)) & (
            F.col(time_col) < F.col("_stop")
        )
        short_facts, long_facts = (
            self._long.split(facts) if self._long else (facts, None)
        )
        spans = BatchKeyFilter(short_facts, self.keys, self._settled_spans).narrow(
            self._spans
        )
        joined = spread_join(short_facts, spans, self.keys, "left", in_range, hot).drop(
            "_start", "_stop"
        )
        if self._long:
            joined = joined.unionByName(self._look_up_long(long_facts, time_col))
        return joined.select(*facts.columns, "_content.*")

    def _disjoint_spans(self, versions: DataFrame) -> DataFrame:
        """Split each island of overlapping versions into disjoint spans, resolved by precedence.

        In a history without overlaps, every island is a single version, so the cost is linear.
        """
        window = Window.partitionBy(*self.keys).orderBy("_since")
        prev_max_stop = F.max("_version.stop").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_island_start = ~F.coalesce(prev_max_stop > F.col("_since"), F.lit(False))
        with_island_id = (
            versions.withColumn("_since", F.col("_version.start"))
            .withColumn("_opening", F.when(is_island_start, F.col("_since")))
            .withColumn("_run", F.max("_opening").over(window))
        )
        islands = with_island_id.groupBy(*self.keys, "_run").agg(
            F.expr("sort_array(collect_list(_version), false) AS _versions")
        )
        with_boundaries = islands.withColumn(
            "_cuts", F.expr("sort_array(array_union(_versions.start, _versions.stop))")
        )
        spans = F.expr("""
            transform(_cuts, (cut, position) -> struct(
                cut AS _start,
                get(_cuts, position + 1) AS _stop,
                get(filter(_versions, v -> v.start <= cut AND cut < v.stop), 0).content AS _content
            ))
            """)
        return with_boundaries.select(*self.keys, F.inline(spans)).filter(
            "_content IS NOT NULL"
        )

    def _winner_per_block(self, versions: DataFrame) -> DataFrame:
        blocks = _explode_range_blocks(
            versions, whole_seconds("_version.start"), whole_seconds("_version.stop")
        )
        return blocks.groupBy(*self.keys, "_block").agg(
            F.max("_version").alias("_version")
        )

    def _look_up_long(self, facts: DataFrame, time_col: str) -> DataFrame:
        facts = store(facts.withColumn("_second", whole_seconds(time_col))).rows
        join_keys = [*self.keys, "_second"]
        probes = _explode_point_blocks(
            facts.select(*join_keys).distinct(), F.col("_second")
        )
        effective_values = (
            spread_join(probes, self._blocks, [*self.keys, "_block"], "inner")
            .groupBy(*join_keys)
            .agg(F.max("_version")["content"].alias("_content"))
        )
        return spread_join(facts, effective_values, join_keys).drop("_second")


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_period: tuple[str, str],
    right_period: tuple[str, str],
    keep_unmatched_by: str | None = None,
    hot: FrequentKeys | None = None,
) -> DataFrame:
    """Pair the rows with equal keys whose closed periods of whole seconds share an instant.

    Fractions of a second are cut off, and a period that ends before it starts overlaps nothing.
    Apart from the keys, the two sides must have different column names.

    Args:
        left_period: The start and end column of ``left``; name one column twice for an instant.
        right_period: The start and end column of ``right``, which is a history.
        keep_unmatched_by: A unique column of ``left``. Naming it makes this a left outer join.
        hot: The keys with very many left rows, if they are known; see ``spread_join``.
    """
    starts, ends = zip(left_period, right_period)
    overlap = whole_seconds(F.greatest(*starts)) <= whole_seconds(F.least(*ends))
    how = "left" if keep_unmatched_by else "inner"
    long_history_keys = _find_long_history_keys(right, keys)
    if not long_history_keys:
        return spread_join(left, right, keys, how, overlap, hot)

    (short_left, left), (short_right, right) = long_history_keys.split(
        left
    ), long_history_keys.split(right)
    short_joined = spread_join(short_left, short_right, keys, how, overlap, hot)
    left = store(left).rows
    # If two periods overlap, one starts within the other. Equal starts match only in the first join.
    left_later = _join_starts_in_period(
        left, starts[0], right, right_period, keys, skipped_seconds=0
    )
    right_later = _join_starts_in_period(
        right, starts[1], left, left_period, keys, skipped_seconds=1
    )
    long_joined = left_later.unionByName(right_later).filter(overlap)
    if keep_unmatched_by:
        long_joined = store(long_joined).rows
        unmatched = left.join(
            long_joined.select(keep_unmatched_by).distinct(), keep_unmatched_by, "anti"
        )
        long_joined = long_joined.unionByName(unmatched, allowMissingColumns=True)
    return short_joined.unionByName(long_joined)


def _join_starts_in_period(
    df: DataFrame,
    start_col: str,
    periods_df: DataFrame,
    period_cols: tuple[str, str],
    keys: Sequence[str],
    skipped_seconds: int,
) -> DataFrame:
    period_start, period_end = map(whole_seconds, period_cols)
    blocks = _explode_range_blocks(
        periods_df, period_start + skipped_seconds, period_end + 1
    )
    probes = _explode_point_blocks(df, whole_seconds(start_col))
    return spread_join(probes, blocks, [*keys, "_block"], "inner").drop("_block")


def _explode_point_blocks(df: DataFrame, second: Column) -> DataFrame:
    """Explode each row into one row per block that contains its ``second``."""
    exploded = df.withColumn("_at", second).withColumn("_size", _explode_block_levels())
    block_id = F.expr("shiftright(_at, _size) * 64 + _size")
    return exploded.withColumn("_block", block_id).drop("_at", "_size")


def _explode_range_blocks(df: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Explode each row into the disjoint blocks that cover the seconds in ``[start, stop)``.

    At each size, only the first and last blocks fully inside the range are candidates. Each is
    emitted only if its parent block, which is twice the size, extends outside the range.
    """
    exploded = df.withColumns({"_from": start, "_to": stop}).withColumn(
        "_size", _explode_block_levels()
    )
    candidates = exploded.withColumns(
        {
            "_first": F.expr("shiftright(_from - 1, _size) + 1"),
            "_last": F.expr("shiftright(_to, _size) - 1"),
        }
    ).filter("_first <= _last")
    boundary_indexes = F.expr(
        "explode(array(if(_first & 1 = 1, _first, NULL), if(_last & 1 = 0, _last, NULL)))"
    )
    blocks = candidates.withColumn("_edge", boundary_indexes).filter(
        "_edge IS NOT NULL"
    )
    return blocks.select(*df.columns, F.expr("_edge * 64 + _size AS _block"))


def _explode_block_levels() -> Column:
    return F.expr(f"explode(sequence(0, {_NUM_BLOCK_LEVELS - 1}))")
