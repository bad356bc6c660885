"""Operators that process a whole series of batches in one pass instead of one load per batch.

Each row identifies its batch by ``batch_at``. Rows are first deduplicated by key and batch, so the
size of every window partition and array is bounded by the number of batches.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.context import LoadContext, LoadType
from varve.functions.names import any_null, string_literal_sql
from varve.functions.times import instant, instant_sql, subtract_one_second
from varve.layout import END_OF_TIME, START_OF_TIME
from varve.operators.history import is_valid_at
from varve.operators.rows import get_latest_per_key, union_by_name
from varve.session import collect_control_rows, create_control_table
from varve.spec import RowLimits

_KEY_SKETCH_BITS = 17  # Keeps the standard error below 0.3%.


class BatchSeries:
    """The batches of a feed, sorted by effective time."""

    def __init__(self, contexts: Sequence[LoadContext]):
        self.contexts = sorted(contexts, key=lambda context: context.effective_at)

    @classmethod
    def read(cls, control_df: DataFrame) -> "BatchSeries":
        """Build a series from a control table with one row per batch.

        Raises:
            ValueError: A ``batch_at`` has fractional seconds, so no load would match its rows.
        """
        columns = ("session_no", "package_name", "load_type", "batch_at", "read_at")
        rows = collect_control_rows(control_df.select(*columns))
        if fractional := [
            str(row.batch_at) for row in rows if row.batch_at.microsecond
        ]:
            raise ValueError(
                f"batch times must be whole seconds, unlike {', '.join(fractional)}"
            )
        return cls([LoadContext(*row) for row in rows])

    def __iter__(self):
        return iter(self.contexts)

    @property
    def times(self) -> list[datetime]:
        """The effective times in ascending order."""
        return [context.effective_at for context in self]

    def snapshots(self) -> "BatchSeries":
        """Return the Initial and Full batches."""
        return BatchSeries([context for context in self if context.is_snapshot])

    def full_loads(self) -> "BatchSeries":
        """Return the Full batches, which treat missing keys as deletes."""
        return BatchSeries(
            [context for context in self if context.load_type is LoadType.FULL]
        )

    def since_last_snapshot(self) -> "BatchSeries":
        """Return the latest snapshot and all later batches, which together contain the active rows."""
        start = max(self.snapshots().times, default=datetime.max)
        return BatchSeries(
            [context for context in self if context.effective_at >= start]
        )

    def with_settings(self, **settings) -> "BatchSeries":
        """Return a copy of the series with the given fields overridden in every context."""
        return BatchSeries([replace(context, **settings) for context in self])

    def holds(self, batch_col: str = "batch_at") -> Column:
        """Return whether a row belongs to a batch in this series."""
        return F.array_contains(_timestamp_array(self.times), F.col(batch_col))

    def value_of(self, field: str) -> Column:
        """Look up a string field, such as ``session_no``, in the context of each row's batch."""
        values = ", ".join(
            string_literal_sql(getattr(context, field)) for context in self
        )
        value_by_time = F.map_from_arrays(
            _timestamp_array(self.times), F.expr(f"array({values})")
        )
        return value_by_time[F.col("batch_at")]

    def after(self, timestamp: Column) -> Column:
        """Return the time of the first batch after ``timestamp``, or null if there is none."""
        return F.get(
            F.filter(_timestamp_array(self.times), lambda time: time > timestamp), 0
        )


def _timestamp_array(times: Sequence[datetime]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(map(instant_sql, times))}) AS array<timestamp_ntz>)"
    )


def deduplicate_per_batch(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key and batch, dropping rows with a null in any key column."""
    return get_latest_per_key(
        df.filter(~any_null(keys)), [*keys, "batch_at"], order_by, value_cols
    )


def add_validity_periods(
    deduped_df: DataFrame, keys: Sequence[str], series: BatchSeries
) -> DataFrame:
    """Add ``live_until``, the time of the batch that expires each row, and ``is_withdrawn``.

    A row is valid until the next row for its key, unless a Full batch deletes the key first, in
    which case ``is_withdrawn`` is true.
    """
    next_batch_at = F.lead("batch_at").over(
        Window.partitionBy(*keys).orderBy("batch_at")
    )
    with_next_df = deduped_df.withColumns(
        {"_next": next_batch_at, "_full": series.full_loads().after(F.col("batch_at"))}
    )
    return with_next_df.withColumns(
        {
            "live_until": F.least("_next", "_full"),
            "is_withdrawn": F.expr("NOT (least(_next, _full) <=> _next)"),
        }
    ).drop("_next", "_full")


def build_scd2_history(
    deduped_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    series: BatchSeries,
) -> DataFrame:
    """Build the SCD2 history that loading ``deduplicate_per_batch`` output batch by batch would give.

    Versions from the first batch start at ``START_OF_TIME``. If the series is empty, every row is
    treated as a Delta row effective at its own ``batch_at``.
    """
    key_window = Window.partitionBy(*keys).orderBy("batch_at")
    values = F.struct(*tracked_cols)
    periods = add_validity_periods(deduped_df, keys, series)
    not_deleted = ~F.col("is_withdrawn")
    matches_previous = (
        F.lag(F.when(not_deleted, values)).over(key_window).eqNullSafe(values)
    )
    matches_next = not_deleted & F.lead(values).over(key_window).eqNullSafe(values)
    # In a run of unchanged rows, the first opens the version and the last determines how it ends.
    boundaries = periods.withColumns(
        {"_opens": ~matches_previous, "_closes": ~matches_next}
    ).filter("_opens OR _closes")
    end_state = F.struct("live_until", "is_withdrawn")
    end_state = F.when(F.col("_closes"), end_state).otherwise(
        F.lead(end_state).over(key_window)
    )
    versions = boundaries.withColumn("_ending", end_state).filter("_opens")
    is_first_batch = BatchSeries(series.contexts[:1]).holds()
    start = F.when(is_first_batch, instant(START_OF_TIME)).otherwise(F.col("batch_at"))
    return versions.select(
        *[name for name in deduped_df.columns if name != "batch_at"],
        F.row_number().over(key_window).alias("dw_version"),
        start.alias("dw_start_date"),
        F.coalesce(
            subtract_one_second("_ending.live_until"), instant(END_OF_TIME)
        ).alias("dw_end_date"),
        F.isnull("_ending.live_until").alias("dw_is_current"),
        F.col("_ending.is_withdrawn").alias("dw_is_deleted"),
    )


def reconcile_batches(
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    series: BatchSeries,
) -> list[dict[str, int]]:
    """Reconcile each batch's accepted rows with the versions valid at its effective time."""
    source_counts = accepted_df.groupBy(*keys, "batch_at").agg(
        F.count("*").alias("_copies")
    )
    versions = history.select(*keys, "dw_start_date", "dw_end_date")
    matched_df = (
        source_counts.drop("_copies")
        .join(versions, list(keys))
        .filter(is_valid_at(F.col("batch_at")))
    )
    key_counts = (
        union_by_name([source_counts, matched_df])
        .groupBy(*keys, "batch_at")
        .agg(
            F.max("_copies").alias("_copies"),
            F.count("dw_start_date").alias("_versions"),
        )
    )
    metrics = {
        "rows_accepted": F.coalesce(F.sum("_copies"), F.lit(0)),
        "rows_rejected": F.count_if(F.isnull("_copies")),
        "rows_read": F.count("_copies"),
        "rows_written": F.coalesce(F.sum("_versions"), F.lit(0)),
        "keys_written": F.count_if(F.col("_versions") > 0),
        "null_keys": F.count_if(F.isnotnull("_copies") & any_null(keys)),
    }
    totals = (
        union_by_name([key_counts, rejected_df.select("batch_at")])
        .groupBy("batch_at")
        .agg(*metrics.values())
    )
    return _collect_batch_metrics(totals, list(metrics), series)


def count_changes_by_batch(
    history: DataFrame, series: BatchSeries
) -> list[dict[str, int]]:
    """Count the keys that each batch inserted, updated and deleted in ``history``."""
    opened_df = history.select(
        F.greatest("dw_start_date", instant(series.times[0])).alias("batch_at")
    )
    closed_df = history.filter("NOT dw_is_current").selectExpr(
        "dw_end_date + INTERVAL 1 SECOND AS batch_at", "dw_is_deleted AS _deletes"
    )
    # Updates also open a version, so subtract them from the insert count.
    metrics = {
        "rows_new": "count_if(_deletes IS NULL) - count_if(NOT _deletes)",
        "rows_updated": "count_if(NOT _deletes)",
        "rows_deleted": "count_if(_deletes)",
    }
    totals = (
        union_by_name([opened_df, closed_df])
        .groupBy("batch_at")
        .agg(*map(F.expr, metrics.values()))
    )
    return _collect_batch_metrics(totals, list(metrics), series)


def _collect_batch_metrics(
    totals: DataFrame, names: list[str], series: BatchSeries
) -> list[dict[str, int]]:
    """Collect each batch's metrics from the columns after ``batch_at``, with zeros if it has no row."""
    metrics_by_time = {
        batch_at: dict(zip(names, counts)) for batch_at, *counts in totals.collect()
    }
    return [metrics_by_time.get(time, dict.fromkeys(names, 0)) for time in series.times]


def compute_restatements(
    periods: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Compute how each batch changed the count and total amount of active rows in each group.

    Takes the output of ``add_validity_periods``. Returns ``batch_at``, the group, ``rows_change``,
    ``amount_change`` and the running ``rows_total`` and ``amount_total``, omitting unchanged groups.
    """
    signed_df = periods.select(
        group_col,
        F.coalesce(amount_col, F.lit(0)).alias("_amount"),
        F.expr("stack(2, batch_at, 1, live_until, -1) AS (batch_at, _sign)"),
    ).filter("batch_at IS NOT NULL")
    changes = signed_df.groupBy("batch_at", group_col).agg(
        F.sum("_sign").alias("rows_change"),
        F.expr("sum(if(_sign > 0, _amount, -_amount)) AS amount_change"),
    )
    running_window = Window.partitionBy(group_col).orderBy("batch_at")
    return changes.filter("rows_change != 0 OR amount_change != 0").withColumns(
        {
            "rows_total": F.sum("rows_change").over(running_window),
            "amount_total": F.sum("amount_change").over(running_window),
        }
    )


def diff_snapshots(
    df: DataFrame, columns: Sequence[str], series: BatchSeries
) -> DataFrame:
    """Return the distinct rows that each snapshot ``added`` or ``removed`` since the previous one.

    A single aggregation collects the snapshots containing each row, regardless of their number.
    """
    snapshots = series.snapshots()
    times = _timestamp_array(snapshots.times)
    position = F.array_position(times, F.col("batch_at"))
    membership_df = (
        df.filter(snapshots.holds())
        .groupBy(*columns)
        .agg(F.collect_set(position).alias("_in"))
    )
    # A row present in one snapshot is expected in the next.
    expected_df = membership_df.withColumn(
        "_expected", F.expr("transform(_in, place -> place + 1)")
    )
    differences = F.expr(
        "stack(2, 'added', array_except(_in, _expected), 'removed', array_except(_expected, _in)) "
        "AS (direction, _places)"
    )
    return (
        expected_df.select(*columns, differences)
        .withColumn("_place", F.explode("_places"))
        .filter(F.col("_place").between(2, len(snapshots.times)))
        .select(
            F.get(times, F.expr("int(_place) - 1")).alias("batch_at"),
            "direction",
            *columns,
        )
    )


def estimate_key_churn(
    df: DataFrame, keys: Sequence[str], series: BatchSeries
) -> DataFrame:
    """Estimate how many keys each snapshot adds and deletes, using one theta sketch per snapshot."""
    snapshots = series.snapshots()
    sketches = (
        df.filter(snapshots.holds() & ~any_null(keys))
        .groupBy("batch_at")
        .agg(F.theta_sketch_agg(F.xxhash64(*keys), _KEY_SKETCH_BITS).alias("keys"))
    )
    snapshot_pairs = create_control_table(
        df.sparkSession,
        pairwise(snapshots.times),
        "previous_at timestamp_ntz, batch_at timestamp_ntz",
    )
    joined_df = snapshot_pairs.join(
        sketches.toDF("previous_at", "before"), "previous_at", "left"
    ).join(sketches.toDF("batch_at", "after"), "batch_at", "left")

    def estimate_count(*sketch_cols: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.coalesce(*sketch_cols)), F.lit(0))

    return joined_df.select(
        "batch_at",
        "previous_at",
        estimate_count("before").alias("keys_before"),
        estimate_count("after").alias("keys_after"),
        estimate_count(F.theta_difference("after", "before"), "after").alias(
            "keys_added"
        ),
        estimate_count(F.theta_difference("before", "after"), "before").alias(
            "keys_deleted"
        ),
    )


def check_raw_batches(
    df: DataFrame, keys: Sequence[str], series: BatchSeries, limits: RowLimits
) -> DataFrame:
    """Check every raw batch, including empty ones, for null keys, duplicate keys and row limits."""
    key_counts = df.groupBy("batch_at", *keys).agg(F.count("*").alias("_rows"))
    batch_counts = key_counts.groupBy("batch_at").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(any_null(keys), F.col("_rows"))).alias("null_key_rows"),
        F.count_if(~any_null(keys)).alias("distinct_keys"),
    )
    bounds = create_control_table(
        df.sparkSession,
        [
            (context.effective_at, *limits.bounds(context.load_type))
            for context in series
        ],
        "batch_at timestamp_ntz, lowest bigint, highest bigint",
    )
    return (
        bounds.join(batch_counts, "batch_at", "left")
        .fillna(0)
        .selectExpr(
            *batch_counts.columns,
            "null_key_rows = 0 AS keys_filled",
            "distinct_keys = row_count - null_key_rows AS keys_unique",
            "row_count BETWEEN lowest AND highest AS within_limits",
        )
    )
