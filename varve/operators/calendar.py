"""Daily metrics over a history table, without exploding to one row per version and day.

Each version contributes a positive delta to its group on its first valid midnight and a negative
delta the day after its last. The metrics are running sums of these deltas, so the size of every
window partition is bounded by the length of the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import subtract_one_second


def aggregate_daily_spans(
    history: DataFrame,
    start_date: date,
    end_date: date,
    group_cols: Sequence[str],
    distinct_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each group into spans of constant metrics from ``start_date`` to ``end_date``.

    A version counts toward a day if it is valid at 00:00. Returns ``group_cols``, ``first_day``,
    ``last_day``, ``versions``, ``distinct_values`` (the distinct count of ``distinct_col``) and
    the totals of ``sum_cols``.
    """
    clipped_df = history.withColumns(
        {
            "_in": F.greatest(
                F.date_add(subtract_one_second("dw_start_date"), 1), F.lit(start_date)
            ),
            "_out": F.date_add(
                F.least(F.col("dw_end_date").cast("date"), F.lit(end_date)), 1
            ),
        }
    ).filter("_in < _out")
    signed_df = clipped_df.select(
        "*", F.expr("stack(2, _in, 1, _out, -1) AS (first_day, _sign)")
    )
    deltas = signed_df.groupBy(*group_cols, distinct_col, "first_day").agg(
        F.sum("_sign").alias("versions"),
        *[
            F.sum(F.col(name) * F.col("_sign").cast("tinyint")).alias(name)
            for name in sum_cols
        ],
    )
    active_count = F.sum("versions").over(
        Window.partitionBy(*group_cols, distinct_col).orderBy("first_day")
    )
    distinct_delta = (active_count > 0).cast("int") - (
        active_count > F.col("versions")
    ).cast("int")

    metric_cols = ["versions", "distinct_values", *sum_cols]
    group_deltas = (
        deltas.withColumn("distinct_values", distinct_delta)
        .groupBy(*group_cols, "first_day")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
    running_window = Window.partitionBy(*group_cols).orderBy("first_day")
    return group_deltas.select(
        *group_cols,
        "first_day",
        F.date_sub(F.lead("first_day").over(running_window), 1).alias("last_day"),
        *[F.sum(name).over(running_window).alias(name) for name in metric_cols],
    ).filter("versions > 0")


def explode_daily_spans(spans: DataFrame) -> DataFrame:
    """Explode each span from ``aggregate_daily_spans`` into one row per ``calendar_date``."""
    calendar_date = F.explode(F.sequence("first_day", "last_day")).alias(
        "calendar_date"
    )
    return spans.select(calendar_date, "*").drop("first_day", "last_day")
