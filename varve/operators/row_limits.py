"""Learn expected row count ranges from each table's load history.

Counts are modelled on a log scale, with separate weekday and weekend baselines per table. Baselines
and spreads are estimated with quantiles, so an outlier, such as a load that is empty or ten times
too large, does not widen the limits that are meant to detect it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.operators.skew import spread_join
from varve.spec import RowLimits

# For normally distributed noise, this quantile of absolute deviations is one standard deviation.
_SPREAD_QUANTILE = 0.68
_MIN_SPREAD = 0.005


def learn_limits(
    loads: DataFrame, min_loads: int = 10, num_stddevs: float = 3.0
) -> DataFrame:
    """Estimate ``expect_min`` and ``expect_max`` per ``object_code`` and ``is_weekend``.

    Args:
        loads: ``object_code``, ``logged_at`` and ``count_rows`` of past successful loads.
        min_loads: Minimum number of loads required to compute limits for a table.
        num_stddevs: Distance from the baseline to each limit, in estimated standard deviations.
    """
    # Rounding limits the number of distinct values the median must buffer. This aggregation
    # leaves one row per table and day, regardless of load frequency.
    daily_stats = loads.groupBy(
        "object_code", F.col("logged_at").cast("date").alias("day")
    ).agg(
        F.median(F.round(F.log1p("count_rows"), 4)).alias("size"),
        F.count("*").alias("loads"),
    )
    day_type_window = Window.partitionBy("object_code", "is_weekend")
    with_baseline = daily_stats.withColumn("is_weekend", _is_weekend("day")).withColumn(
        "level", F.median("size").over(day_type_window)
    )
    table_stats = with_baseline.groupBy("object_code").agg(
        F.sum("loads").alias("loads"),
        F.expr("max(if(is_weekend, NULL, level)) AS working_level"),
        F.expr("max(if(is_weekend, level, NULL)) AS weekend_level"),
        F.percentile(F.expr("abs(size - level)"), _SPREAD_QUANTILE).alias("spread"),
    )
    baselines = table_stats.filter(F.col("loads") >= min_loads).selectExpr(
        "object_code",
        f"{num_stddevs} * (spread + {_MIN_SPREAD}) AS margin",
        """stack(
            2,
            false, coalesce(working_level, weekend_level),
            true, coalesce(weekend_level, working_level)
        ) AS (is_weekend, level)""",
    )
    return baselines.selectExpr(
        "object_code",
        "is_weekend",
        "greatest(0, floor(expm1(level - margin))) AS expect_min",
        "ceil(expm1(level + margin)) AS expect_max",
    )


def apply_limits(loads: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the learned limits and ``within_limits``, dropping loads of tables without limits."""
    flagged = loads.withColumn("is_weekend", _is_weekend("logged_at"))
    joined = spread_join(flagged, limits, ["object_code", "is_weekend"], "inner").drop(
        "is_weekend"
    )
    return joined.withColumn(
        "within_limits", F.expr("count_rows BETWEEN expect_min AND expect_max")
    )


def get_row_limits(limits: DataFrame, table: str, day: date) -> RowLimits:
    """Return a table's limits on ``day`` for its ``TableSpec``; empty if none have been learned."""
    is_match = (F.col("object_code") == table) & (
        F.col("is_weekend") == _is_weekend(F.lit(day))
    )
    row = limits.filter(is_match).first()
    return (
        RowLimits(row.expect_min, row.expect_max, row.expect_max)
        if row
        else RowLimits()
    )


def _is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(column(timestamp).cast("date")) >= 5
