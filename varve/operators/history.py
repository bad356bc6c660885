"""Point-in-time reads, rollbacks and transformations of SCD2 histories.

These operators do not assume a consistent history: keys may have overlaps, gaps or multiple
current rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import list_differing_fields, fields_equal_null_safe
from varve.functions.times import instant, subtract_one_second
from varve.layout import DAILY_COLUMN_MAPPING, END_OF_TIME, UNKNOWN_KEY
from varve.operators.ordered import Lead, PrecedingMax, OrderedGroups


def is_valid_at(as_of: datetime | Column) -> Column:
    """Return whether a version is valid at ``as_of``. Validity includes its entire last second."""
    as_of = instant(as_of)
    return (F.col("dw_start_date") <= as_of) & (
        F.col("dw_end_date") > subtract_one_second(as_of)
    )


def with_validity_columns(history: DataFrame) -> DataFrame:
    """Add the standard validity date and current flag columns if the table has daily grain."""
    if DAILY_COLUMN_MAPPING["dw_start_date"] not in history.columns:
        return history
    dates = {
        name: F.col(DAILY_COLUMN_MAPPING[name])
        for name in ("dw_start_date", "dw_end_date")
    }
    is_current = F.col(DAILY_COLUMN_MAPPING["dw_is_current"]) == "Y"
    return history.withColumns(dates | {"dw_is_current": is_current})


def read_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``."""
    return history.filter(is_valid_at(as_of))


def read_as_of_timestamps(
    history: DataFrame, timestamps: Sequence[datetime], as_of_col: str
) -> DataFrame:
    """Return the versions valid at each timestamp in one scan, with the timestamp in ``as_of_col``."""
    as_of = F.explode(F.array(*map(instant, timestamps)))
    return history.select(as_of.alias(as_of_col), "*").filter(
        is_valid_at(F.col(as_of_col))
    )


def roll_back_to(
    history: DataFrame,
    cutoff: datetime,
    surrogate_key: str | None = None,
    open_end: datetime = END_OF_TIME,
) -> DataFrame:
    """Restore the history to its state just before ``cutoff``, in one pass without a shuffle.

    Versions that start at or after ``cutoff`` are dropped, and those valid just before it are
    reopened. The unknown member is left unchanged.
    """
    is_unknown = F.col(surrogate_key) == UNKNOWN_KEY if surrogate_key else F.lit(False)
    should_reopen = ~is_unknown & (
        F.col("dw_end_date") >= subtract_one_second(instant(cutoff))
    )
    return history.filter(
        is_unknown | (F.col("dw_start_date") < instant(cutoff))
    ).withColumns(
        {
            "dw_end_date": F.when(should_reopen, instant(open_end)).otherwise(
                F.col("dw_end_date")
            ),
            "dw_is_current": should_reopen | F.col("dw_is_current"),
            "dw_is_deleted": ~should_reopen & F.col("dw_is_deleted"),
        }
    )


def with_derived_end_date(
    history: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    output_col: str = "dw_end_date",
) -> DataFrame:
    """Set ``output_col`` to one second before the next version's start, removing gaps and overlaps.

    A key's last version is left open if it is current, and otherwise keeps its end date.
    """
    by_version = OrderedGroups(
        history, keys, ["dw_version", "dw_start_date", surrogate_key]
    )
    end_date = F.coalesce(
        subtract_one_second("_next_start"),
        F.when(F.col("dw_is_current"), instant(END_OF_TIME)),
        "dw_end_date",
    )
    with_next_df = by_version.scan(history, _next_start=Lead("dw_start_date"))
    return with_next_df.withColumn(output_col, end_date).drop("_next_start")


def merge_periods(
    history: DataFrame, columns: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Merge overlapping or adjacent versions with equal values in ``columns`` into maximal periods.

    Returns ``columns``, the start and end dates, ``first_sk`` and ``merged_versions``. Versions
    that end before they start are dropped.
    """
    versions = history.filter("dw_start_date <= dw_end_date").select(
        *columns, "dw_start_date", "dw_end_date", surrogate_key
    )
    groups = OrderedGroups(versions, columns, ["dw_start_date", surrogate_key])
    is_new_period = F.coalesce(
        F.col("_reach") < subtract_one_second("dw_start_date"), F.lit(True)
    )
    new_period_start = F.when(is_new_period, F.col("dw_start_date"))
    versions = groups.scan(versions, _reach=PrecedingMax("dw_end_date"))
    versions = groups.scan(versions, _earlier_period=PrecedingMax(new_period_start))
    period_start = F.coalesce(new_period_start, "_earlier_period").alias(
        "dw_start_date"
    )
    return versions.groupBy(*columns, period_start).agg(
        F.max("dw_end_date").alias("dw_end_date"),
        F.min(surrogate_key).alias("first_sk"),
        F.count("*").alias("merged_versions"),
    )


def compute_net_changes(
    history: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    tracked_cols: Sequence[str],
    before: datetime,
    after: datetime,
) -> DataFrame:
    """Compute the net change for each key between ``before`` and ``after`` in a single aggregation.

    Returns ``keys``, ``dw_row_change_type``, ``before_sk``, ``after_sk`` and, for updates,
    ``changed_columns``. Unchanged keys are omitted. If multiple versions are valid at once, the one
    with the latest start date is used, with ties broken by the highest surrogate key.
    """
    version = F.struct("dw_start_date", surrogate_key, *tracked_cols)
    states = (
        history.filter(is_valid_at(before) | is_valid_at(after))
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_valid_at(before), version)).alias("_before"),
            F.max(F.when(is_valid_at(after), version)).alias("_after"),
        )
    )
    change_type = (
        F.when(F.col("_before").isNull(), "New")
        .when(F.col("_after").isNull(), "Delete")
        .when(~fields_equal_null_safe("_before", "_after", tracked_cols), "Update")
    )
    changed_cols = F.when(
        change_type == "Update",
        list_differing_fields("_before", "_after", tracked_cols),
    )
    return states.filter(change_type.isNotNull()).select(
        *keys,
        change_type.alias("dw_row_change_type"),
        F.col("_before")[surrogate_key].alias("before_sk"),
        F.col("_after")[surrogate_key].alias("after_sk"),
        changed_cols.alias("changed_columns"),
    )
