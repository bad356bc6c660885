"""Helpers to filter, union, deduplicate, update and delete rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import any_null
from varve.layout import UNKNOWN_KEY
from varve.operators.skew import spread_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``order`` value for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("_newest")).select(*keys, "_newest.*")


def with_valid_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null or the first key column is the reserved value -1."""
    return rows.filter(
        ~any_null(keys) & (F.col(keys[0]).cast("string") != str(UNKNOWN_KEY))
    )


def with_reject_reason(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``dw_reject_reason`` to the name of the first matching condition, unless already set.

    Loaders quarantine every row that has a reject reason.
    """
    existing = (
        F.col("dw_reject_reason") if "dw_reject_reason" in rows.columns else F.lit(None)
    )
    reason_exprs = [
        F.when(condition, reason) for reason, condition in conditions.items()
    ]
    return rows.withColumn(
        "dw_reject_reason", F.coalesce(existing.cast("string"), *reason_exprs)
    )


def accepted(rows: DataFrame) -> DataFrame:
    """Return the rows not flagged by ``with_reject_reason``."""
    return (
        rows.filter("dw_reject_reason IS NULL")
        if "dw_reject_reason" in rows.columns
        else rows
    )


def rejected(rows: DataFrame) -> DataFrame:
    """Return the rows flagged by ``with_reject_reason``."""
    return rows.filter("dw_reject_reason IS NOT NULL")


def update_matching(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` (expressions over ``changes``) to target rows with matching keys.

    ``changes`` must have one row per key. An assigned null overwrites the existing value.
    """
    update_struct = F.struct(
        *[value.alias(name) for name, value in assignments.items()]
    )
    joined = spread_join(
        target, changes.select(*keys, update_struct.alias("_assigned")), keys
    )
    new = F.col("_assigned")
    values = {
        name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
        for name in assignments
    }
    return joined.withColumns(values).drop("_assigned")


def flag_deleted(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Soft-delete the target rows whose keys appear in ``deletes`` by setting ``dw_is_deleted``."""
    assignments = {"dw_is_deleted": F.lit(True)}
    return update_matching(target, deletes.select(*keys).distinct(), keys, assignments)


def delete_matching(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the target rows whose keys appear in ``deletes``."""
    return spread_join(target, deletes.select(*keys).distinct(), keys, "left_anti")


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Drop the target rows where ``condition`` is true. Rows where it is null are kept."""
    return target.filter(~condition.eqNullSafe(True))
