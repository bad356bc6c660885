"""Change data capture against a stored SCD2 history, even an inconsistent one.

The three steps are separate so that a change set can be inspected, or fed to another table,
before it is applied.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.context import LoadContext, LoadType
from varve.functions.names import fields_equal_null_safe
from varve.functions.times import instant, subtract_one_second
from varve.operators.rows import update_matching


def classify_change(
    staged_col: str, current_col: str, is_unchanged: Column, is_full_load: Column
) -> Column:
    """Return a key's change type from its staged and current rows, both nullable struct columns.

    The change type is ``New``, ``Update``, ``Skip`` or, in a Full load only, ``Delete``. It is null
    for a key that is absent from the batch and is not being deleted.
    """
    has_current = F.isnotnull(current_col)
    return (
        F.when(F.isnull(staged_col), F.when(is_full_load & has_current, "Delete"))
        .when(F.isnull(current_col), "New")
        .when(is_unchanged, "Skip")
        .otherwise("Update")
    )


def build_change_set(
    staged_df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    tracked_cols: Sequence[str],
    load_type: LoadType,
) -> DataFrame:
    """Compare a batch, which must have one row per key, with each key's current version.

    Returns the batch's columns, ``dw_row_change_type``, ``current_sk`` and ``dw_last_version``,
    the highest stored version, from which numbering resumes for a reinserted key. If a key has
    multiple current rows, the one with the highest surrogate key is compared.
    """
    value_cols = [name for name in staged_df.columns if name not in keys]
    is_current = F.col("dw_is_current")
    target_df = history.groupBy(*keys).agg(
        F.max(F.when(is_current, F.struct(surrogate_key, *tracked_cols))).alias(
            "_current"
        ),
        F.max("dw_version").alias("dw_last_version"),
    )
    source_df = staged_df.select(*keys, F.struct(*value_cols).alias("_staged"))
    is_unchanged = fields_equal_null_safe("_staged", "_current", tracked_cols)
    change_type = classify_change(
        "_staged", "_current", is_unchanged, F.lit(load_type is LoadType.FULL)
    )
    joined_df = source_df.join(
        target_df, list(keys), "full" if load_type is LoadType.FULL else "left"
    )
    return joined_df.filter(change_type.isNotNull()).select(
        *keys,
        "_staged.*",
        change_type.alias("dw_row_change_type"),
        F.col("_current")[surrogate_key].alias("current_sk"),
        "dw_last_version",
    )


def expire_changed_versions(
    history: DataFrame, changes: DataFrame, keys: Sequence[str], effective_at: datetime
) -> DataFrame:
    """Expire all current rows of updated and deleted keys one second before ``effective_at``."""
    assignments = {
        "dw_end_date": subtract_one_second(instant(effective_at)),
        "dw_is_current": F.lit(False),
        "dw_is_deleted": F.expr("dw_row_change_type = 'Delete'"),
    }
    to_expire_df = changes.filter("dw_row_change_type IN ('Update', 'Delete')")
    updated_df = update_matching(
        history.filter("dw_is_current"), to_expire_df, keys, assignments
    )
    return history.filter("NOT dw_is_current").unionByName(updated_df)


def build_new_versions(
    changes: DataFrame, context: LoadContext, source_start: str | None = None
) -> DataFrame:
    """Build the open-ended versions to insert for the new and updated keys in a change set.

    Versions start at the load's effective time. A key's first version is backdated in two cases:
    to the start of time in an Initial load, otherwise to ``source_start`` if given and earlier.
    """
    start = instant(context.effective_at)
    if context.load_type is LoadType.INITIAL:
        first_start = instant(context.start_of_time)
    elif source_start:
        first_start = F.least(F.col(source_start).cast("timestamp_ntz"), start)
    else:
        first_start = start
    new_versions = changes.filter(
        "dw_row_change_type IN ('New', 'Update')"
    ).withColumns(
        {
            "dw_version": F.expr("coalesce(dw_last_version, 0) + 1"),
            "dw_start_date": F.when(F.isnull("dw_last_version"), first_start).otherwise(
                start
            ),
            "dw_end_date": instant(context.open_end),
            "dw_is_current": F.lit(True),
            "dw_is_deleted": F.lit(False),
        }
    )
    return new_versions.drop("dw_row_change_type", "current_sk", "dw_last_version")
