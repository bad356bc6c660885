"""Repair an inconsistent SCD Type 2 history so that it passes the history checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.times import instant, subtract_one_second
from varve.layout import END_OF_TIME
from varve.operators.ordered import Lead, OrderedGroups, Lag, PrecedingSum
from varve.operators.skew import hot_keys
from varve.operators.temporal_joins import Timeline


def repair_versions(
    history: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Build the minimal non-overlapping history that preserves every as-of lookup result.

    Version numbers and flags are derived from the validity periods: a version followed by a gap is
    marked as deleted. Existing versions may be split or merged, so the result has no surrogate keys.
    """
    hot = hot_keys(history, keys)
    boundary = F.expr(
        "explode(array(dw_start_date, dw_end_date + INTERVAL 1 SECOND)) AS _at"
    )
    boundaries = history.select(*keys, boundary).distinct()
    timeline = Timeline(history, keys, surrogate_key, [surrogate_key, *value_columns])
    as_of_versions = timeline.look_up(boundaries, "_at", hot)
    state = F.struct(F.isnull(surrogate_key).alias("_is_gap"), *value_columns)
    states = as_of_versions.select(*keys, "_at", state.alias("_state"))

    groups = OrderedGroups(boundaries, keys, ["_at"], hot)
    changes = groups.scan(states, _before=Lag("_state")).filter(
        "NOT _state <=> _before"
    )
    periods = groups.scan(
        changes.drop("_before"),
        _next=Lead(F.struct("_at", "_state._is_gap")),
        _earlier=PrecedingSum(F.expr("int(NOT _state._is_gap)")),
    )
    is_current = F.col("_next._at") > instant(END_OF_TIME)
    return periods.filter("NOT _state._is_gap").select(
        *keys,
        *[F.col("_state")[name].alias(name) for name in value_columns],
        F.expr("int(_earlier + 1) AS dw_version"),
        F.col("_at").alias("dw_start_date"),
        subtract_one_second("_next._at").alias("dw_end_date"),
        is_current.alias("dw_is_current"),
        (~is_current & F.col("_next._is_gap")).alias("dw_is_deleted"),
    )
