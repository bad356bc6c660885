"""Data-quality checks.

Checks run in two steps. A table is first aggregated into one row of metrics; ``evaluate_checks``
then turns those metrics into a result for each check listed in a severity mapping.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import any_null_sql
from varve.functions.times import instant, recent_midnights
from varve.layout import UNKNOWN_KEY, VALIDITY_COLUMN_NAMES
from varve.operators.ordered import Lead, PrecedingMax, OrderedGroups, Lag, GroupSum
from varve.operators.skew import FrequentKeys, hot_keys
from varve.spec import NO_LIMIT, Severity

CHECK_RESULT_SCHEMA = (
    "check_name string, expected bigint, actual bigint, severity string, passed boolean"
)
CARDINALITY_DAYS = 3

KEY_CHECKS = {
    "row_count": Severity.FATAL,
    "key_unique": Severity.FATAL,
    "key_not_null": Severity.FATAL,
}
BATCH_CHECKS = {
    **KEY_CHECKS,
    "row_limits": Severity.FATAL,
    "rejected_rows": Severity.WARNING,
}
UNKNOWN_MEMBER_CHECK = {"unknown_member": Severity.INFO}
HISTORY_CHECKS = {
    "double_current": Severity.FATAL,
    "overlap": Severity.FATAL,
    "version_repeated": Severity.FATAL,
    "deleted_key": Severity.WARNING,
    "daily_cardinality": Severity.WARNING,
}
ROW_FLAGS = ("double_current", "overlap", "version_repeated", "deleted_key")
# Aggregate expressions that compute the history metrics from the output of `flag_versions`.
FLAG_COUNT_EXPRS = {check: f"sum(int({check}))" for check in HISTORY_CHECKS}


@dataclass(frozen=True)
class CheckResult:
    """The outcome of one check."""

    check_name: str
    expected: int
    actual: int
    severity: Severity
    passed: bool

    @property
    def is_fatal(self) -> bool:
        """Whether this result aborts the load."""
        return not self.passed and self.severity == Severity.FATAL

    def __str__(self) -> str:
        return f"{self.check_name} (expected {self.expected}, found {self.actual})"


class LoadError(Exception):
    """A batch was rejected. Unlike an unexpected error, this need not block later batches."""


class ChecksFailed(LoadError):
    """At least one fatal check failed."""

    def __init__(self, results: Sequence[CheckResult]):
        self.results = list(results)
        super().__init__("failed " + ", ".join(str(r) for r in results if r.is_fatal))


def evaluate_checks(
    metrics: Mapping[str, int | None],
    severities: Mapping[str, Severity],
    bounds: tuple[int, int] = (0, NO_LIMIT),
) -> list[CheckResult]:
    """Evaluate the checks in ``severities``. ``bounds`` is the allowed range for ``row_limits``."""

    def get_metric(name: str) -> int:
        return metrics[name] or 0

    def get_expected_and_actual(check: str) -> tuple[int, int]:
        match check:
            case "row_count":
                return get_metric("rows_read"), get_metric("rows_written")
            case "key_unique":
                return get_metric("rows_read"), get_metric("keys_written")
            case "key_not_null":
                return 0, get_metric("null_keys")
            case "unknown_member":
                return 1, get_metric("unknown_rows")
            case "rejected_rows":
                return 0, get_metric("rows_rejected")
            case "row_limits":
                return min(
                    max(get_metric("rows_read"), bounds[0]), bounds[1]
                ), get_metric("rows_read")
        return 0, get_metric(check)

    comparisons = {check: get_expected_and_actual(check) for check in severities}
    return [
        CheckResult(
            check, expected, actual, Severity(severities[check]), expected == actual
        )
        for check, (expected, actual) in comparisons.items()
    ]


def raise_if_fatal(results: Sequence[CheckResult]) -> None:
    """Raise ``ChecksFailed`` if any fatal check failed."""
    if any(result.is_fatal for result in results):
        raise ChecksFailed(results)


def count_rows_per_key(
    staged_df: DataFrame,
    active_df: DataFrame,
    keys: Sequence[str],
    surrogate_key: str | None = None,
) -> DataFrame:
    """Each key's ``staged_rows``, its ``live_rows``, and its ``unknown_rows`` of surrogate key -1.

    Both sides are counted in one aggregation, so repeated keys multiply nothing.
    """
    is_unknown = F.col(surrogate_key) == UNKNOWN_KEY if surrogate_key else F.lit(False)
    side = F.when(is_unknown, "unknown").otherwise("live").alias("_side")
    combined_df = staged_df.select(*keys, F.lit("staged").alias("_side")).union(
        active_df.select(*keys, side)
    )
    count_exprs = [
        f"count_if(_side = '{s}') AS {s}_rows" for s in ("staged", "live", "unknown")
    ]
    return combined_df.groupBy(*keys).agg(*map(F.expr, count_exprs))


def compute_batch_metrics(
    staged_df: DataFrame,
    active_df: DataFrame,
    keys: Sequence[str],
    surrogate_key: str | None = None,
) -> dict:
    """Compute metrics that reconcile a batch with the target's active rows by key."""
    has_null_key = any_null_sql(keys)
    is_matched = f"staged_rows > 0 AND live_rows > 0 AND NOT ({has_null_key})"
    totals = count_rows_per_key(staged_df, active_df, keys, surrogate_key).selectExpr(
        "sum(staged_rows) AS rows_read",
        "count_if(staged_rows > 0) AS keys_read",
        f"sum(if({is_matched}, live_rows, 0)) AS rows_written",
        f"count_if({is_matched}) AS keys_written",
        f"sum(if({has_null_key}, staged_rows, 0)) AS null_keys",
        "sum(unknown_rows) AS unknown_rows",
        "sum(live_rows) AS live_rows",
    )
    return {name: value or 0 for name, value in totals.first().asDict().items()}


def flag_versions(
    history: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    as_of: datetime,
    hot: FrequentKeys | None = None,
) -> DataFrame:
    """Add a column of violations for each history check. ``tie_breaker`` must be a unique column.

    - ``double_current``: the key has multiple current rows.
    - ``overlap``: a row with the same key starts strictly earlier and is valid at this row's start.
    - ``version_repeated``: another row has the same key and version.
    - ``deleted_key``: the key has no current row and no row valid at ``as_of``.
    - ``daily_cardinality``: the number of recent midnights at which both this row and another
      with the same key are valid.
    """

    def is_active_at(timestamp: datetime) -> Column:
        return instant(timestamp).between(F.col("dw_start_date"), F.col("dw_end_date"))

    midnights = recent_midnights(as_of, CARDINALITY_DAYS)
    day_flags = {
        f"_day_{index}": is_active_at(day) for index, day in enumerate(midnights)
    }
    flags = {
        "_current": F.col("dw_is_current"),
        "_in_force": is_active_at(as_of),
        **day_flags,
    }
    hot = hot_keys(history, keys) if hot is None else hot
    by_start = OrderedGroups(history, keys, ["dw_start_date", tie_breaker], hot)
    df = by_start.scan(
        history,
        _reach=PrecedingMax("dw_end_date"),
        _start_before=Lag("dw_start_date"),
        **{name: GroupSum(flag.cast("int")) for name, flag in flags.items()},
    )
    # When rows tie on start date, only the first is compared solely with strictly earlier rows.
    # Propagate its overlap result to the other tied rows.
    overlap_start = "if(_start_before < dw_start_date AND _reach >= dw_start_date, dw_start_date, NULL)"
    df = by_start.scan(df, _covered_before=PrecedingMax(F.expr(overlap_start)))
    by_version = OrderedGroups(history, keys, ["dw_version", tie_breaker], hot)
    df = by_version.scan(df, _lower=Lag("dw_version"), _higher=Lead("dw_version"))
    daily_overlaps = [
        (is_valid & (F.col(name) > 1)).cast("int")
        for name, is_valid in day_flags.items()
    ]
    return df.select(
        *history.columns,
        F.expr("_current > 1 AS double_current"),
        F.expr(
            f"coalesce({overlap_start}, _covered_before) <=> dw_start_date AS overlap"
        ),
        F.expr("dw_version <=> _lower OR dw_version <=> _higher AS version_repeated"),
        F.expr("_current + _in_force = 0 AS deleted_key"),
        sum(daily_overlaps).alias("daily_cardinality"),
    )


def compute_history_metrics(
    history: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    as_of: datetime,
    hot: FrequentKeys | None = None,
) -> dict:
    """Compute the history check metrics, plus the table's start date range and row count."""
    versions = history.select(
        *dict.fromkeys([*keys, surrogate_key, *VALIDITY_COLUMN_NAMES])
    )
    start = F.when(F.col(surrogate_key) != UNKNOWN_KEY, F.col("dw_start_date"))
    totals = flag_versions(versions, keys, surrogate_key, as_of, hot).agg(
        *[
            F.expr(f"{count_expr} AS {check}")
            for check, count_expr in FLAG_COUNT_EXPRS.items()
        ],
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        F.count(start).alias("total_rows"),
    )
    return totals.first().asDict()
