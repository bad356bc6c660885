"""Base loader with the write-audit-publish workflow shared by all table types."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.context import LoadContext, LoadType
from varve.functions.hashing import compatible_hash, to_compatible_string, exact_hash
from varve.functions.names import any_null
from varve.layout import AUDIT_SCHEMA
from varve.operators.checks import (
    BATCH_CHECKS,
    UNKNOWN_MEMBER_CHECK,
    CheckResult,
    ChecksFailed,
    LoadError,
    evaluate_checks,
    raise_if_fatal,
)
from varve.operators.columns import (
    cast_to,
    conform,
    find_invalid_columns,
    require_columns,
)
from varve.operators.rows import (
    accepted,
    get_latest_per_key,
    with_reject_reason,
    rejected,
)
from varve.operators.skew import spread_join
from varve.operators.unknown_member import has_reserved_key
from varve.session import run_concurrently
from varve.sources.folders import Folder
from varve.sources.logs import RUNNABLE_STATUSES, Status
from varve.sources.scratch import observe_metrics
from varve.sources.table import Snapshot
from varve.sources.warehouse import Warehouse
from varve.spec import Severity, TableSpec


class LoadRefused(LoadError):
    """Raised when a load fails a precondition, before any rows are read."""


class LoadStillRunning(Exception):
    """Raised when a batch in a series is marked running by another, possibly crashed, process."""


# A batch DataFrame, or a factory for one that is only called if the load is not skipped.
Source = DataFrame | Callable[[], DataFrame]
# Enriches a batch from another table. The result is readable until the context manager exits.
Lookup = Callable[[DataFrame, LoadContext], AbstractContextManager[DataFrame]]

_ATTEMPT_KEY = "dw_attempt"


class Batch(NamedTuple):
    """The input rows and context for a single load."""

    rows: DataFrame
    context: LoadContext


class StagedLoad(NamedTuple):
    """An unpublished snapshot with its data quality metrics and control totals."""

    snapshot: Snapshot
    figures: Mapping[str, int | None]
    totals: Mapping[str, str] = {}


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load. ``counts`` holds the same ``rows_*`` metrics as the load log."""

    status: Status
    counts: Mapping[str, int] = field(default_factory=dict)
    checks: Sequence[CheckResult] = ()


def get_load_context(snapshot: Snapshot) -> LoadContext | None:
    """Return the session, package and effective time of the load that wrote a snapshot, if any."""
    if not (metadata := snapshot.load):
        return None
    effective_at = datetime.fromisoformat(metadata["effective_at"])
    return LoadContext(
        metadata["session_no"], metadata["package_name"], effective_at=effective_at
    )


def loaded_until(snapshot: Snapshot) -> datetime:
    """Return the snapshot's effective-time high-water mark, or ``datetime.min`` if never loaded."""
    return get_load_context(snapshot).effective_at if snapshot.load else datetime.min


class Loader(ABC):
    """Base class for loading batches into a single warehouse table.

    Args:
        before_publish: Hook for custom validation or approval, called with the context and the
            validated rows just before publishing. Raising an exception aborts the load.
        lookups: Enrichment steps applied to each batch before loading, such as master key lookups.
    """

    bookkeeping: ClassVar[str] = AUDIT_SCHEMA
    default_severities: ClassVar[Mapping[str, Severity]] = BATCH_CHECKS

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        before_publish: Callable[[LoadContext, DataFrame], None] | None = None,
        lookups: Sequence[Lookup] = (),
    ):
        self.spark = warehouse.spark
        self.log = warehouse.log
        self.spec = spec
        self.schema = spec.stored_schema(self.bookkeeping)
        self.table = warehouse.table(spec.name, self._file_schema(), spec.keys)
        self.severities = {
            **(UNKNOWN_MEMBER_CHECK if spec.unknown_member else {}),
            **self.default_severities,
            **spec.severities,
        }
        self._before_publish = before_publish
        self._lookups = lookups
        self._rejects = self.table.folder / "rejects"

    def read(self) -> DataFrame:
        """Return the published table, or an empty DataFrame if nothing has been published."""
        return self.table.read()

    def status(self, context: LoadContext) -> Status:
        """Return the load's status from the load log."""
        return self.log.status(self.spec.name, context)

    def run(self, source: Source, context: LoadContext) -> LoadResult:
        """Load one batch, skipping it if its session and package have already loaded this table.

        Raises:
            LoadError: The batch failed a precondition or a fatal check. The table is unchanged.
        """
        result = self._attempt(source, context)
        self._refresh_statistics()
        return result

    def run_all(
        self, batches: Iterable[Batch], keep_going: bool = False
    ) -> list[LoadResult]:
        """Load batches in order. Rerunning the same series resumes where it stopped.

        With ``keep_going``, continue after a batch fails a precondition or its checks.
        """
        results = []
        for source, context in batches:
            try:
                results.append(self._attempt(source, context))
            except LoadError as error:
                if not keep_going:
                    raise
                results.append(
                    LoadResult(Status.FAILED, checks=getattr(error, "results", ()))
                )
            if (
                results[-1].status is Status.SKIPPED
                and self.status(context) is Status.RUNNING
            ):
                raise LoadStillRunning(
                    f"{self.spec.name} is held by session {context.session_no}"
                )
        self._refresh_statistics()
        return results

    def rejects(self) -> DataFrame | None:
        """Return the rejected rows from each load's latest attempt, or None if none are logged.

        Each row includes its ``dw_reject_reason`` and the load's ``dw_session_no``.
        """
        attempts_df = self.log.outcomes(self.spec.name).filter("rejects IS NOT NULL")
        if attempts_df.isEmpty():
            return None
        partition_value = F.substring_index(
            F.max_by("rejects", "entry_no"), "=", -1
        ).alias(_ATTEMPT_KEY)
        latest_df = attempts_df.groupBy("session_no", "package_name").agg(
            partition_value
        )
        rejected_df = self.spark.read.parquet(self._rejects.path)
        return spread_join(
            rejected_df, latest_df.select(_ATTEMPT_KEY), [_ATTEMPT_KEY], "left_semi"
        ).drop(_ATTEMPT_KEY)

    @abstractmethod
    def _write(
        self, batch_df: DataFrame, context: LoadContext, base: Snapshot
    ) -> StagedLoad:
        """Apply the accepted rows in ``batch_df`` to ``base`` and stage the resulting snapshot."""

    def _file_schema(self) -> StructType:
        """Return the physical schema. Override to store columns under different names."""
        return self.schema

    def _guard(self, context: LoadContext) -> None:
        """Raise ``LoadRefused`` if a precondition independent of the batch's rows is not met."""
        for source in self.spec.sources:
            if self.log.status(source, context) is Status.FAILED:
                raise LoadRefused(f"its source {source} failed in this session")

    def _screen(self, source: DataFrame) -> DataFrame:
        """Validate the source and tag invalid rows with a reject reason."""
        require_columns(source, self.spec.source_columns)
        reject_rules = {}
        if self.spec.newest_by:
            reject_rules["null_key"] = any_null(self.spec.keys)
        if self.spec.unknown_member:
            reject_rules["reserved_key"] = has_reserved_key(self.spec)
        if self.spec.enforce_columns:
            reject_rules["does_not_fit"] = (
                find_invalid_columns(source, self.spec.declared) != ""
            )
        return with_reject_reason(source, **reject_rules) if reject_rules else source

    def _set_aside(self, validated_df: DataFrame, base: Snapshot) -> DataFrame | None:
        """Return the source rows to quarantine, or None if no reject rules apply."""
        return (
            rejected(validated_df)
            if "dw_reject_reason" in validated_df.columns
            else None
        )

    def _staged(self, batch_df: DataFrame) -> DataFrame:
        """Select the declared columns, keeping the latest row per key if ``newest_by`` is set."""
        spec = self.spec
        if not spec.newest_by:
            return batch_df.select(*spec.declared.names)
        return get_latest_per_key(batch_df, spec.keys, spec.newest_by, spec.values)

    def _accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return the accepted source rows, cast to their declared types."""
        apply_schema = conform if self.spec.enforce_columns else cast_to
        return apply_schema(accepted(validated_df), self.spec.declared)

    def _applied(self, context: LoadContext, base: Snapshot) -> LoadContext:
        """Resolve the context for the merge. A table's first load is always an initial load."""
        return context if base.load else replace(context, load_type=LoadType.INITIAL)

    def _row_hash(
        self, column_exprs: Mapping[str, Column], context: LoadContext
    ) -> Column:
        """Build the stored row hash from an expression for each declared column."""
        declared_schema = self.spec.declared
        if separator := context.separator or self.spec.hash_separator:
            string_exprs = [
                to_compatible_string(column_exprs[f.name], f.dataType)
                for f in declared_schema
            ]
            return compatible_hash(
                string_exprs, separator, self.spec.trailing_separator
            )
        return exact_hash([column_exprs[name] for name in declared_schema.names])

    def _signed(
        self, snapshot: Snapshot, context: LoadContext, status: Status, **extra
    ) -> Snapshot:
        """Return a copy of the snapshot with load metadata attached."""
        metadata = {
            "session_no": context.session_no,
            "package_name": context.package_name,
            "effective_at": context.effective_at.isoformat(),
            "status": status,
        }
        return replace(snapshot, load=metadata | extra)

    def _publish(
        self, snapshot: Snapshot, context: LoadContext, base: Snapshot
    ) -> None:
        self.table.publish(snapshot)

    def _above_keys_of(self, df: DataFrame, base: Snapshot) -> Snapshot:
        """``base``, such that new surrogate keys also lie above those in ``rows``."""
        max_key = df.agg(F.max(self.spec.surrogate_key)).first()[0]
        return replace(base, highest_key=max(base.highest_key, max_key or 0))

    def _attempt(self, source: Source, context: LoadContext) -> LoadResult:
        return self._once(context, partial(self._load, source, context))

    def _once(
        self, context: LoadContext, load_fn: Callable[[int, dict], LoadResult]
    ) -> LoadResult:
        """Run and log a load idempotently. ``load_fn`` takes the attempt number and log entry."""
        table_name = self.spec.name
        self._log_last_publication()
        if (status := self.status(context)) not in RUNNABLE_STATUSES:
            self.log.append(
                table_name, context, Status.SKIPPED, message=f"its status is {status}"
            )
            return LoadResult(Status.SKIPPED)

        log_entry = {"sources": list(self.spec.sources), "settings": context.settings}
        attempt = self.log.append(table_name, context, Status.RUNNING, **log_entry)
        try:
            result = load_fn(attempt, log_entry)
        except Exception as error:
            self.log.append(
                table_name,
                context,
                Status.FAILED,
                **{**log_entry, "message": str(error)},
            )
            self.table.discard_unused()
            raise
        self.log.append(table_name, context, result.status, **log_entry)
        self.table.discard_unused()
        return result

    def _log_last_publication(self) -> None:
        """Record the final status of a load that crashed between publishing and logging."""
        snapshot = self.table.latest()
        context = get_load_context(snapshot)
        attempt = snapshot.load.get("attempt")
        if attempt and self.log.open_attempt(self.spec.name, context) == attempt:
            status = Status(snapshot.load["status"])
            self.log.append(self.spec.name, context, status, message="found published")

    def _load(
        self, source: Source, context: LoadContext, attempt: int, log_entry: dict
    ) -> LoadResult:
        """Write, audit and publish a batch, updating ``log_entry`` in place as the load runs."""
        self._guard(context)
        with ExitStack() as stack:
            source_df = source if isinstance(source, DataFrame) else source()
            for lookup in self._lookups:
                source_df = stack.enter_context(lookup(source_df, context))
            validated_df = self._screen(source_df)
            self.table.ensure()
            base = self.table.latest()
            rejects_folder = self._new_rejects()
            bounds = self.spec.row_limits.bounds(context.load_type)
            context = self._applied(context, base)
            rejected_df = self._set_aside(validated_df, base)
            session_no = F.lit(context.session_no)
            staged_load, rows_rejected = run_concurrently(
                self.spark,
                lambda: self._write(self._accepted(validated_df), context, base),
                lambda: self._write_rejects(
                    rejected_df, session_no, rejects_folder, log_entry
                ),
            )
            metrics = {**staged_load.figures, "rows_rejected": rows_rejected}
            if not self.spec.newest_by and metrics.get("rows_read") != metrics.get(
                "keys_written"
            ):
                self._write_rejects(
                    self._with_faulty_keys(validated_df),
                    session_no,
                    rejects_folder,
                    log_entry,
                )

        staged_load = staged_load._replace(figures=metrics)
        checks = evaluate_checks(metrics, self.severities, bounds)
        return self._conclude(staged_load, checks, context, base, attempt, log_entry)

    def _conclude(
        self,
        staged_load: StagedLoad,
        checks: Sequence[CheckResult],
        context: LoadContext,
        base: Snapshot,
        attempt: int,
        log_entry: dict,
    ) -> LoadResult:
        """Publish a staged load unless a fatal check failed. Test loads are published regardless."""
        counts = {
            name: n or 0
            for name, n in staged_load.figures.items()
            if name not in self.severities
        }
        log_entry.update(counts=counts, checks=checks, totals=base.load.get("totals"))
        status = Status.SUCCEEDED
        if not context.is_test:
            raise_if_fatal(checks)
        elif any(check.is_fatal for check in checks):
            status, log_entry["message"] = (
                Status.FAILED,
                f"kept although it {ChecksFailed(checks)}",
            )

        if self._before_publish:
            self._before_publish(
                context, self.table.read(snapshot=staged_load.snapshot)
            )
        snapshot = self._signed(
            staged_load.snapshot,
            context,
            status,
            attempt=attempt,
            totals=staged_load.totals,
        )
        self._publish(snapshot, context, base)
        log_entry.update(effective_at=context.effective_at, totals=staged_load.totals)
        return LoadResult(status, counts, checks)

    def _with_faulty_keys(self, validated_df: DataFrame) -> DataFrame:
        """Return a raw batch's rows with null or duplicate keys. The table stores one per key."""
        keys = self.spec.keys
        accepted_df = accepted(validated_df)
        typed_keys = {
            f"_key_{index}": F.col(key).try_cast(self.schema[key].dataType)
            for index, key in enumerate(keys)
        }
        keyed_df = accepted_df.withColumns(typed_keys)
        duplicate_keys_df = (
            keyed_df.groupBy(*typed_keys)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        joined_df = spread_join(keyed_df, duplicate_keys_df, list(typed_keys))
        flagged_df = with_reject_reason(
            joined_df,
            null_key=any_null(typed_keys),
            repeated_key=F.isnotnull("_copies"),
        )
        return rejected(flagged_df).drop("_copies", *typed_keys)

    def _new_rejects(self) -> Folder:
        """Return a new rejects partition. The ``r`` prefix makes Spark infer a string value."""
        return self._rejects.fresh(f"{_ATTEMPT_KEY}=r")

    def _write_rejects(
        self,
        rejected_df: DataFrame | None,
        session_no: Column,
        folder: Folder,
        log_entry: dict,
    ) -> int:
        if rejected_df is None:
            return 0
        output_df = rejected_df.withColumn("dw_session_no", session_no)
        observed_df, observation = observe_metrics(output_df, count="count(*)")
        observed_df.write.mode("append").parquet(folder.path)
        log_entry["rejects"] = f"rejects/{folder.name}"
        return observation.get["count"]

    def _refresh_statistics(self) -> None:
        if self.spec.statistics:
            self.table.refresh_statistics()
